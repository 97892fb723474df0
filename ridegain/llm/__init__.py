"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Operators read only their documented columns. Added columns overwrite existing columns of the same name,
and other columns pass through. Text is never truncated. Empty input returns an empty DataFrame with the usual
schema, and duplicate rows produce duplicate results unless an operator states that it deduplicates.
"""

from ridegain.session import register_module_by_value

register_module_by_value(__name__)
