"""WARC web archives (ISO 28500): read and write records, and derive metadata and plain text from responses."""

from ridegain.llm.warc.derivatives import derive
from ridegain.llm.warc.records import field, read, write

__all__ = ["derive", "field", "read", "write"]
