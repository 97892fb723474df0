"""Credential detection in text with built-in Spark functions.

A high-recall regex finds candidates (`candidates`), and a random forest trained on labelled findings filters out
false positives (`forest`, `scan`). Teams without triaged findings of their own can start from `starter_findings`.
"""

from ridegain.llm.secret_scan.scan import find, redact, train
from ridegain.llm.secret_scan.starter import starter_findings

__all__ = ["find", "redact", "starter_findings", "train"]
