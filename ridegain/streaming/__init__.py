"""Structured Streaming jobs that keep tables up to date between weekly runs.

Late and duplicate rows can arrive after any delay and must still be counted exactly once, so no job sets a
watermark. State is stored in RocksDB and checkpointed next to the job's table; restarts resume from the checkpoint.
"""
