"""Predefined queries. Each takes `(spark, data_dir, settings=DEFAULTS)` and returns a DataFrame."""
