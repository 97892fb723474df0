"""Jobs that persist their results. Each is idempotent and safe to rerun after an interruption."""
