"""CLI entry point for `python -m ridegain` and spark-submit."""

from ridegain.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
