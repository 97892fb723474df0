"""Measure incremental rides from a rewards launch, from raw warehouse tables to a weekly report."""

from ridegain.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
