"""Exceptions that stop a job before it publishes incorrect results."""


class RideGainError(Exception):
    """Base class for ridegain errors."""


class SchemaError(RideGainError):
    """A source table is missing, lacks a required column or has a column of the wrong type."""


class DuplicateKeyError(RideGainError):
    """A table has multiple rows for a key that must be unique."""


class MissingTableError(RideGainError):
    """A required table has not been fully written by an upstream job for these settings."""


class StaleTableError(RideGainError):
    """A stored table ends before the reporting period does, and its sources have newer data."""


class ModelMismatchError(RideGainError):
    """A saved model does not match the series being predicted."""


class ConvergenceError(RideGainError):
    """An iterative fit did not converge within the iteration limit."""
