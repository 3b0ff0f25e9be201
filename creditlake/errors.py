"""Exceptions that stop a job before it publishes incorrect data."""


class SchemaError(ValueError):
    """A table has a missing column, a column type mismatch or conflicting column names."""


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input."""


class QualityError(RuntimeError):
    """A table violates a blocking data quality rule."""
