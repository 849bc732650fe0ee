"""Column expressions for null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_live() -> Column:
    """Check that a CRM row has not been soft-deleted."""
    return F.col("deleted_at").isNull()


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
