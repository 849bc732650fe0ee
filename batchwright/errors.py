"""User-facing exceptions and a validation helper that raises them."""

from pyspark.sql import DataFrame

_MAX_VALUES_IN_MESSAGE = 20


class BatchwrightError(Exception):
    """Base class for all errors raised by this library."""


class InputError(BatchwrightError):
    """Raised when an input table or setting is invalid."""


class BatchPlanError(BatchwrightError):
    """Raised when the batch numbers for a launch cannot be determined."""


def raise_if_any_rows(
    invalid_df: DataFrame, error_cls: type[BatchwrightError], message: str
) -> None:
    """Raise `error_cls` if `invalid_df` is not empty, listing its first few rows in the message."""
    rows = invalid_df.take(_MAX_VALUES_IN_MESSAGE + 1)
    if rows:
        samples = sorted(
            " ".join(map(repr, row)) for row in rows[:_MAX_VALUES_IN_MESSAGE]
        )
        suffix = ", and more" if len(rows) > _MAX_VALUES_IN_MESSAGE else ""
        raise error_cls(f"{message}: {', '.join(samples)}{suffix}")
