"""Exceptions for invalid input, as opposed to code bugs or cluster failures."""

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job cannot proceed because its input is invalid."""


class SchemaMismatchError(InputError):
    """Raised when a stored table is missing a declared column or the column has a different type."""


class IncompleteWriteError(InputError):
    """Raised when the history contains a partial write, either in progress or interrupted."""


class RejectedInputError(InputError):
    """Raised when a job finds invalid rows and is configured to fail rather than quarantine them."""


def raise_if_any_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``RejectedInputError`` if ``invalid_df`` is not empty, reporting its first row in sort order."""
    example = invalid_df.orderBy(*invalid_df.columns).first()
    if example:
        details = ", ".join(
            f"{name}={value}"
            for name, value in example.asDict().items()
            if value is not None
        )
        raise RejectedInputError(f"{message}: {details}")
