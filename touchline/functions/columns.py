"""Helpers for building expressions over multiple columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return F.expr(" + ".join(columns))


def any_column_matches(columns: Iterable[str], comparison: str) -> Column:
    """Return whether any of the columns satisfies a SQL comparison such as ``> 0``."""
    return F.expr(" OR ".join(f"{name} {comparison}" for name in columns))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    name_exprs = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*name_exprs), "")


def first_name_where(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first name whose condition is true, falling back to ``otherwise``."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*name_exprs, F.lit(otherwise))
