"""Small helpers shared by the library modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """A column from a name or a column."""
    return F.col(col) if isinstance(col, str) else col


def as_list(values: Iterable[str] | None) -> list[str]:
    """A parameter list, with None meaning empty."""
    if values is None:
        return []
    if isinstance(values, str):
        return [values]
    return list(values)


def string_array(values: Iterable[str] | None) -> Column:
    """A literal ``array<string>`` holding the values, in the given order."""
    vals = as_list(values)
    if not vals:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in vals]).cast("array<string>")


def clean_list(col: str) -> Column:
    """A list column with NULL elements and repeats removed; NULL becomes empty."""
    return F.coalesce(
        F.array_distinct(F.filter(F.col(col), lambda x: x.isNotNull())),
        F.array().cast("array<string>"),
    )


def checked_broadcast(df, max_rows: int):
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The count is an action: pass a stored or cheaply counted table.  Above
    the bound the plain DataFrame is returned and Spark picks a shuffled plan.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
