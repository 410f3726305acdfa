"""Table-level sketch operators: build, merge, size and intersect per row.

These expose the sketch functions as whole-table jobs: a sketch per group,
a union of stored sketches per coarser group, the estimate of every stored
sketch and the overlap of every stored sketch with one other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.sketches import (
    DEFAULT_LG_K,
    THETA,
    merge_sketches,
    sketch_empty,
    sketch_overlap,
    sketch_size,
)
from reachlens.operators.rollups import DEFAULT_FAN_IN, sketch_rollup, with_reach


def sketch_build(df: DataFrame, group: str | None = "site_id", value: str = "cookie_id",
                 lg_k: int = DEFAULT_LG_K, kind: str = THETA,
                 fan_in: int | None = DEFAULT_FAN_IN) -> DataFrame:
    """Sketch of the distinct values of ``value`` per ``group`` (one global row if None).

    Values are identified by their string form; NULLs are skipped and a group
    with no value gets the empty sketch.  Columns: group, ``cookies_sketch``,
    ``reach``.
    """
    keys = [group] if group else []
    rolled = sketch_rollup(df.select(*keys, value), keys, value=value, measures=(),
                           lg_k=lg_k, kind=kind, fan_in=fan_in)
    return with_reach(rolled, kind)


def sketch_merge(rollup: DataFrame, group: str | None = "ad_id", lg_k: int = DEFAULT_LG_K,
                 kind: str = THETA) -> DataFrame:
    """Union the ``cookies_sketch`` column per ``group``; NULL sketches are skipped.

    The union is associative, commutative and idempotent, so the result does
    not depend on how the rows are split or ordered.
    """
    keys = [group] if group else []
    merged = rollup.groupBy(*keys).agg(
        merge_sketches("cookies_sketch", lg_k, kind).alias("cookies_sketch")
    )
    return with_reach(merged, kind)


def sketch_sizes(rollup: DataFrame, keys=("ad_id", "site_id"), kind: str = THETA) -> DataFrame:
    """The estimate held by every stored sketch, next to the row's keys."""
    return rollup.select(*keys, F.coalesce(sketch_size("cookies_sketch", kind), F.lit(0)).alias("reach"))


def sketch_overlaps(rollup: DataFrame, other: DataFrame, keys=("ad_id", "site_id"),
                    lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Overlap of every rollup row's sketch with the union of ``other``'s sketches.

    ``other`` may hold any number of sketch rows (none gives the empty
    sketch, hence 0); it is merged once and enters as a scalar subquery.
    """
    merged = other.agg(merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"))
    sketch = merged.select("cookies_sketch").scalar()
    return rollup.select(*keys, sketch_overlap("cookies_sketch", sketch).alias("overlap"))


def empty_sketch_rows(rollup: DataFrame, keys=("ad_id", "site_id")) -> DataFrame:
    """Rollup rows whose group holds no id, with ``is_empty`` and ``reach`` (0).

    Such a group's sketch is the empty sketch, never NULL; merging it into any
    other sketch changes nothing.
    """
    is_empty = F.col("cookies_sketch") == sketch_empty()
    return rollup.filter(F.col("reach") == 0).select(
        *keys, is_empty.alias("is_empty"), "reach")
