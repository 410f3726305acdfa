"""Rollups of the impression log into sketch tables with exact measures.

- the activity rollup: one row per (ad_id, site_id) with a cookie sketch and
  the sums of impressions and clicks;
- the segment rollup: one row per segment; each (row, element) pair carries
  the row's full measures, so a row listing a segment twice adds twice;
- exact counterparts with ``count(DISTINCT cookie_id)`` for auditing.

NULL keys are groups of their own and keys are kept byte for byte.  Sums
skip NULLs and are NULL only when every value is NULL.

Hot keys.  One ad, site or segment may hold a large share of the log.  Sums
and sketches are pre-aggregated map-side, so each map task sends one partial
row per key; but for a hot key every one of the M map tasks sends one, and a
single reducer would merge them all (M full-sized sketches).  When M exceeds
``fan_in``, ``sketch_rollup`` merges in two levels: first per (key, bucket of
map tasks), then per key, with about sqrt(M) buckets, so no reducer merges
more than about sqrt(M) partial sketches of any key (about 900 for 800,000
map tasks).  Salting by map task, not by cookie, is what bounds the bytes a
reducer reads, because a map task's partial sketch of a hot key is full-sized
however its cookies are split.  A few hundred buckets also keep the second
level small for ordinary keys, which appear in fewer tasks.

Many keys.  A map task that meets more keys than Spark keeps sketches for in memory
(128 by default) sorts all its rows instead.  For segments these are one row for every
element of every list, far more bytes than the log.  ``packed_rollup`` numbers the
segments and lets a few of them share a group, each with columns of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reachlens.functions.sketches import (
    DEFAULT_LG_K,
    THETA,
    build_sketch,
    merge_sketches,
    sketch_size,
)
from reachlens.operators.partitioning import input_partitions, spread
from reachlens.operators.segments import TASK_ROWS, explode_segments, is_busy
from reachlens.util import as_column

MEASURES = ("impressions", "clicks")
#: Map tasks up to which one merge level is used.
DEFAULT_FAN_IN = 64
_BUCKET = "_merge_bucket"
#: Spark's setting for the groups whose sketches a task keeps in memory before it sorts its rows.
GROUPS_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
#: Most keys that share a group; with more keys than fit so, each has its own and tasks sort.
MAX_PACKED = 32
_GROUP, _SLOT, _VALUE, _ROWS = "_group", "_slot", "_value", "_rows"


def merge_buckets(map_tasks: int, fan_in: int | None = DEFAULT_FAN_IN) -> int:
    """Number of first-level merge buckets for ``map_tasks`` inputs; 1 means one level.

    One level up to ``fan_in`` map tasks; beyond, about sqrt(map_tasks)
    buckets balance the partials merged per reducer across the two levels.
    """
    if not fan_in or map_tasks <= fan_in:
        return 1
    return math.isqrt(map_tasks - 1) + 1


def sketch_rollup(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "cookie_id",
    measures: Sequence[str] = MEASURES,
    lg_k: int = DEFAULT_LG_K,
    kind: str = THETA,
    fan_in: int | None = DEFAULT_FAN_IN,
    sketch_name: str = "cookies_sketch",
    map_tasks: int | None = None,
) -> DataFrame:
    """Group ``df`` by ``keys`` into a sketch of ``value`` plus sums of ``measures``.

    With no keys the result is one global row.  Results do not depend on
    ``fan_in``: it only decides how the merge is spread over tasks.
    ``map_tasks`` is the number of partitions of ``df`` when the caller
    knows it; otherwise it is taken from ``df`` when ``fan_in`` is set.
    """
    keys = list(keys)
    if fan_in and map_tasks is None:
        map_tasks = input_partitions(df)
    sums = [F.sum(m).alias(m) for m in measures]
    return _grouped(
        df, keys, [build_sketch(value, lg_k, kind).alias(sketch_name), *sums],
        [merge_sketches(sketch_name, lg_k, kind).alias(sketch_name), *sums], merge_buckets(map_tasks or 1, fan_in))


def _grouped(df: DataFrame, keys: Sequence[str], build: list[Column], merge: list[Column], buckets: int) -> DataFrame:
    """``build`` by ``keys``, over buckets of map tasks first if there are several."""
    if buckets <= 1:
        return df.groupBy(*keys).agg(*build)
    bucket = F.pmod(F.spark_partition_id(), F.lit(buckets)).alias(_BUCKET)
    return df.groupBy(*keys, bucket).agg(*build).groupBy(*keys).agg(*merge)


def packed_rollup(
    df: DataFrame, key: str, within: Sequence[str] = (), value: str = "cookie_id", measures: Sequence[str] = MEASURES,
    lg_k: int = DEFAULT_LG_K, kind: str = THETA, fan_in: int | None = DEFAULT_FAN_IN,
    map_tasks: int | None = None, share: int = 1,
) -> DataFrame:
    """``sketch_rollup`` by ``within`` and ``key`` for a ``key`` of some hundred values, without sorting rows.

    The values are collected first, in a pass over ``key`` alone.  ``share`` is the number
    of ``within`` groups that one map task is expected to meet.
    """
    spark = df.sparkSession
    groups = max(1, (int(spark.conf.get(GROUPS_CONF, "128")) - 1) // share)
    values = [row[0] for row in df.select(key).distinct().limit(groups * MAX_PACKED + 1).collect()]
    slots = -(-len(values) // groups)
    if fan_in and map_tasks is None:
        map_tasks = input_partitions(df)
    if not 1 < slots <= MAX_PACKED:
        return sketch_rollup(df, [*within, key], value, measures, lg_k, kind, fan_in, map_tasks=map_tasks)
    schema = StructType([StructField(_VALUE, df.schema[key].dataType), *[StructField(c, IntegerType()) for c in (_GROUP, _SLOT)]])
    numbers = F.broadcast(spark.createDataFrame([(v, *divmod(i, slots)) for i, v in enumerate(values)], schema))
    numbered = df.join(numbers, F.col(key).eqNullSafe(F.col(_VALUE))).select(*within, value, *measures, _GROUP, _SLOT)

    def of_slot(col, slot):
        return F.when(F.col(_SLOT) == slot, as_column(col))

    sketch, summed = "cookies_sketch", (*measures, _ROWS)
    build, merge, unpacked = [], [], []
    for slot in range(slots):
        names = {name: f"{name}_{slot}" for name in (sketch, *summed)}
        build += [build_sketch(of_slot(value, slot), lg_k, kind).alias(names[sketch]), F.count(of_slot(F.lit(1), slot)).alias(names[_ROWS]),
                  *[F.sum(of_slot(m, slot)).alias(names[m]) for m in measures]]
        merge += [merge_sketches(names[sketch], lg_k, kind).alias(names[sketch]), *[F.sum(names[m]).alias(names[m]) for m in summed]]
        unpacked.append(F.struct(F.lit(slot).alias(_SLOT), *[F.col(packed).alias(name) for name, packed in names.items()]))
    packed = _grouped(numbered, [*within, _GROUP], build, merge, merge_buckets(map_tasks or 1, fan_in))
    rows = packed.select(*within, _GROUP, F.inline(F.array(*unpacked))).filter(F.col(_ROWS) > 0)
    return rows.join(numbers, [_GROUP, _SLOT]).select(*within, F.col(_VALUE).alias(key), sketch, *measures)


def with_reach(rollup: DataFrame, kind: str = THETA, sketch_name: str = "cookies_sketch") -> DataFrame:
    """Add ``reach``, the estimate of the row's sketch, after the sketch column.

    Where the rollup has ``log_rows``, reach is at most that, and the column is dropped.
    """
    cols: list[Column | str] = []
    reach = sketch_size(sketch_name, kind)
    if "log_rows" in rollup.columns:
        reach = F.least(reach, F.col("log_rows"))
    for name in rollup.columns:
        if name != "log_rows":
            cols.append(name)
        if name == sketch_name:
            cols.append(reach.alias("reach"))
    return rollup.select(*cols)


def _maybe_spread(df: DataFrame, spread_input: bool) -> tuple[DataFrame, int | None]:
    return spread(df, "cookie_id") if spread_input else (df, None)


def activity_rollup(
    log: DataFrame, lg_k: int = DEFAULT_LG_K, kind: str = THETA, fan_in: int | None = DEFAULT_FAN_IN,
    spread_input: bool = False, count_rows: bool = False,
) -> DataFrame:
    """One row per (ad_id, site_id): cookie sketch and summed measures.

    Columns ``ad_id, site_id, cookies_sketch, impressions, clicks``.  Segments
    and times are ignored; repeated rows count every time.  ``spread_input=True``
    shuffles a log read as very few partitions over all cores first.  With
    ``count_rows`` a column ``log_rows`` tells how many rows each group had; a
    reach read from the stored rollup is then never above it.
    """
    rows, tasks = _maybe_spread(log.select("ad_id", "site_id", "cookie_id", *MEASURES), spread_input)
    measures = MEASURES
    if count_rows:
        rows, measures = rows.withColumn("log_rows", F.lit(1)), (*MEASURES, "log_rows")
    return sketch_rollup(
        rows, ["ad_id", "site_id"], measures=measures, lg_k=lg_k, kind=kind, fan_in=fan_in, map_tasks=tasks
    )


def segment_rollup(
    log: DataFrame, lg_k: int = DEFAULT_LG_K, kind: str = THETA, fan_in: int | None = DEFAULT_FAN_IN,
    spread_input: bool = False,
) -> DataFrame:
    """One row per segment: cookie sketch and the measures of every (row, element) pair.

    Columns ``segment, cookies_sketch, impressions, clicks``.  Ad and site are
    ignored, so a cookie belongs to a segment if any of its rows lists it.
    """
    rows, tasks = _maybe_spread(log.select("cookie_id", *MEASURES, "segments"), spread_input)
    pairs = explode_segments(rows, ["cookie_id", *MEASURES])
    return packed_rollup(pairs, "segment", lg_k=lg_k, kind=kind, fan_in=fan_in, map_tasks=tasks)


def exact_rollup(df: DataFrame, keys: Sequence[str], value: str = "cookie_id",
                 measures: Sequence[str] = MEASURES) -> DataFrame:
    """Group by ``keys``: exact distinct non-NULL ``value`` as ``reach``, plus sums.

    Spark plans the distinct count in two levels, first by (keys, value), so
    a hot key is spread over its values before it is counted.
    """
    return df.groupBy(*keys).agg(
        F.count_distinct(value).cast("bigint").alias("reach"),
        *[F.sum(m).alias(m) for m in measures],
    )


def activity_rollup_exact(log: DataFrame) -> DataFrame:
    """Exact counterpart of the activity rollup: ``ad_id, site_id, reach, impressions, clicks``."""
    return exact_rollup(log, ["ad_id", "site_id"])


def segment_rollup_exact(log: DataFrame) -> DataFrame:
    """Exact counterpart of the segment rollup: ``segment, reach, impressions, clicks``.

    Nearly every pair of a cookie and a segment is new to a task that reads the log, so
    it would hold one row for each.  Rows are dealt by cookie before their lists are
    taken apart, to as many tasks as the log needs.  Busy cookies' rows stay where they
    are; as both parts share no cookie, their counts add up.
    """
    rows, busy = log.select("cookie_id", *MEASURES, "segments"), is_busy(log)
    dealt = rows.filter(~busy).repartition(log.count() // TASK_ROWS + 1, "cookie_id")
    parts = [exact_rollup(explode_segments(part, ["cookie_id", *MEASURES]), ["segment"]) for part in (rows.filter(busy), dealt)]
    return parts[0].unionAll(parts[1]).groupBy("segment").agg(*[F.sum(c).alias(c) for c in ("reach", *MEASURES)])


def ad_rollup_exact(log: DataFrame) -> DataFrame:
    """Exact distinct cookies and summed measures per ad: ``ad_id, reach, impressions, clicks``."""
    return exact_rollup(log, ["ad_id"])


def measure_totals(df: DataFrame) -> DataFrame:
    """One row: summed impressions and clicks of a log or of any rollup of it."""
    return df.agg(*[F.sum(m).alias(m) for m in MEASURES])
