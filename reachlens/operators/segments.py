"""Segment lists of log rows: explode and the set of segment names.

A segment belongs to the log row, not to the cookie: a cookie is in a segment
when any of its rows lists it.  Segment names are opaque strings compared byte
for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SCALAR_COLUMNS = ["ad_id", "site_id", "cookie_id", "impressions", "clicks"]
#: Log rows dealt to one task, on average, where a task holds all (cookie, segment) pairs of its rows.
TASK_ROWS = 200_000
#: Share of the log's rows from which a cookie is too busy for one task.
BUSY_SHARE = 0.002


def explode_segments(log: DataFrame, columns=SCALAR_COLUMNS) -> DataFrame:
    """One row per (log row, array position), carrying the row's columns.

    NULL and empty arrays give no row, an element listed twice gives two rows
    and a NULL element gives a row with segment NULL.  This is a narrow,
    per-row operator: it never shuffles, and an aggregate placed after it runs
    its partial phase in the same task.
    """
    return log.select(*columns, F.explode("segments").alias("segment"))


def distinct_segments(log: DataFrame) -> DataFrame:
    """The exact set of segment names in the log, a NULL element giving NULL."""
    return log.select(F.explode("segments").alias("segment")).distinct()


def is_busy(log: DataFrame) -> Column:
    """Whether a row has no cookie or one with a large share of the log's rows (``BUSY_SHARE``).

    There are at most ``1 / BUSY_SHARE`` such cookies, found in a pass over ``cookie_id``
    alone.  All their (cookie, segment) pairs fit in memory, so their rows are best
    aggregated in the tasks that read them; the others' are best dealt by cookie first.
    """
    busy = log.stat.freqItems(["cookie_id"], BUSY_SHARE).first()[0]
    return F.col("cookie_id").isNull() | F.coalesce(F.col("cookie_id").isin([c for c in busy if c is not None]), F.lit(False))


def rows_by_cookie(rows: DataFrame) -> DataFrame:
    """The rows that have a cookie, dealt to tasks by cookie before their lists are taken apart.

    A log row moves once, with one copy of its long cookie id, instead of once for
    every segment that it lists.  Groupings by cookie, or by cookie and another key,
    then need no further shuffle, and no task that reads the log holds its pairs in
    memory.  A very active cookie's rows meet in one task, which keeps only its
    distinct keys.
    """
    return rows.filter("cookie_id is not null").repartition("cookie_id")


def cookie_segment_pairs(log: DataFrame) -> DataFrame:
    """Distinct (cookie_id, segment) memberships, NULL cookies and segments left out.

    This is the exact form of the segment rollup's cookie sets.  The result is
    partitioned by cookie (see ``rows_by_cookie``).
    """
    return (
        rows_by_cookie(log.select("cookie_id", "segments"))
        .select("cookie_id", F.explode("segments").alias("segment"))
        .filter(F.col("segment").isNotNull())
        .distinct()
    )
