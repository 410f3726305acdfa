"""Keep the stored ad-and-site and segment rollups current, one ingest day at a time.

An ingest day is the UTC date of ``ingest_time``.  A run rolls up the days not yet
applied, in one pass over their rows, and appends the result to the stored tables;
readers merge what was appended: sketches are unioned, sums added (NULL plus x is
x), NULL keys match.  So a nightly run reads and writes one day, however large the
tables are.  After many appends the merged tables are written once as a whole.

Both rollups are committed by one entry of the ledger, with the days it covers.
Applying a day twice changes nothing, and a run stopped before its commit leaves
the tables as they were.  Days may be applied in any order; the result equals the
one-shot rollup.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlens.functions.sketches import DEFAULT_LG_K, merge_sketches
from reachlens.operators.rollups import MEASURES, activity_rollup, segment_rollup, with_reach
from reachlens.plans.timeline import MICROS_PER_DAY, utc_day
from reachlens.sources import schemas, versioned

_EPOCH = dt.date(1970, 1, 1)
#: Appends after which the merged tables are written as a whole.
APPENDS = 32
WHOLE = "whole"


@dataclass(frozen=True)
class Rollup:
    """One of the stored rollups: its folder, keys, schema and how the log is rolled up."""

    name: str
    keys: tuple[str, ...]
    schema: StructType
    build: object


ACTIVITY = Rollup("activity", ("ad_id", "site_id"), schemas.ACTIVITY_LOG, activity_rollup)
SEGMENTS = Rollup("segments", ("segment",), schemas.SEGMENT_LOG, segment_rollup)
BOTH = (ACTIVITY, SEGMENTS)


def merge_rollups(rows: DataFrame, keys: tuple[str, ...] = ACTIVITY.keys, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row per key from rollup rows of any parts of the log."""
    return rows.groupBy(*keys).agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])


def ingest_days(log: DataFrame) -> list[dt.date]:
    """The distinct UTC ingest dates of the log (a few dozen; bounded by the time span)."""
    rows = log.select(utc_day("ingest_time").alias("day")).distinct().collect()
    return sorted(r["day"] for r in rows if r["day"] is not None)


def _start(day: dt.date):
    return F.timestamp_micros(F.lit((day - _EPOCH).days * MICROS_PER_DAY))


def rows_outside(log: DataFrame, days: set[dt.date]) -> DataFrame:
    """Log rows ingested on none of ``days``, as ranges of ``ingest_time`` that the scan can skip files by."""
    numbered = enumerate(sorted(days))
    for _, run in itertools.groupby(numbered, key=lambda entry: entry[1] - dt.timedelta(entry[0])):
        run = [day for _, day in run]
        log = log.filter((F.col("ingest_time") < _start(run[0])) | (F.col("ingest_time") >= _start(run[-1] + dt.timedelta(1))))
    return log


def rows_of(log: DataFrame, days: list[dt.date]) -> DataFrame:
    """Log rows ingested on one of ``days``."""
    span = log.filter((F.col("ingest_time") >= _start(min(days))) & (F.col("ingest_time") < _start(max(days) + dt.timedelta(1))))
    return span.filter(utc_day("ingest_time").isin(days))


def applied_days(done: list[versioned.Commit]) -> set[dt.date]:
    return {dt.date.fromisoformat(c.tag) for c in done if c.tag != WHOLE}


def parts(done: list[versioned.Commit]) -> list[str]:
    """Folders whose rows make up the tables: the last whole one and what was appended since."""
    whole = max((i for i, c in enumerate(done) if c.tag == WHOLE), default=0)
    return list(dict.fromkeys(c.version for c in done[whole:]))


def _read(spark: SparkSession, done: list[versioned.Commit], rollup: Rollup, lg_k: int) -> DataFrame:
    folders = [os.path.join(part, rollup.name) for part in parts(done)]
    if not folders:
        return spark.createDataFrame([], rollup.schema)
    rows = spark.read.schema(rollup.schema).parquet(*folders)
    # one folder holds every key once
    return merge_rollups(rows, rollup.keys, lg_k) if len(folders) > 1 else rows


def read_rollup(spark: SparkSession, table_path: str, rollup: Rollup = ACTIVITY, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """A stored rollup with ``reach``; empty before the first commit."""
    return with_reach(_read(spark, versioned.commits(spark, table_path), rollup, lg_k))


def _write(tables: dict[str, DataFrame], table_path: str, seq: int) -> str:
    version = versioned.new_version_path(table_path, seq)
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(os.path.join(version, name))
    return version


def apply_days(spark: SparkSession, log: DataFrame, table_path: str, days: list[dt.date] | None = None,
               rollups: tuple[Rollup, ...] = BOTH, lg_k: int = DEFAULT_LG_K, appends: int = APPENDS) -> list[dt.date]:
    """Add the ingest days (all that the log has, or ``days``) not yet applied; returns those added.

    A day counts as applied whatever arrives later, so leave the current day out
    until it is over.
    """
    done = versioned.commits(spark, table_path)
    applied = applied_days(done)
    new = ingest_days(rows_outside(log, applied)) if days is None else sorted(set(days) - applied)
    if not new:
        return []
    seq = done[-1].seq + 1 if done else 1
    rows = rows_of(log, new)
    version = _write({r.name: r.build(rows, lg_k=lg_k) for r in rollups}, table_path, seq)
    added = [versioned.Commit(seq + i, day.isoformat(), version, None, None) for i, day in enumerate(new)]
    versioned.commit_all(spark, table_path, added)
    done += added
    if len(parts(done)) > appends:
        seq = done[-1].seq + 1
        version = _write({r.name: _read(spark, done, r, lg_k) for r in rollups}, table_path, seq)
        versioned.commit(spark, table_path, seq, WHOLE, version)
    return new


def incremental_rollup_merge(spark: SparkSession, log: DataFrame, table_path: str,
                             days: list[dt.date] | None = None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Apply every ingest day (or ``days``) not yet applied, then return the stored ad-and-site rollup."""
    apply_days(spark, log, table_path, days, (ACTIVITY,), lg_k)
    return read_rollup(spark, table_path, lg_k=lg_k)
