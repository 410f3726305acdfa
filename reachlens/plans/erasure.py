"""A stored log with its rollups from which single cookies can be erased.

A sketch cannot forget a cookie, so a rollup that held one has to be built again
from log rows.  To keep that small, the log and both rollups are stored by cookie
bucket (a hash of the cookie): the rollups hold one sketch per key and bucket, and
readers merge them.  Erasing some cookies then reads and writes only their buckets,
and of these buckets' rollups only the keys that the cookies touched are built anew.

All three tables change by one entry of the ledger.  A run that stops before it
changes nothing and can simply be repeated.  Nothing is deleted here: the folders
that an erasure replaced still hold the cookies until ``replaced_folders`` are removed
by whoever looks after the storage.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reachlens.functions.sketches import DEFAULT_LG_K
from reachlens.operators.rollups import packed_rollup, sketch_rollup, with_reach
from reachlens.operators.segments import explode_segments
from reachlens.plans.incremental import ACTIVITY, SEGMENTS, Rollup, merge_rollups
from reachlens.sources import schemas, versioned
from reachlens.util import as_list

BUCKETS = 64
BUCKET = "cookie_bucket"
#: Buckets of the stored log that one task reads, at most, when segments are rolled up.
BUCKETS_READ = 8
LOG = "log"
_SCHEMAS = {LOG: schemas.IMPRESSION_LOG_TIMED, ACTIVITY.name: ACTIVITY.schema, SEGMENTS.name: SEGMENTS.schema}


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("cookie_id"), F.lit(buckets)).cast("int").alias(BUCKET)


def _live(done: list[versioned.Commit]) -> dict[str, list[int]]:
    """The buckets that each version folder still stands for: those that no later one replaced."""
    latest = {int(bucket): c.version for c in done for bucket in c.extra.split(",")}
    return {version: [b for b, v in latest.items() if v == version] for version in dict.fromkeys(latest.values())}


def read_buckets(spark: SparkSession, path: str, table: str, only: Iterable[int] | None = None) -> DataFrame:
    """A stored table with its bucket column: ``log``, ``activity`` or ``segments``, or some buckets of it."""
    schema = StructType([*_SCHEMAS[table].fields, StructField(BUCKET, IntegerType())])
    parts = []
    for version, buckets in _live(versioned.commits(spark, path)).items():
        wanted = buckets if only is None else sorted(set(buckets) & set(only))
        if wanted:
            parts.append(spark.read.schema(schema).parquet(os.path.join(version, table)).filter(F.col(BUCKET).isin(wanted)))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return read_buckets(spark, path, LOG).drop(BUCKET)


def read_rollup(spark: SparkSession, path: str, rollup: Rollup = ACTIVITY, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """A stored rollup, merged over the buckets, with ``reach``."""
    return with_reach(merge_rollups(read_buckets(spark, path, rollup.name), rollup.keys, lg_k))


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Bucket folders that erasures replaced.  They may hold erased cookies and are read no more."""
    done = versioned.commits(spark, path)
    live = _live(done)
    return [
        os.path.join(c.version, table, f"{BUCKET}={bucket}")
        for c in done for bucket in c.extra.split(",") if int(bucket) not in live.get(c.version, []) for table in _SCHEMAS
    ]


def _roll_up(log: DataFrame, rollup: Rollup, buckets: Iterable[int], lg_k: int) -> DataFrame:
    """The rollup of the stored log's rows by bucket and key.

    Ads on sites are nearly as many as log rows, so their rows are not moved: one task
    reads a bucket and rolls it up.  Take more buckets for a log of many hundred GB.
    """
    if rollup is SEGMENTS:
        pairs = explode_segments(log, [BUCKET, "cookie_id", "impressions", "clicks"])
        return packed_rollup(pairs, "segment", [BUCKET], lg_k=lg_k, share=BUCKETS_READ)
    parts = [log.filter(F.col(BUCKET) == bucket).coalesce(1) for bucket in buckets]
    # without the outer coalesce, which moves nothing, Spark sees single partitions and unites them in one task
    return reduce(DataFrame.unionByName, [
        sketch_rollup(part, [BUCKET, *rollup.keys], lg_k=lg_k, map_tasks=1).coalesce(2) for part in parts])


def _write_dealt(rows: DataFrame, version: str, table: str) -> None:
    rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(os.path.join(version, table))


def _write(rows: DataFrame, version: str, table: str) -> None:
    # one bucket may be much larger than others, as that of a very active cookie: it is split over several files
    _write_dealt(rows.hint("rebalance", F.col(BUCKET)), version, table)


def store_log(spark: SparkSession, log: DataFrame, path: str, buckets: int = BUCKETS, lg_k: int = DEFAULT_LG_K) -> None:
    """Store a log and its rollups for erasure; does nothing where ``path`` has them already."""
    if versioned.commits(spark, path):
        return
    version = versioned.new_version_path(path, 1)
    _write(log.select("*", _bucket(buckets)), version, LOG)
    stored = spark.read.schema(StructType([*_SCHEMAS[LOG].fields, StructField(BUCKET, IntegerType())])).parquet(os.path.join(version, LOG))
    _write_dealt(_roll_up(stored, ACTIVITY, range(buckets), lg_k), version, ACTIVITY.name)
    _write(_roll_up(stored, SEGMENTS, range(buckets), lg_k), version, SEGMENTS.name)
    versioned.commit(spark, path, 1, f"{buckets} buckets", version, clock=buckets, extra=",".join(map(str, range(buckets))))


def _same_key(left: DataFrame, right: DataFrame, keys: Iterable[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in (BUCKET, *keys)])


def erase_cookies(spark: SparkSession, path: str, cookies: Iterable[str] | None, lg_k: int = DEFAULT_LG_K) -> int:
    """Remove every trace of some cookies from the stored log and rollups; returns the buckets that changed.

    Ids are matched exactly; NULL ones and those that the log lacks change nothing.
    """
    done = versioned.commits(spark, path)
    wanted = [(c,) for c in set(as_list(cookies)) if c is not None]
    if not wanted or not done:
        return 0
    ids = spark.createDataFrame(wanted, "cookie_id string")
    where = [row[0] for row in ids.select(_bucket(done[0].clock)).distinct().collect()]
    erased = read_buckets(spark, path, LOG, where).join(F.broadcast(ids) if len(wanted) <= 100_000 else ids, "cookie_id", "left_semi")
    changed = sorted(row[0] for row in erased.select(BUCKET).distinct().collect())
    if not changed:
        return 0
    seq = done[-1].seq + 1
    version = versioned.new_version_path(path, seq)
    rest = read_buckets(spark, path, LOG, changed).join(ids, "cookie_id", "left_anti")
    _write(rest.select(*_SCHEMAS[LOG].names, BUCKET), version, LOG)
    rest = spark.read.schema(rest.select(*_SCHEMAS[LOG].names, BUCKET).schema).parquet(os.path.join(version, LOG))
    for rollup in (ACTIVITY, SEGMENTS):
        touched = erased if rollup is ACTIVITY else explode_segments(erased, [BUCKET])
        touched = touched.select(BUCKET, *rollup.keys).distinct()
        before, after = read_buckets(spark, path, rollup.name, changed), _roll_up(rest, rollup, changed, lg_k)
        kept = before.join(touched, _same_key(before, touched, rollup.keys), "left_anti")
        anew = after.join(touched, _same_key(after, touched, rollup.keys), "left_semi")
        _write(kept.unionByName(anew), version, rollup.name)
    versioned.commit(spark, path, seq, f"erasure {seq}", version, extra=",".join(map(str, changed)))
    return len(changed)
