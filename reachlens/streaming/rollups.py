"""Streaming rollups: the activity rollup and hourly reach, kept as stored tables.

Both jobs read the log as a file stream under its fixed schema, with progress
in a Structured Streaming checkpoint, and write to a versioned table (see
``reachlens.sources.versioned``) whose ledger records the batch id, so a batch
replayed after a restart is skipped: no row is lost and none is counted twice.

The activity rollup is a streaming aggregation: the per-key sketches and sums
live in the state store of the checkpoint, and in update mode each batch
emits only the keys it changed, whose rows are added to the stored table; readers
take each key's latest one.

Hourly reach closes windows on the arrival clock.  A row counts in the UTC
clock hour of its ``event_time`` only if its ``ingest_time`` is before the
window end plus the allowed lateness; a window is emitted once, in the first
batch whose latest ``ingest_time`` passes that deadline, because no row that
could still count for it can arrive after that.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reachlens.functions.sketches import DEFAULT_LG_K, build_sketch, merge_sketches, sketch_size
from reachlens.operators.rollups import MEASURES, with_reach
from reachlens.plans.incremental import APPENDS, WHOLE, parts
from reachlens.plans.timeline import MICROS_PER_HOUR
from reachlens.sources import schemas, versioned

WINDOW_KEYS = ["ad_id", "window_start"]
_HOURLY_SCHEMA = "ad_id string, window_start timestamp, cookies_sketch binary, impressions bigint, clicks bigint"


def log_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a file stream under the fixed eight-column schema.

    ``source_path`` is the folder new log files land in.  A single local
    file is also accepted: its folder is watched with a file-name filter.
    """
    reader = spark.readStream.schema(schemas.IMPRESSION_LOG_TIMED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source_path):
        folder, name = os.path.split(source_path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, timeout: float | None = None,
         output_mode: str = "append"):
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination(timeout)
    return query


def upsert_changed_keys(spark: SparkSession, changed: DataFrame, batch_id: int, table_path: str,
                        appends: int = APPENDS) -> None:
    """Add the rows of the keys a batch changed to the stored table, once per batch id.

    ``changed`` holds the full current state of each changed (ad_id, site_id).
    Readers take each key's latest row; after ``appends`` batches these are written
    once as a whole, so a batch costs what it changed and not the size of the table.
    """
    done = versioned.commits(spark, table_path)
    tag = f"batch-{batch_id}"
    if any(c.tag == tag for c in done):
        return
    seq = (done[-1].seq + 1) if done else 1
    version = versioned.write_version(changed.select(*schemas.ACTIVITY_LOG.names, F.lit(seq).cast("bigint").alias("seq")), table_path, seq)
    versioned.commit(spark, table_path, seq, tag, version)
    done = versioned.commits(spark, table_path)
    if len(parts(done)) > appends:
        whole = versioned.write_version(_latest(spark, done).withColumn("seq", F.lit(seq + 1).cast("bigint")), table_path, seq + 1)
        versioned.commit(spark, table_path, seq + 1, WHOLE, whole)


def _latest(spark: SparkSession, done: list[versioned.Commit]) -> DataFrame:
    """Each key's row of the last batch that changed it."""
    if not done:
        return spark.createDataFrame([], schemas.ACTIVITY_LOG)
    rows = spark.read.schema(StructType([*schemas.ACTIVITY_LOG.fields, StructField("seq", LongType())])).parquet(*parts(done))
    last = rows.groupBy("ad_id", "site_id").agg(F.max_by(F.struct("cookies_sketch", *MEASURES), "seq").alias("last"))
    return last.select("ad_id", "site_id", "last.*")


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The rollup as the last batch left it, with ``reach``; empty before the first."""
    return with_reach(_latest(spark, versioned.commits(spark, table_path)))


def streaming_activity_rollup(spark: SparkSession, source_path: str, table_path: str,
                              lg_k: int = DEFAULT_LG_K, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Consume the log stream into the stored activity rollup; return the rollup.

    With ``available_now`` the job processes what is there and stops, and a
    later call resumes from the checkpoint, state included.
    """
    stream = log_stream(spark, source_path, max_files_per_trigger)
    state = stream.groupBy("ad_id", "site_id").agg(
        build_sketch("cookie_id", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])

    def handler(changed: DataFrame, batch_id: int) -> None:
        upsert_changed_keys(spark, changed, batch_id, table_path)

    _run(state, handler, os.path.join(table_path, "_checkpoint"), available_now, output_mode="update")
    return read_rollup(spark, table_path)


def _hour_start_micros() -> F.Column:
    micros = F.unix_micros("event_time")
    return micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))


def counted_rows(rows: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Rows that count in their event hour: ad and time present, arrived before the deadline."""
    start = _hour_start_micros()
    deadline = start + F.lit((1 + lateness_hours) * MICROS_PER_HOUR)
    return rows.filter(
        F.col("ad_id").isNotNull() & F.col("event_time").isNotNull()
        & (F.unix_micros("ingest_time") < deadline)
    ).select("ad_id", F.timestamp_micros(start).alias("window_start"), "cookie_id", *MEASURES)


def merge_hourly_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                       lateness_hours: int = 2, lg_k: int = DEFAULT_LG_K) -> None:
    """Fold one micro-batch into the open windows and emit the windows it closes."""
    done = versioned.commits(spark, table_path)
    tag = f"batch-{batch_id}"
    if any(c.tag == tag for c in done):
        return
    seq = (done[-1].seq + 1) if done else 1
    prev_clock = done[-1].clock if done else None
    batch_clock = batch.agg(F.max(F.unix_micros("ingest_time"))).collect()[0][0]
    known = [c for c in (prev_clock, batch_clock) if c is not None]
    clock = max(known) if known else None
    partial = counted_rows(batch, lateness_hours).groupBy(*WINDOW_KEYS).agg(
        build_sketch("cookie_id", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])
    cols = [*WINDOW_KEYS, "cookies_sketch", *MEASURES]
    current = versioned.current_version(spark, table_path)
    rows = partial.select(*cols)
    if current is not None:
        try:
            rows = spark.read.schema(_HOURLY_SCHEMA).parquet(current).select(*cols).unionByName(rows)
        except AnalysisException:
            pass
    merged = rows.groupBy(*WINDOW_KEYS).agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])
    is_closed = F.lit(False) if clock is None else (
        F.unix_micros("window_start") + F.lit((1 + lateness_hours) * MICROS_PER_HOUR) <= F.lit(clock))
    staged = merged.withColumn("closed", is_closed)
    version = versioned.new_version_path(table_path, seq)
    staged.write.mode("errorifexists").partitionBy("closed").parquet(version)
    open_path = os.path.join(version, "closed=false")
    emitted = os.path.join(version, "closed=true")
    versioned.commit(spark, table_path, seq, tag, open_path, clock, emitted)


def read_hourly(spark: SparkSession, table_path: str, lg_k: int = DEFAULT_LG_K,
                include_open: bool = False) -> DataFrame:
    """Emitted windows: ``ad_id, window_start, reach, impressions, clicks``.

    ``include_open`` adds the windows that later rows may still change.  Rows
    that arrived in time but were read after their window was emitted are
    emitted again as a part of it, so the parts of a window are merged here.
    """
    schema = _HOURLY_SCHEMA
    paths = [c.extra for c in versioned.commits(spark, table_path) if c.extra]
    still_open = versioned.current_version(spark, table_path)
    if include_open and still_open:
        paths.append(still_open)
    existing = []
    for p in paths:
        try:
            spark.read.schema(schema).parquet(p)
            existing.append(p)
        except AnalysisException:
            continue
    if not existing:
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(*existing)
    merged = df.groupBy(*WINDOW_KEYS).agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])
    return merged.select(*WINDOW_KEYS, sketch_size("cookies_sketch").alias("reach"), *MEASURES)


def hourly_reach_stream(spark: SparkSession, source_path: str, table_path: str, lateness_hours: int = 2,
                        lg_k: int = DEFAULT_LG_K, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Stream the log into hourly reach per ad; return its windows.

    With ``available_now`` the source is read to its end and the windows still
    open then are returned too; they stay open for the next run.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_hourly_batch(spark, batch, batch_id, table_path, lateness_hours, lg_k)

    _run(log_stream(spark, source_path, max_files_per_trigger), handler,
         os.path.join(table_path, "_checkpoint"), available_now)
    return read_hourly(spark, table_path, lg_k, include_open=available_now)
