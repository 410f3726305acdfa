"""Week-over-week reach of every segment, from stored weekly sketches.

The stored table holds one cookie sketch per segment and week, so it grows with
the taxonomy and the calendar, not with the log.  An update reads only log rows
that arrived since the last one and unions them into the sketch of the week they
belong to, however late they are.  Adding a row twice changes nothing, so an
update that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.sketches import DEFAULT_LG_K, merge_sketches, sketch_size
from reachlens.plans.timeline import weekly_segment_rollup
from reachlens.sources import versioned

WEEKLY_SKETCHES = "week date, segment string, cookies_sketch binary"


def read_weeks(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored weekly sketches; empty before the first update."""
    version = versioned.current_version(spark, table_path)
    if version is None:
        return spark.createDataFrame([], WEEKLY_SKETCHES)
    return spark.read.schema(WEEKLY_SKETCHES).parquet(version)


def update_weeks(spark: SparkSession, log: DataFrame, table_path: str, lg_k: int = DEFAULT_LG_K) -> None:
    """Merge the log rows that arrived since the last update into the stored weeks."""
    done = versioned.commits(spark, table_path)
    if done:
        # rows of the same instant may have come after the last update, so they are read again
        log = log.filter(F.col("ingest_time") >= F.timestamp_micros(F.lit(done[-1].clock)))
    clock = log.agg(F.unix_micros(F.max("ingest_time"))).first()[0]
    if clock is None:
        return
    arrived = weekly_segment_rollup(log.filter(F.col("ingest_time") <= F.timestamp_micros(F.lit(clock))), lg_k)
    arrived = arrived.select(F.col("week_start").alias("week"), "segment", "cookies_sketch")
    merged = (
        read_weeks(spark, table_path).unionByName(arrived)
        .groupBy("week", "segment").agg(merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"))
    )
    seq = done[-1].seq + 1 if done else 1
    version = versioned.write_version(merged, table_path, seq)
    versioned.commit(spark, table_path, seq, f"until {clock}", version, clock=clock)


def segment_reach_trend(weeks: DataFrame) -> DataFrame:
    """``segment, week, reach, previous_reach, change`` from weekly sketches.

    A segment has a row for every week in which it or its previous week occurs,
    up to the last week stored.  ``previous_reach`` and ``change`` are NULL when
    the week before holds no segment at all.
    """
    reach = sketch_size("cookies_sketch")
    nothing = F.lit(None).cast("long")
    both = F.array(
        F.struct("week", reach.alias("reach"), nothing.alias("previous")),
        F.struct(F.date_add("week", 7).alias("week"), nothing.alias("reach"), reach.alias("previous")),
    )
    paired = weeks.select("segment", F.inline(both)).groupBy("segment", "week").agg(
        F.coalesce(F.max("reach"), F.lit(0)).alias("reach"), F.max("previous").alias("previous"))
    known = weeks.select(F.date_add("week", 7).alias("week"), F.lit(True).alias("follows")).distinct()
    last = weeks.agg(F.max("week")).first()[0]
    previous = F.when(F.col("follows"), F.coalesce("previous", F.lit(0)))
    return (
        paired.filter(F.col("week") <= F.lit(last).cast("date")).join(known, "week", "left")
        .select("segment", "week", "reach", previous.alias("previous_reach"), (F.col("reach") - previous).alias("change"))
    )
