"""Reach over time: daily, running and seven-day rolling reach per ad.

A row's day is the UTC date of ``event_time``, computed from the epoch so it
does not depend on the session time zone.  Daily sketches are built once;
running and rolling reach then union those small daily sketches over window
frames partitioned by ad (a few dozen rows per ad), so the log is read and
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.sketches import DEFAULT_LG_K, merge_sketches, sketch_size
from reachlens.operators.rollups import DEFAULT_FAN_IN, MEASURES, sketch_rollup

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(col: str = "event_time") -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / MICROS_PER_DAY).cast("int"))


def daily_sketches(log: DataFrame, lg_k: int = DEFAULT_LG_K, fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """``ad_id, day, cookies_sketch, impressions, clicks`` for rows with an ad and an event time."""
    rows = log.filter(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "ad_id", utc_day().alias("day"), "cookie_id", *MEASURES)
    return sketch_rollup(rows, ["ad_id", "day"], lg_k=lg_k, fan_in=fan_in)


def daily_ad_reach(log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Reach and measures of every ad on every day it ran, by event time."""
    return daily_sketches(log, lg_k).select(
        "ad_id", "day", sketch_size("cookies_sketch").alias("reach"), *MEASURES)


def _windowed(log: DataFrame, frame, lg_k: int) -> DataFrame:
    daily = daily_sketches(log, lg_k)
    return daily.select(
        "ad_id", "day",
        sketch_size(merge_sketches("cookies_sketch", lg_k).over(frame)).alias("reach"),
        F.sum("impressions").over(frame).alias("impressions"),
    )


def cumulative_ad_reach(log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Running reach of every ad: distinct cookies up to and including each day it ran."""
    frame = Window.partitionBy("ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _windowed(log, frame, lg_k)


def rolling_7day_ad_reach(log: DataFrame, lg_k: int = DEFAULT_LG_K, days: int = 7) -> DataFrame:
    """Reach over each day the ad ran and the ``days - 1`` calendar days before it."""
    frame = (
        Window.partitionBy("ad_id").orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return _windowed(log, frame, lg_k)


def iso_week_start(day_col: str = "day") -> Column:
    """The Monday starting the ISO week of a date."""
    day = F.col(day_col)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def weekly_segment_rollup(log: DataFrame, lg_k: int = DEFAULT_LG_K, fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """The segment rollup per ISO week (Monday start, UTC) of event time.

    One row per (week_start, segment) with rows: a cookie sketch, ``reach``
    and the summed measures of every (row, element) pair.  Rows without an
    event time are left out.  Stored weekly sketches let planners compare
    and merge segment reach across weeks without rereading the log.
    """
    rows = log.filter(F.col("event_time").isNotNull()).select(
        utc_day().alias("day"), "cookie_id", *MEASURES, "segments")
    pairs = rows.select(iso_week_start().alias("week_start"), "cookie_id", *MEASURES,
                        F.explode("segments").alias("segment"))
    rolled = sketch_rollup(pairs, ["week_start", "segment"], lg_k=lg_k, fan_in=fan_in)
    return rolled.select("week_start", "segment", "cookies_sketch",
                         sketch_size("cookies_sketch").alias("reach"), *MEASURES)


def late_arrival_summary(log: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per event day: rows, rows arriving over ``late_hours`` late, and the largest delay in hours."""
    delay = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    rows = log.filter(F.col("event_time").isNotNull()).select(utc_day().alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay") > late_hours * MICROS_PER_HOUR).alias("late_rows"),
        (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )
