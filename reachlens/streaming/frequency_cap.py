"""Alerts while the log streams in: cookies that a campaign shows more in a day than its cap allows.

State is one small count per campaign, cookie and UTC day, kept in groups of many
cookies, as every group costs a call.  A row counts if it arrives before its day's end
plus an allowed delay; once the arrival clock passes that, a timer drops the day's counts.  Alerts go to a file sink that the stream's checkpoint keeps
consistent, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from reachlens.plans.timeline import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from reachlens.streaming.rollups import log_stream

#: Groups that the cookies of one day are dealt into.
BUCKETS = 64
#: An arrival earlier than any other.
BEFORE = np.iinfo(np.int64).min
COUNTED = ["campaign_id", "cookie_id"]
ALERTS = "campaign_id bigint, cookie_id string, day date, exceeded_at timestamp"


def count_rows(seen: pd.DataFrame | None, parts: Iterator[pd.DataFrame], cap: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The counts after some rows, and the rows, in any order, with which a cookie exceeds ``cap`` at first.

    ``seen`` has the counts before as rows that arrived ``BEFORE`` all others.
    """
    rows = pd.concat([seen, *parts])[[*COUNTED, "arrived", "impressions"]].sort_values("arrived", kind="stable")
    of_cookie = rows.groupby(COUNTED, sort=False)["impressions"]
    total = of_cookie.cumsum()
    exceeding = rows[(total > cap) & (total - rows["impressions"] <= cap) & (rows["arrived"] > BEFORE)]
    return of_cookie.sum().reset_index().assign(arrived=BEFORE), exceeding


def first_excess(seen: int, rows: Iterator[pd.DataFrame], cap: int) -> tuple[int, int | None]:
    """One cookie's count after some rows (``arrived``, ``impressions``), and when it first exceeded ``cap``, if it does."""
    one = dict.fromkeys(COUNTED, 0)
    before = pd.DataFrame([{**one, "arrived": BEFORE, "impressions": seen}])
    counts, exceeding = count_rows(before, (part.assign(**one) for part in rows), cap)
    return int(counts["impressions"].iloc[0]), int(exceeding["arrived"].iloc[0]) if len(exceeding) else None


def cap_alerts(stream: DataFrame, ad_catalog: DataFrame, cap: int = 10, lateness_hours: int = 2,
               out_of_order: str = "10 minutes") -> DataFrame:
    """``campaign_id, cookie_id, day, exceeded_at``: one row when a cookie's impressions exceed ``cap``.

    ``stream`` arrives in order of ``ingest_time``, give or take ``out_of_order``.
    NULL and negative impressions count as none.
    """
    if cap < 1:
        raise ValueError("cap must be a positive integer")
    day_end = (F.unix_date("day") + 1) * F.lit(MICROS_PER_DAY)
    counted = (
        stream.withWatermark("ingest_time", out_of_order)
        .filter("cookie_id is not null and impressions > 0")
        .select("ad_id", "cookie_id", "impressions", "ingest_time", F.unix_micros("ingest_time").alias("arrived"), utc_day().alias("day"))
        .withColumn("deadline", day_end + lateness_hours * MICROS_PER_HOUR).filter("arrived < deadline")
        .join(ad_catalog.select("ad_id", "campaign_id"), "ad_id")
        .select("campaign_id", "cookie_id", F.unix_date("day").alias("day"), "ingest_time", "arrived", "impressions",
                F.pmod(F.xxhash64(*COUNTED), F.lit(BUCKETS)).alias("bucket"))
    )

    def watch(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        *keys, counts = state.get if state.exists else ([], [], [])
        seen = pd.DataFrame({**dict(zip(COUNTED, keys)), "arrived": BEFORE, "impressions": counts})
        seen, exceeding = count_rows(seen if len(seen) else None, rows, cap)
        if len(exceeding):
            yield exceeding.assign(day=key[0], exceeded_at=exceeding["arrived"])[[*COUNTED, "day", "exceeded_at"]]
        deadline = ((int(key[0]) + 1) * MICROS_PER_DAY + lateness_hours * MICROS_PER_HOUR) // 1000
        if deadline > state.getCurrentWatermarkMs():
            state.update(tuple(seen[name].tolist() for name in (*COUNTED, "impressions")))
            state.setTimeoutTimestamp(int(deadline))
        elif state.exists:
            state.remove()

    alerts = counted.groupBy("day", "bucket").applyInPandasWithState(
        watch, "campaign_id bigint, cookie_id string, day int, exceeded_at bigint",
        "campaign_id array<bigint>, cookie_id array<string>, seen array<bigint>", "append", "EventTimeTimeout")
    return alerts.select("campaign_id", "cookie_id", F.date_from_unix_date("day").alias("day"),
                         F.timestamp_micros("exceeded_at").alias("exceeded_at"))


def frequency_cap_stream(spark: SparkSession, source_path: str, ad_catalog: DataFrame, table_path: str, cap: int = 10,
                         lateness_hours: int = 2, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """Watch the log stream and store its alerts; returns all stored so far.

    With ``available_now`` the job processes what is there and stops, and a later
    call resumes from the checkpoint.
    """
    alerts = cap_alerts(log_stream(spark, source_path, max_files_per_trigger), ad_catalog, cap, lateness_hours)
    sink = os.path.join(table_path, "alerts")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", os.path.join(table_path, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    writer.start(sink).awaitTermination()
    return spark.read.schema(ALERTS).parquet(sink)
