"""Jobs on cookies move each log row once, before its segment list is taken apart."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from reachlens.operators import rollups, segments
from reachlens.plans import  exact, repair
from tests.fixtures import log_df


@pytest.fixture
def log(spark):
    return log_df(spark, [("ad1", "s", f"c{n % 3}", 1, 0, ["a", "b", None]) for n in range(9)]).withColumn(
        "event_time", F.lit("2026-03-02").cast("timestamp"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pairs_moved(df) -> list[str]:
    return re.findall(r"hashpartitioning\(cookie_id#\d+, segment#\d+", _plan(df))


def test_composition_moves_no_pairs(log):
    assert not _pairs_moved(exact.segment_composition(log, ["ad1"], []))


def test_repair_leaves_popular_ads_where_they_are(spark, log):
    catalog = spark.createDataFrame([("AD1 ",)], "ad_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        named = repair.with_catalog_ads(log, catalog)
        assert re.search(r"BroadcastHashJoin \[ad_id#\d+\], \[raw#\d+\], LeftOuter", _plan(named))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {row["ad_id"] for row in named.collect()} == {"AD1 "}


@pytest.fixture
def crowd(spark):
    """A thousand cookies with two rows each, a busy one, empty and missing ones, and odd lists and measures."""
    rows = [("ad", "s", f"c{n % 1000}", n, None, [f"s{n % 7}", f"s{n % 3}", None][:n % 5]) for n in range(2000)]
    rows += [("ad", "s", cookie, 1, 2, ["s1", "s1", "s9"]) for cookie in ["busy"] * 300 + [None] * 200 + [""]]
    return rows + [("ad", "s", "c1", None, None, ["unmeasured"]), ("ad", "s", "c1", 5, 5, None), rows[7], rows[7]]


def test_exact_segment_reach_holds_no_pairs_where_the_log_is_read(spark, crowd, monkeypatch):
    monkeypatch.setattr(rollups, "TASK_ROWS", 500)
    plan = _plan(rollups.segment_rollup_exact(log_df(spark, crowd)))
    assert re.search(r"Exchange hashpartitioning\(cookie_id#\d+, \d+\), REPARTITION_BY_NUM", plan)
    pairs = re.findall(r"Exchange hashpartitioning\(segment#\d+, cookie_id#\d+", plan)
    assert len(pairs) == 1  # of busy cookies


def test_exact_segment_reach_of_busy_and_other_cookies_adds_up(spark, crowd, monkeypatch):
    monkeypatch.setattr(rollups, "TASK_ROWS", 500)
    log = log_df(spark, crowd)
    busy = {row[0] for row in log.filter(segments.is_busy(log)).select("cookie_id").distinct().collect()}
    assert {None, "busy"} <= busy and len(busy) < 600
    want = {}
    for _, _, cookie, impressions, clicks, listed in crowd:
        for segment in listed or []:
            of_segment = want.setdefault(segment, (set(), [], []))
            of_segment[0].update({cookie} - {None})
            of_segment[1].extend([impressions] if impressions is not None else [])
            of_segment[2].extend([clicks] if clicks is not None else [])
    assert {tuple(row) for row in rollups.segment_rollup_exact(log).collect()} == {
        (segment, len(cookies), *(sum(m) if m else None for m in measures)) for segment, (cookies, *measures) in want.items()}


def test_exact_segment_reach_of_an_empty_log(spark):
    assert rollups.segment_rollup_exact(log_df(spark, [])).collect() == []
