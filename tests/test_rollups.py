"""Rollups: hand-derived expectations, edge cases and stored round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reachlens.functions.sketches import sketch_size
from reachlens.operators import rollups
from reachlens.operators.segments import distinct_segments, explode_segments
from tests.fixtures import edge_cases, log_df, rollup_rows


def _triples(df, key):
    return {tuple(r[k] for k in key): (r["reach"], r["impressions"], r["clicks"]) for r in df.collect()}


def test_activity_rollup(spark):
    got = _triples(rollups.with_reach(rollups.activity_rollup(rollup_rows(spark))), ["ad_id", "site_id"])
    assert got == {("bmw", "forbes.com"): (2, 15, 3), ("bmw", "auto.com"): (1, 7, 0)}


def test_segment_rollup(spark):
    got = _triples(rollups.with_reach(rollups.segment_rollup(rollup_rows(spark))), ["segment"])
    assert len(got) == 6
    assert got[("income:50000",)] == (2, 15, 3)


def test_activity_rollup_edge_cases(spark):
    got = _triples(rollups.with_reach(rollups.activity_rollup(edge_cases(spark))), ["ad_id", "site_id"])
    assert got == {
        (None, "y"): (1, 32, 1), ("a", "x"): (1, 3, 1), ("a", "y"): (1, 4, 0),
        ("b", "x"): (0, 8, 1), ("b", "y"): (1, 16, 0), ("b", "z"): (1, None, None),
    }


def test_segment_rollup_edge_cases(spark):
    got = _triples(rollups.with_reach(rollups.segment_rollup(edge_cases(spark))), ["segment"])
    assert got == {(None,): (1, None, None), ("s",): (2, 11, 1), ("t",): (1, 9, 1)}


def test_exact_rollups_match_edge_cases(spark):
    got = _triples(rollups.activity_rollup_exact(edge_cases(spark)), ["ad_id", "site_id"])
    assert got[("b", "x")] == (0, 8, 1) and got[("b", "y")] == (1, 16, 0)
    seg = _triples(rollups.segment_rollup_exact(edge_cases(spark)), ["segment"])
    assert seg == {(None,): (1, None, None), ("s",): (2, 11, 1), ("t",): (1, 9, 1)}


def test_explode_and_distinct_segments(spark):
    log = edge_cases(spark)
    assert explode_segments(log).count() == 7
    assert {r["segment"] for r in distinct_segments(log).collect()} == {"s", "t", None}


def test_totals_of_rollup_equal_log(spark):
    log = edge_cases(spark)
    assert rollups.measure_totals(rollups.activity_rollup(log)).first() == rollups.measure_totals(log).first()


def test_two_level_merge_gives_same_result(spark):
    log = spark.range(20_000).select(
        (F.col("id") % 3).cast("string").alias("ad_id"), F.lit("s").alias("site_id"),
        (F.col("id") % 1500).cast("string").alias("cookie_id"),
        F.lit(1).cast("bigint").alias("impressions"), F.lit(0).cast("bigint").alias("clicks"),
    ).repartition(16)
    one = _triples(rollups.with_reach(rollups.activity_rollup(log, fan_in=None)), ["ad_id", "site_id"])
    two = _triples(rollups.with_reach(rollups.activity_rollup(log, fan_in=4)), ["ad_id", "site_id"])
    assert rollups.merge_buckets(16, 4) == 4
    assert one == two


def test_groups_without_cookies_hold_the_empty_sketch(spark):
    from reachlens.operators.sketch_ops import empty_sketch_rows

    rows = empty_sketch_rows(rollups.with_reach(rollups.activity_rollup(edge_cases(spark)))).collect()
    assert [(r["ad_id"], r["site_id"], r["is_empty"], r["reach"]) for r in rows] == [("b", "x", True, 0)]


@pytest.mark.parametrize("groups_in_memory", ["128", "8", "2"])
def test_many_segments_share_groups(spark, groups_in_memory):
    """Sketches of more segments than Spark keeps in memory are built without sorting the rows of every list."""
    names = [None, *(f"s{i}" for i in range(150))]
    log = log_df(spark, [
        ("ad", "x", None if i % 11 == 0 else f"c{i % 40}", None if i % 7 == 0 else i, 1, [names[i % 151], names[i * i % 151], names[i % 151]])
        for i in range(400)
    ]).repartition(3)
    before = spark.conf.get(rollups.GROUPS_CONF)
    spark.conf.set(rollups.GROUPS_CONF, groups_in_memory)
    try:
        built = rollups.segment_rollup(log)
        plan = built._jdf.queryExecution().executedPlan().toString()
        got = _triples(rollups.with_reach(built), ["segment"])
        two_levels = _triples(rollups.with_reach(rollups.segment_rollup(log, fan_in=1)), ["segment"])
    finally:
        spark.conf.set(rollups.GROUPS_CONF, before)
    # 151 segments are too many for groups of 32 that fit one in memory: there each is a group of its own
    assert ("hashpartitioning(segment" in plan) == (groups_in_memory == "2")
    assert got == two_levels == _triples(rollups.segment_rollup_exact(log), ["segment"])
    assert len(got) == 151
