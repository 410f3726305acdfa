"""Audience queries on both paths: hand-derived expectations and edge cases."""

from __future__ import annotations

import pytest

from reachlens.operators import audience as aud
from reachlens.operators import rollups
from tests.fixtures import edge_cases, four_cohorts


def _triple(df):
    r = df.first()
    return r["reach"], r["impressions"], r["clicks"]


@pytest.fixture(scope="module")
def cohorts(spark):
    log = four_cohorts(spark).cache()
    return log, rollups.activity_rollup(log).cache(), rollups.segment_rollup(log).cache()


@pytest.mark.parametrize("ads,sites,expected", [
    (["bmw"], None, (300, 2200, 300)),
    (None, ["forbes.com"], (200, 1500, 300)),
    (["audi"], ["forbes.com"], (300, 1700, 300)),
])
def test_audience_estimate_both_paths(cohorts, ads, sites, expected):
    log, activity, _ = cohorts
    assert _triple(aud.audience_estimate(activity, ads, sites)) == expected
    assert _triple(aud.audience_estimate_raw(log, ads, sites)) == expected


def test_audience_estimate_echoes_parameters(cohorts):
    _, activity, _ = cohorts
    row = aud.audience_estimate(activity, ["bmw", "bmw"], None).first()
    assert row["ads"] == ["bmw", "bmw"] and row["sites"] == []
    assert row["reach"] == 300


@pytest.mark.parametrize("segments,rollup_expected,raw_expected", [
    (["income:50000"], (300, 1700, 300), (300, 1700, 300)),
    (["education:high-school"], (300, 1900, 100), (300, 1900, 100)),
    (["income:50000", "education:high-school"], (400, 3600, 400), (400, 2400, 300)),
])
def test_segments_estimate_both_paths(cohorts, segments, rollup_expected, raw_expected):
    log, _, seg = cohorts
    assert _triple(aud.segments_estimate(seg, segments)) == rollup_expected
    assert _triple(aud.segments_estimate_raw(log, segments)) == raw_expected


PROFILE_BMW = {
    "education:college": 100, "education:high-school": 200, "income:100000": 100,
    "income:50000": 200, "interest:audi": 0, "interest:auto": 200, "interest:technology": 100,
}


def test_segments_intersection_both_paths(cohorts):
    log, activity, seg = cohorts
    audience = aud.audience_estimate(activity, ["bmw"])
    rollup_path = {r["segment"]: r["overlap"] for r in aud.segments_intersection(seg, audience).collect()}
    raw_path = {r["segment"]: r["overlap"] for r in aud.segments_intersection_raw(log, ["bmw"]).collect()}
    assert rollup_path == PROFILE_BMW
    assert raw_path == PROFILE_BMW


def test_segment_profile_sorted(cohorts):
    _, activity, seg = cohorts
    rows = aud.segment_profile_sorted(seg, aud.audience_estimate(activity, ["bmw"])).collect()
    assert [r["segment"] for r in rows] == sorted(PROFILE_BMW)


def test_audience_intersection(cohorts):
    _, activity, seg = cohorts
    got = aud.audience_intersection(activity, seg, ["bmw"], None, ["interest:audi", "income:100000"])
    assert got.first()["overlap"] == 100
    sym = aud.intersection(aud.segments_estimate(seg, ["interest:audi", "income:100000"]),
                           aud.audience_estimate(activity, ["bmw"]))
    assert sym.first()["overlap"] == 100


@pytest.fixture(scope="module")
def edges(spark):
    log = edge_cases(spark).cache()
    return log, rollups.activity_rollup(log), rollups.segment_rollup(log)


@pytest.mark.parametrize("ads,sites,expected", [
    (["a", "b"], None, (3, 31, 2)),
    (["a"], ["y"], (4, 55, 2)),
    (["nope"], None, (0, 0, 0)),
    (None, None, (0, 0, 0)),
    ([], [], (0, 0, 0)),
])
def test_edge_audience(edges, ads, sites, expected):
    log, activity, _ = edges
    assert _triple(aud.audience_estimate(activity, ads, sites)) == expected
    assert _triple(aud.audience_estimate_raw(log, ads, sites)) == expected


def test_edge_segments(edges):
    log, _, seg = edges
    assert _triple(aud.segments_estimate(seg, ["s", "t"])) == (2, 20, 2)
    assert _triple(aud.segments_estimate_raw(log, ["s", "t"])) == (2, 15, 2)
    assert _triple(aud.segments_estimate(seg, None)) == (0, 0, 0)


def test_edge_profiles(edges):
    log, activity, seg = edges
    got = {r["segment"]: r["overlap"] for r in
           aud.segments_intersection(seg, aud.audience_estimate(activity, ["b"])).collect()}
    assert got == {None: 1, "s": 1, "t": 1}
    raw = {r["segment"]: r["overlap"] for r in aud.segments_intersection_raw(log, ["b"]).collect()}
    assert raw == got
    none = {r["segment"]: r["overlap"] for r in
            aud.segments_intersection(seg, aud.audience_estimate(activity, ["unknown"])).collect()}
    assert none == {None: 0, "s": 0, "t": 0}


def test_adding_a_value_never_lowers_results(edges):
    _, activity, _ = edges
    small = _triple(aud.audience_estimate(activity, ["a"], None))
    large = _triple(aud.audience_estimate(activity, ["a"], ["x"]))
    assert all(b >= a for a, b in zip(small, large))


def test_audience_exclusion(cohorts):
    _, activity, seg = cohorts
    row = aud.audience_exclusion(activity, seg, ["bmw"], None, ["interest:technology", "income:100000"]).first()
    assert (row["reach"], row["remaining"]) == (300, 100)
    none = aud.audience_exclusion(activity, seg, ["bmw"], None, None).first()
    assert none["remaining"] == 300


def test_reach_accuracy_audit(spark):
    from reachlens.plans.reports import reach_accuracy_audit
    from pyspark.sql import functions as F

    log = spark.range(30_000).select(
        (F.col("id") % 3).cast("string").alias("ad_id"),
        F.when(F.col("id") % 3 == 0, F.col("id") % 1000).otherwise(F.col("id")).cast("string").alias("cookie_id"))
    rows = {r["ad_id"]: r for r in reach_accuracy_audit(log).collect()}
    assert rows["0"]["sketch_reach"] == rows["0"]["exact_reach"] == 1000 and rows["0"]["error"] == 0
    for ad in ("1", "2"):
        assert rows[ad]["exact_reach"] == 10_000
        assert abs(rows[ad]["relative_error"]) <= 0.08
