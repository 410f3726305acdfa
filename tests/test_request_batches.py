"""Batches of audience requests on a site that showed many ads."""

from __future__ import annotations

import pytest

from reachlens.operators.rollups import activity_rollup, segment_rollup
from reachlens.plans import requests
from tests.fixtures import log_df

ADS = 40


@pytest.fixture(scope="module")
def log(spark):
    """Each ad reaches three cookies on the large site and one of them on a small one."""
    rows = [(f"ad{i}", "large", f"c{i}-{n}", 1, n, ["s", "t"] if n else ["t"]) for i in range(ADS) for n in range(3)]
    return log_df(spark, rows + [(f"ad{i}", "small", f"c{i}-0", 10, None, None) for i in range(ADS)])


@pytest.fixture(scope="module")
def asked(spark):
    return spark.createDataFrame(
        [(1, ["ad1", "ad2"], ["large"], ["s"]), (2, ["ad1"], None, ["s", "t"]), (3, None, ["large", "small"], None), (4, [], [], ["s"])],
        "request_id long, ads array<string>, sites array<string>, segments array<string>")


def found(df) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_a_request_meets_one_sketch_for_each_listed_key(log, asked):
    rows = requests.audience_matches(requests.clean_requests(asked), activity_rollup(log))
    assert rows.filter("request_id = 3 and cookies_sketch is not null").count() == 2
    assert found(requests.audience_estimate_batch(asked, activity_rollup(log))) == {
        1: (120, 140, 120), 2: (3, 13, 3), 3: (120, 520, 120), 4: (0, 0, 0)}


def test_exclusion(log, asked):
    got = requests.audience_exclusion_batch(asked, activity_rollup(log), segment_rollup(log))
    assert found(got) == {1: (120, 40), 2: (3, 0), 3: (120, 120), 4: (0, 0)}


def test_intersection(log, asked):
    got = requests.audience_intersection_batch(asked, activity_rollup(log), segment_rollup(log))
    assert found(got) == {1: (80,), 2: (3,), 3: (0,), 4: (0,)}


def test_profile(log, asked):
    rows = requests.audience_profile_batch(asked, activity_rollup(log), segment_rollup(log)).collect()
    assert {tuple(r)[:2]: r["overlap"] for r in rows} == {
        (1, "s"): 80, (1, "t"): 120, (2, "s"): 2, (2, "t"): 3, (3, "s"): 80, (3, "t"): 120, (4, "s"): 0, (4, "t"): 0}


def test_answers(log, asked):
    assert found(requests.request_answers(asked, activity_rollup(log), segment_rollup(log))) == {
        1: (120, 80, 80, 140, 120), 2: (3, 120, 3, 13, 3), 3: (120, 0, 0, 520, 120), 4: (0, 80, 0, 0, 0)}


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_listed_keys_are_merged(log, asked):
    listed = asked.selectExpr("'site' kind", "explode(sites) key").distinct()
    assert {row[1] for row in requests.key_rollup(activity_rollup(log), listed=listed).collect()} == {"large", "small"}


@pytest.mark.parametrize("batch", [requests.audience_exclusion_batch, requests.audience_intersection_batch])
def test_sketch_answers_sum_no_measures(log, asked, batch):
    assert "impressions" not in plan_of(batch(asked, activity_rollup(log).cache(), segment_rollup(log))).split("InMemoryRelation")[0]


def test_segment_sketches_go_to_the_requests(log, asked):
    unions = requests.segment_unions(requests.clean_requests(asked), segment_rollup(log))
    assert "rightHint=(strategy=broadcast)" in plan_of(unions)
    assert {row["request_id"] for row in unions.collect()} == {1, 2, 3, 4}


def test_audience_sketches_sum_no_measures(log, asked):
    sketches = requests.audience_sketches(asked, activity_rollup(log).cache())
    assert "impressions" not in plan_of(sketches).split("InMemoryRelation")[0]
    assert {row["request_id"] for row in sketches.collect()} == {1, 2, 3, 4}
