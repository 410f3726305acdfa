"""Laws between queries on random small logs (repeated rows, NULLs and odd segments included)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reachlens.operators import audience as aud
from reachlens.operators import rollups
from reachlens.operators.sketch_ops import sketch_merge
from tests.fixtures import log_df

ids = st.sampled_from(["a", "b", "c", "", None])
segs = st.one_of(st.none(), st.lists(st.sampled_from(["s", "t", "u", " s", None]), max_size=3))
rows = st.lists(
    st.tuples(ids, ids, st.sampled_from(["k1", "k2", "k3", "k4", "", None]),
              st.sampled_from([0, 1, 2, -1, None]), st.sampled_from([0, 1, None]), segs),
    min_size=1, max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows, ads=st.lists(st.sampled_from(["a", "b", "x"]), max_size=2),
       sites=st.lists(st.sampled_from(["a", "c", "y"]), max_size=2))
def test_rollup_path_equals_raw_path(spark, rows, ads, sites):
    log = log_df(spark, rows)
    activity = rollups.activity_rollup(log)
    one = aud.audience_estimate(activity, ads, sites).first()
    raw = aud.audience_estimate_raw(log, ads, sites).first()
    assert (one["reach"], one["impressions"], one["clicks"]) == (raw["reach"], raw["impressions"], raw["clicks"])
    seg = rollups.segment_rollup(log)
    rollup_profile = {r["segment"]: r["overlap"] for r in
                      aud.segments_intersection(seg, aud.audience_estimate(activity, ads, sites)).collect()}
    raw_profile = {r["segment"]: r["overlap"] for r in aud.segments_intersection_raw(log, ads, sites).collect()}
    assert rollup_profile == raw_profile


@SETTINGS
@given(rows=rows, wanted=st.lists(st.sampled_from(["s", "t", " s", "zz"]), max_size=3))
def test_segment_estimates_agree_on_reach(spark, rows, wanted):
    log = log_df(spark, rows)
    by_segment = aud.segments_estimate(rollups.segment_rollup(log), wanted).first()
    by_row = aud.segments_estimate_raw(log, wanted).first()
    assert by_segment["reach"] == by_row["reach"]
    if all(r[3] is None or r[3] >= 0 for r in rows):
        # Counting a row once per listed segment can only add when no impression is negative.
        assert by_row["impressions"] <= by_segment["impressions"]


@SETTINGS
@given(rows=rows)
def test_merging_parts_equals_the_whole(spark, rows):
    log = log_df(spark, rows)
    per_ad = {r["ad_id"]: r["reach"] for r in sketch_merge(rollups.activity_rollup(log), "ad_id").collect()}
    direct = {r["ad_id"]: r["reach"] for r in rollups.ad_rollup_exact(log).collect()}
    assert per_ad == direct
    doubled = log.unionByName(log)
    assert {r["ad_id"]: r["reach"] for r in sketch_merge(rollups.activity_rollup(doubled), "ad_id").collect()} == direct
