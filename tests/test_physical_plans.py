"""Physical plans: work stays in the JVM, filters reach the scan, profiles avoid joins."""

from __future__ import annotations

import pytest

from reachlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "activity_rollup", "segment_rollup", "audience_estimate", "segments_estimate_raw",
    "segments_intersection", "audience_estimate_batch", "audience_profile_batch", "top_segments_per_request",
    "reach_cube", "cumulative_ad_reach", "exclusive_ad_reach",
])
def test_no_python_evaluation(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_audience_filter_reaches_scan(spark, tiny_dir):
    plan = _plan(jobs.audience_estimate(spark, tiny_dir, ads=["ad-x"], sites=["site.example"]))
    assert "PushedFilters: [Or(EqualTo(ad_id,ad-x),EqualTo(site_id,site.example))]" in plan


@pytest.mark.parametrize("name", [
    "audience_estimate", "audience_intersection", "audience_exclusion", "segments_intersection", "segment_profile_sorted",
])
def test_audience_filter_reaches_scan_of_many_splits(spark, tiny_dir, tmp_path, name):
    for table in ("ad_catalog", "segment_catalog", "audience_requests"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    log = spark.read.parquet(f"{tiny_dir}/impression_log.parquet")
    log.repartition(80).write.parquet(str(tmp_path / "impression_log.parquet"))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 28))  # one split per file
    try:
        df = getattr(jobs, name)(spark, str(tmp_path), ads=["ad-x"], sites=["site.example"])
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert "Or(EqualTo(ad_id,ad-x),EqualTo(site_id,site.example))" in plan
    assert "hashpartitioning(cookie_id" not in plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = _plan(jobs.segments_estimate_raw(spark, tiny_dir, segments=["a:b"]))
    assert "ReadSchema: struct<cookie_id:string,impressions:bigint,clicks:bigint,segments:array<string>>" in plan


def test_profile_uses_scalar_subquery_not_join(spark, tiny_dir):
    df = jobs.segments_intersection(spark, tiny_dir, ads=["ad-x"], sites=[])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan
    assert "Join" not in plan
