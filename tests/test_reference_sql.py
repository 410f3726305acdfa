"""Every query with reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import os

import pytest

from reachlens import jobs, sql
from tests.compare import assert_same, duckdb_rows, spark_rows

ORDERED = {"segment_profile_sorted"}

#: Queries that use no sketch: every column must be right to the last digit.
EXACT = {
    "activity_rollup_exact", "ad_frequency_distribution", "ad_reach_exact", "audience_intersection_exact", "click_attribution", "cookie_profile",
    "exclusive_ad_reach", "frequency_cap_stream", "greedy_segment_selection", "impression_log_repair", "invalid_traffic_report",
    "lookalike_audience", "segment_composition", "segment_reach_exact", "similar_audience_pairs", "site_reach_curve", "top_segments_per_request",
    "top_sites_by_reach", "unknown_segments",
}


FOLDERS = ["sf0.01", "odd"]


def _cookie_count(folder: str) -> int:
    """Distinct cookies of the log: an upper bound of any cookie set's size."""
    return duckdb_rows(folder, "SELECT count(DISTINCT cookie_id) FROM impression_log")[1][0][0]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, data_dir)
    expected = duckdb_rows(data_dir, sql.load(name))
    options = {"estimated": set()} if name in EXACT else {}
    assert_same(spark_rows(df), expected, ordered=name in ORDERED, n_bound=_cookie_count(data_dir), **options)


@pytest.mark.parametrize("name", ["daily_ad_reach", "hourly_reach_stream", "weekly_segment_rollup"])
def test_days_and_hours_ignore_session_time_zone(spark, small_dir, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, small_dir)
        assert_same(spark_rows(df), duckdb_rows(small_dir, sql.load(name)), n_bound=_cookie_count(small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
