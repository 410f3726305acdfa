"""Weekly segment trend and incremental campaign reach on hand-worked logs."""

from __future__ import annotations

import datetime as dt

from reachlens.plans import reports, segment_trend

UTC = dt.timezone.utc
LOG = ("ad_id string, site_id string, cookie_id string, impressions long, clicks long, "
       "segments array<string>, event_time timestamp, ingest_time timestamp")


def row(cookie, segments, day, arrived, ad="a"):
    event = None if day is None else dt.datetime(2026, 3, day, 12, tzinfo=UTC)
    return ad, "s", cookie, 1, 0, segments, event, dt.datetime(2026, 3, arrived, 13, tzinfo=UTC)


def trend(spark, path):
    rows = segment_trend.segment_reach_trend(segment_trend.read_weeks(spark, path)).collect()
    assert len(rows) == len({(r.segment, r.week) for r in rows})
    return {(r.segment, r.week.day): (r.reach, r.previous_reach, r.change) for r in rows}


def test_trend_follows_late_rows(spark, tmp_path):
    path = str(tmp_path / "weeks")
    assert trend(spark, path) == {}
    # Mondays: 2, 9, 16, 23 and 30 March
    first = [
        row("c1", ["x", "y", "x"], 2, 2), row("c2", ["x"], 8, 8), row("c2", ["x"], 8, 8), row(None, ["y"], 3, 3),
        row("", ["x", None], 9, 9), row("c1", ["z"], None, 9), row("c1", ["x"], 23, 23),
    ]
    segment_trend.update_weeks(spark, spark.createDataFrame(first, LOG), path)
    expected = {
        ("x", 2): (2, None, None), ("y", 2): (1, None, None), ("x", 9): (1, 2, -1), ("y", 9): (0, 1, -1),
        (None, 9): (1, 0, 1), ("x", 16): (0, 1, -1), (None, 16): (0, 1, -1), ("x", 23): (1, None, None),
    }
    assert trend(spark, path) == expected
    late = first + [row("c3", ["x"], 4, 23), row("c4", ["y"], 10, 24)]
    for _ in range(2):  # the second update finds nothing new
        segment_trend.update_weeks(spark, spark.createDataFrame(late, LOG), path)
        assert trend(spark, path) == expected | {
            ("x", 2): (3, None, None), ("x", 9): (1, 3, -2), ("y", 9): (1, 1, 0), ("y", 16): (0, 1, -1)}


def test_incremental_reach_ignores_other_advertisers(spark):
    log = spark.createDataFrame(
        [row(c, [], 2, 2, ad) for ad, cookies in {"a": "pqr", "b": "qs", "c": "rt", "d": "pqrs", "x": "p"}.items()
         for c in cookies] + [row(None, [], 2, 2, "a"), row("u", [], 2, 2, None)], LOG)
    ads = {"a": (1, 1), "b": (1, 2), "c": (1, 3), "none": (1, 4), "d": (2, 5)}
    catalog = spark.createDataFrame([(ad, *ids) for ad, ids in ads.items()], "ad_id string, advertiser_id long, campaign_id long")
    found = {tuple(r) for r in reports.campaign_incremental_reach(log, catalog).collect()}
    assert found == {(1, 1, 3, 1), (1, 2, 2, 1), (1, 3, 2, 1), (1, 4, 0, 0), (2, 5, 4, 4)}
