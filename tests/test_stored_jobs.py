"""Jobs that keep tables between runs: what a second run, a stopped run and an erasure leave behind."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.functions.sketches import build_sketch, sketch_overlap
from reachlens.operators import rollups
from reachlens.plans import erasure, incremental, repair
from reachlens.sources import schemas, versioned
from reachlens.streaming import frequency_cap

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log_rows(days: int = 3) -> list[tuple]:
    """Log rows of some days, with NULLs, an empty cookie id and a very active cookie."""
    rows = []
    for hour in range(24 * days):
        at = START + dt.timedelta(hours=hour)
        cookie = (None, "", "busy", "busy", "busy", f"c{hour % 17}", f"c{hour}")[hour % 7]
        listed = (None, [], ["s1"], ["s1", "s2"], ["s2", None, "s2"], ["s3"])[hour % 6]
        rows.append((f"ad{hour % 4}", ("x", "y", None)[hour % 3], cookie, hour % 5, hour % 2, listed, at, at + dt.timedelta(minutes=9)))
    return rows


def log(spark, rows):
    return spark.createDataFrame(rows, schemas.IMPRESSION_LOG_TIMED)


def folder(spark, path, rows) -> str:
    """A data folder with a log of these rows and one request."""
    log(spark, rows).write.parquet(os.path.join(path, "impression_log.parquet"))
    request = [(1, ["ad1"], ["y"], ["s2", None], "all", START), (2, None, None, None, None, START)]
    spark.createDataFrame(request, schemas.AUDIENCE_REQUESTS).write.parquet(os.path.join(path, "audience_requests.parquet"))
    return str(path)


def answers(rows: list[tuple]) -> list[tuple]:
    """The requests answered row by row."""
    audience = [r for r in rows if r[0] == "ad1" or r[1] == "y"]
    a = {r[2] for r in audience if r[2] is not None}
    s = {r[2] for r in rows if r[2] is not None and "s2" in (r[5] or [])}
    return [(1, len(a), len(s), len(a & s), sum(r[3] for r in audience), sum(r[4] for r in audience)), (2, 0, 0, 0, 0, 0)]


def test_second_run_adds_new_days_only(spark, tmp_path):
    rows, table = log_rows(4), str(tmp_path / "rollups")
    first = folder(spark, tmp_path / "first", [r for r in rows if r[7] < START + dt.timedelta(days=2)])
    got = jobs.audience_request_service(spark, first, table_path=table)
    assert sorted(map(tuple, got.collect())) == answers(rows[:48])
    # the rows of the first days are gone from the log: they are not needed again
    later = folder(spark, tmp_path / "later", rows[48:])
    for _ in range(2):
        got = jobs.audience_request_service(spark, later, table_path=table)
        assert sorted(map(tuple, got.collect())) == answers(rows)
    assert len(versioned.commits(spark, table)) == 4


def test_tables_are_written_whole_after_many_appends(spark, tmp_path):
    days = log(spark, log_rows(6))
    table = str(tmp_path / "rollups")
    for day in incremental.ingest_days(days):
        assert incremental.apply_days(spark, days, table, [day], appends=2) == [day]
        assert incremental.apply_days(spark, days, table, [day], appends=2) == []
    assert {c.tag for c in versioned.commits(spark, table)} > {incremental.WHOLE}
    for rollup in incremental.BOTH:
        stored = incremental.read_rollup(spark, table, rollup).drop("cookies_sketch")
        expected = rollups.with_reach(rollup.build(days)).drop("cookies_sketch")
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def tables(spark, path) -> list[list[tuple]]:
    read = [erasure.read_rollup(spark, path, r).drop("cookies_sketch") for r in incremental.BOTH]
    return [sorted(map(tuple, df.collect()), key=repr) for df in [*read, erasure.read_log(spark, path)]]


def rebuilt(spark, rows) -> list[list[tuple]]:
    left = log(spark, rows)
    built = [rollups.with_reach(r.build(left)).drop("cookies_sketch") for r in incremental.BOTH]
    return [sorted(map(tuple, df.collect()), key=repr) for df in [*built, left]]


def test_erasure_equals_rebuilding_from_the_rest(spark, tmp_path):
    rows, path = log_rows(), str(tmp_path / "log")
    erasure.store_log(spark, log(spark, rows), path, buckets=5)
    assert tables(spark, path) == rebuilt(spark, rows)
    assert erasure.erase_cookies(spark, path, None) == erasure.erase_cookies(spark, path, [None, "unknown"]) == 0
    for gone in (["busy", None], ["", "c3", "unknown"]):
        assert erasure.erase_cookies(spark, path, gone) > 0
        rows = [r for r in rows if r[2] is None or r[2] not in gone]
        assert tables(spark, path) == rebuilt(spark, rows)
        assert erasure.erase_cookies(spark, path, gone) == 0
    # no stored sketch still knows an erased cookie
    sketch = spark.createDataFrame([("busy",), ("",), ("c3",)], "c string").agg(build_sketch("c").alias("erased"))
    for rollup in incremental.BOTH:
        stored = erasure.read_buckets(spark, path, rollup.name).crossJoin(sketch)
        assert stored.filter(sketch_overlap("cookies_sketch", "erased") > 0).count() == 0


def test_erasure_can_be_repeated_and_lists_what_it_replaced(spark, tmp_path):
    rows, path = log_rows(), str(tmp_path / "log")
    erasure.store_log(spark, log(spark, rows), path, buckets=3)
    # a run that stopped before its commit has written files that nobody reads
    erasure._write(erasure.read_buckets(spark, path, "log").limit(5), versioned.new_version_path(path, 2), "log")
    erasure.erase_cookies(spark, path, ["busy"])
    rest = rebuilt(spark, [r for r in rows if r[2] != "busy"])
    assert tables(spark, path) == rest
    replaced = erasure.replaced_folders(spark, path)
    assert replaced and all(os.path.isdir(f) for f in replaced if "/log/" in f)
    for old in replaced:
        shutil.rmtree(old, ignore_errors=True)
    spark.catalog.clearCache()
    assert tables(spark, path) == rest


def test_buckets_are_rolled_up_where_they_are_read(spark, tmp_path):
    erasure._write(log(spark, log_rows()).select("*", erasure._bucket(3)), str(tmp_path), "log")
    stored = spark.read.parquet(str(tmp_path / "log"))
    rolled = erasure._roll_up(stored, incremental.ACTIVITY, range(3), 11)
    assert "Exchange" not in rolled._jdf.queryExecution().executedPlan().toString()
    assert rolled.select(F.spark_partition_id()).distinct().count() == 3
    assert rolled.count() == stored.select("cookie_bucket", "ad_id", "site_id").distinct().count()


def test_everything_erased(spark, tmp_path):
    rows = [r for r in log_rows() if r[2] is not None]
    path = str(tmp_path / "log")
    erasure.store_log(spark, log(spark, rows), path, buckets=2)
    erasure.erase_cookies(spark, path, {r[2] for r in rows})
    assert tables(spark, path) == [[], [], []]


@pytest.mark.parametrize("limit", [repair.TAXONOMY_ROWS, 0])
def test_repair(spark, limit):
    catalog = spark.createDataFrame([("geo:a",), ("geo:b",), ("Twin",), ("twin",)], "segment string")
    lists = [None, [], [" Geo:A", "geo:a", None, "geo:b "], ["TWIN", "other "], ["twin", "Twin"]]
    got = repair.with_catalog_segments(spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "n int, segments array<string>"),
                                       catalog, limit)
    assert [r["segments"] for r in got.orderBy("n").collect()] == [[], [], ["geo:a", "geo:b"], ["TWIN", "other "], ["Twin", "twin"]]


def test_repairing_again_changes_nothing(spark, small_dir, tmp_path):
    once = jobs.impression_log_repair(spark, small_dir, str(tmp_path / "impression_log.parquet"))
    catalogs = [f"{name}.parquet" for name in ("ad_catalog", "segment_catalog")]
    for name in catalogs:
        os.symlink(os.path.join(small_dir, name), tmp_path / name)
    twice = jobs.impression_log_repair(spark, str(tmp_path))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("size", [1, 3, 100])
def test_first_excess_in_any_order(size):
    rows = pd.DataFrame({"arrived": [50, 10, 40, 20, 20, 30], "impressions": [1, 2, 5, 1, 1, 1]})
    parts = lambda: iter([rows[i : i + size] for i in range(0, len(rows), size)])
    for seen, cap, at in [(0, 1, 10), (0, 2, 20), (0, 4, 30), (0, 5, 40), (3, 5, 20), (0, 10, 50), (0, 11, None), (5, 16, None)]:
        assert frequency_cap.first_excess(seen, parts(), cap) == (seen + 11, at), (seen, cap)


def test_cap_alerts_survive_a_restart(spark, tmp_path):
    rows = [("ad1", "x", "c", 4, 0, None, START + dt.timedelta(hours=h), START + dt.timedelta(hours=h, minutes=1)) for h in range(40)]
    source = tmp_path / "landing"
    ads = spark.createDataFrame([("ad1", 7)], "ad_id string, campaign_id long")
    for part in (rows[:2], rows[2:30], rows[30:]):
        log(spark, part).coalesce(1).write.mode("append").parquet(str(source))
        got = frequency_cap.frequency_cap_stream(spark, str(source), ads, str(tmp_path / "table"))
    alerts = [(*r[:3], r[3].astimezone(dt.timezone.utc)) for r in got.orderBy("day").collect()]
    at = lambda hours: START + dt.timedelta(hours=hours, minutes=1)
    assert alerts == [(7, "c", dt.date(2026, 3, 2), at(2)), (7, "c", dt.date(2026, 3, 3), at(26))]


def test_none_is_an_empty_list(spark, small_dir):
    assert jobs.segments_estimate(spark, small_dir, segments=None).first()["reach"] == 0
    assert jobs.audience_estimate(spark, small_dir, ads=None, sites=None).first()["reach"] == 0
    assert jobs.audience_estimate(spark, small_dir).first()["reach"] > 0
    assert jobs.filter_ads_or_sites(spark, small_dir, ads=None).count() == 0
