"""Stored-table jobs: day-by-day merging, reruns, restarts and streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reachlens.operators import rollups
from reachlens.plans import incremental
from reachlens.sources import schemas, versioned
from reachlens.streaming import rollups as stream

UTC = dt.timezone.utc


def _t(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


ROWS = [
    ("a", "x", "c1", 1, 0, ["s"], _t(2, 10), _t(2, 10, 5)),
    ("a", "x", "c2", 2, 1, ["s"], _t(2, 10), _t(2, 11)),
    ("a", None, "c1", 4, 0, None, _t(2, 11), _t(3, 1)),
    (None, "y", "", 8, None, ["t"], _t(3, 9), _t(3, 9, 30)),
    ("b", "y", None, None, 1, [], _t(3, 9), _t(3, 13)),
    ("a", "x", "c3", 16, 0, ["s"], _t(2, 22), _t(4, 2)),
    ("a", "x", "c3", 16, 0, ["s"], _t(2, 22), _t(4, 2)),
    ("b", "y", "c4", 32, 1, ["t"], None, _t(4, 5)),
]


def _log(spark):
    return spark.createDataFrame(ROWS, schemas.IMPRESSION_LOG_TIMED)


def _snapshot(df):
    return sorted(
        ((r["ad_id"], r["site_id"], r["reach"], r["impressions"], r["clicks"]) for r in df.collect()),
        key=repr,
    )


def test_incremental_equals_one_shot_in_any_order(spark):
    log = _log(spark)
    expected = _snapshot(rollups.with_reach(rollups.activity_rollup(log)))
    path = tempfile.mkdtemp(prefix="incr-")
    days = incremental.ingest_days(log)
    assert days == [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)]
    got = incremental.incremental_rollup_merge(spark, log, path, days=list(reversed(days)))
    assert _snapshot(got) == expected
    again = incremental.incremental_rollup_merge(spark, log, path)
    assert _snapshot(again) == expected
    assert len(versioned.commits(spark, path)) == 3


def test_incremental_resumes_after_stop(spark):
    log = _log(spark)
    expected = _snapshot(rollups.with_reach(rollups.activity_rollup(log)))
    path = tempfile.mkdtemp(prefix="incr-")
    days = incremental.ingest_days(log)
    incremental.apply_days(spark, log, path, days[:1])
    # A stop in the middle of the second day: its rows were written, its ledger row was not.
    partial = rollups.activity_rollup(incremental.rows_of(log, days[1:2]))
    versioned.write_version(partial, path, 2)
    got = incremental.incremental_rollup_merge(spark, log, path)
    assert _snapshot(got) == expected
    assert [c.tag for c in versioned.commits(spark, path)] == [d.isoformat() for d in days]


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.IMPRESSION_LOG_TIMED).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i}"))
        for name in os.listdir(os.path.join(folder, f"part-{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, f"part-{i}", name), os.path.join(folder, f"log-{i}.parquet"))


def test_streaming_rollup_survives_restart(spark):
    log = _log(spark)
    expected = _snapshot(rollups.with_reach(rollups.activity_rollup(log)))
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = os.path.join(staging, "landing")
    os.makedirs(source)
    table = tempfile.mkdtemp(prefix="stream-table-")
    first, second = ROWS[:4], ROWS[4:]
    _write_parts(spark, staging, [first, second])
    os.link(os.path.join(staging, "log-0.parquet"), os.path.join(source, "log-0.parquet"))
    early = stream.streaming_activity_rollup(spark, source, table, max_files_per_trigger=1)
    early_expected = _snapshot(rollups.with_reach(rollups.activity_rollup(
        spark.createDataFrame(first, schemas.IMPRESSION_LOG_TIMED))))
    assert _snapshot(early) == early_expected
    os.link(os.path.join(staging, "log-1.parquet"), os.path.join(source, "log-1.parquet"))
    done = stream.streaming_activity_rollup(spark, source, table, max_files_per_trigger=1)
    assert _snapshot(done) == expected
    # A micro-batch replayed after a crash is recognised by its id and skipped.
    replayed = rollups.activity_rollup(spark.createDataFrame(second, schemas.IMPRESSION_LOG_TIMED))
    stream.upsert_changed_keys(spark, replayed, 1, table)
    # After many batches the table is written as a whole, which changes nothing.
    for batch in (100, 101):
        stream.upsert_changed_keys(spark, stream.read_rollup(spark, table).limit(2), batch, table, appends=2)
    assert _snapshot(stream.read_rollup(spark, table)) == expected
    rerun = stream.streaming_activity_rollup(spark, source, table, max_files_per_trigger=1)
    assert _snapshot(rerun) == expected


def _hourly_brute_force(rows, lateness=2):
    groups = {}
    for ad, _, cookie, imp, clk, _, ev, ing in rows:
        if ad is None or ev is None:
            continue
        start = ev.replace(minute=0, second=0, microsecond=0)
        if ing >= start + dt.timedelta(hours=1 + lateness):
            continue
        g = groups.setdefault((ad, start.replace(tzinfo=None)), [set(), [], []])
        if cookie is not None:
            g[0].add(cookie)
        g[1].append(imp)
        g[2].append(clk)

    def total(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) if vals else None

    return sorted(((k[0], k[1], len(g[0]), total(g[1]), total(g[2])) for k, g in groups.items()), key=repr)


def test_hourly_stream_drops_late_rows_and_restarts(spark):
    staging = tempfile.mkdtemp(prefix="hourly-src-")
    source = os.path.join(staging, "landing")
    os.makedirs(source)
    table = tempfile.mkdtemp(prefix="hourly-table-")
    first, second = ROWS[:4], ROWS[4:]
    _write_parts(spark, staging, [first, second])
    os.link(os.path.join(staging, "log-0.parquet"), os.path.join(source, "log-0.parquet"))
    stream.hourly_reach_stream(spark, source, table, max_files_per_trigger=1)
    os.link(os.path.join(staging, "log-1.parquet"), os.path.join(source, "log-1.parquet"))
    got = stream.hourly_reach_stream(spark, source, table, max_files_per_trigger=1)
    assert _hourly_rows(got) == _hourly_brute_force(ROWS)


def _hourly_rows(df):
    """Collected windows, their start as UTC."""
    epoch = dt.datetime(1970, 1, 1)
    rows = df.withColumn("window_start", F.unix_micros("window_start")).collect()
    return sorted(((r["ad_id"], epoch + dt.timedelta(microseconds=r["window_start"]), r["reach"], r["impressions"],
                    r["clicks"]) for r in rows), key=repr)


def test_hourly_stream_returns_windows_still_open(spark):
    """Without late rows nothing closes the last windows, and files may arrive out of order."""
    start = dt.datetime(2026, 3, 2, 10, 5, tzinfo=dt.timezone.utc)
    rows = [("ad-1", "s", f"c{h}", 1, 0, None, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h, minutes=2))
            for h in range(8)]
    source = os.path.join(tempfile.mkdtemp(prefix="hourly-open-"), "landing")
    os.makedirs(source)
    staging = tempfile.mkdtemp(prefix="hourly-open-src-")
    _write_parts(spark, staging, [rows[4:], rows[:4]])
    table = tempfile.mkdtemp(prefix="hourly-open-table-")
    for k in range(2):
        os.link(os.path.join(staging, f"log-{k}.parquet"), os.path.join(source, f"log-{k}.parquet"))
        got = stream.hourly_reach_stream(spark, source, table)
    assert _hourly_rows(got) == _hourly_brute_force(rows)


def test_a_table_in_one_folder_is_read_without_merging(spark, tmp_path):
    path = str(tmp_path / "rollups")
    incremental.apply_days(spark, _log(spark), path)
    for rollup in incremental.BOTH:
        stored = incremental.read_rollup(spark, path, rollup)
        assert "Aggregate" not in stored._jdf.queryExecution().optimizedPlan().toString()
        assert stored.count() == stored.select(*rollup.keys).distinct().count()
