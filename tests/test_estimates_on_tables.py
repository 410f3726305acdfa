"""Queries without reference SQL, checked on the real tables against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from reachlens import jobs
from tests.compare import duckdb_rows


def test_hll_rollup_within_bound(spark, small_dir):
    got = jobs.activity_rollup_hll(spark, small_dir)
    assert got.agg(F.max(F.length("cookies_sketch"))).first()[0] <= 4096
    exact = {(r[0], r[1]): r[2:] for r in duckdb_rows(small_dir, """
        SELECT ad_id, site_id, count(DISTINCT cookie_id), sum(impressions)::BIGINT, sum(clicks)::BIGINT
        FROM impression_log GROUP BY ad_id, site_id""")[1]}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        reach, imp, clk = exact[(r["ad_id"], r["site_id"])]
        assert abs(r["reach"] - reach) <= 0.08 * reach + 1
        assert (r["impressions"], r["clicks"]) == (imp, clk)


def test_greedy_selection_matches_brute_force(spark, tiny_dir):
    pairs = duckdb_rows(tiny_dir, """
        SELECT DISTINCT cookie_id, s FROM (SELECT cookie_id, unnest(segments) AS s FROM impression_log)
        WHERE cookie_id IS NOT NULL AND s IS NOT NULL""")[1]
    sets: dict[str, set] = {}
    for cookie, seg in pairs:
        sets.setdefault(seg, set()).add(cookie)
    covered, picked, expect = set(), set(), []
    for step in range(1, 6):
        best = min(((-len(c - covered), g.encode()) for g, c in sets.items() if g not in picked), default=None)
        if best is None or best[0] == 0:
            break
        seg = best[1].decode()
        picked.add(seg)
        added = len(sets[seg] - covered)
        covered |= sets[seg]
        expect.append((step, seg, added, len(covered)))
    got = [tuple(r) for r in jobs.greedy_segment_selection(spark, tiny_dir).collect()]
    assert got == expect


def test_rollup_accuracy_at_larger_scale(spark, data_root):
    """At sf0.1 most segments hold far more than 2,048 cookies, so reach is estimated."""
    import os

    big = os.path.join(data_root, "sf0.1")
    exact = {r[0]: r[1] for r in duckdb_rows(big, """
        SELECT s, count(DISTINCT cookie_id) FROM (SELECT cookie_id, unnest(segments) AS s FROM impression_log)
        GROUP BY s""")[1]}
    got = {r["segment"]: r["reach"] for r in jobs.segment_rollup(spark, big).collect()}
    assert set(got) == set(exact)
    assert max(exact.values()) > 2048
    for seg, true in exact.items():
        assert abs(got[seg] - true) <= 0.08 * true + 1, seg


def test_stored_sketches_still_merge(spark, small_dir):
    from reachlens.functions.sketches import merge_sketches, sketch_size

    stored = jobs.activity_log_read(spark, small_dir)
    union = stored.agg(sketch_size(merge_sketches("cookies_sketch"))).first()[0]
    true = duckdb_rows(small_dir, "SELECT count(DISTINCT cookie_id) FROM impression_log")[1][0][0]
    assert abs(union - true) <= 0.08 * true
    sizes = {(r["ad_id"], r["site_id"]): r["reach"] for r in jobs.sketch_size(spark, small_dir).collect()}
    assert sizes == {(r["ad_id"], r["site_id"]): r["reach"] for r in stored.collect()}
