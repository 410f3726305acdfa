"""Table-level jobs checked against single-request answers and brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reachlens.operators import audience as aud
from reachlens.operators import rollups
from reachlens.plans import exact, quality, requests
from reachlens.sources.schemas import AD_CATALOG, AUDIENCE_REQUESTS
from tests.fixtures import log_df

SEGS = ["g:a", "g:b", "g:c", "h:x", "h:y", " g:a", "G:b"]


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ad = rnd.choice(["ad1", "ad2", "ad3", "AD1", None])
        site = rnd.choice(["s1", "s2", "s3", None])
        cookie = rnd.choice([f"k{j}" for j in range(60)] + ["", None])
        segs = rnd.choice([None, [], [None]] + [rnd.sample(SEGS, rnd.randint(1, 3)) for _ in range(6)])
        if segs and rnd.random() < 0.2:
            segs = segs + segs[:1]
        rows.append((ad, site, cookie, rnd.choice([1, 2, 5, None, -1, 0]), rnd.choice([0, 1, None]), segs))
    rows += rows[:20]
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return log_df(spark, _rows()).cache()


@pytest.fixture(scope="module")
def rows():
    return _rows()


REQUESTS = [
    (1, ["ad1", "ad1"], ["s2"], ["g:a", "h:x"]),
    (2, None, ["s3", None], ["G:b", " g:a", "g:c"]),
    (3, ["AD1", "nope"], None, None),
    (4, [], [], []),
    (5, ["ad2", "ad3"], ["s1"], ["g:b", "g:b"]),
]


@pytest.fixture(scope="module")
def req(spark):
    return spark.createDataFrame([(r, a, s, g, None, None) for r, a, s, g in REQUESTS], AUDIENCE_REQUESTS)


def _audience(rows, ads, sites):
    ads, sites = set(ads or []), set(sites or [])
    return [r for r in rows if (r[0] is not None and r[0] in ads) or (r[1] is not None and r[1] in sites)]


def _cookies(rows):
    return {r[2] for r in rows if r[2] is not None}


def _seg_cookies(rows, seg):
    return {r[2] for r in rows if r[2] is not None and r[5] and seg in r[5]}


def test_batch_equals_single_request(spark, log, req):
    activity, seg = rollups.activity_rollup(log), rollups.segment_rollup(log)
    batch = {r["request_id"]: r for r in requests.audience_estimate_batch(req, activity).collect()}
    seg_batch = {r["request_id"]: r for r in requests.segments_estimate_batch(req, seg).collect()}
    raw_batch = {r["request_id"]: r for r in requests.segments_estimate_raw_batch(req, log).collect()}
    inter = {r["request_id"]: r["overlap"] for r in requests.audience_intersection_batch(req, activity, seg).collect()}
    assert set(batch) == set(seg_batch) == set(raw_batch) == set(inter) == {1, 2, 3, 4, 5}
    for rid, ads, sites, segs in REQUESTS:
        one = aud.audience_estimate(activity, [a for a in ads or [] if a], [s for s in sites or [] if s]).first()
        assert (batch[rid]["reach"], batch[rid]["impressions"], batch[rid]["clicks"]) == (
            one["reach"], one["impressions"], one["clicks"])
        s_one = aud.segments_estimate(seg, segs).first()
        assert (seg_batch[rid]["reach"], seg_batch[rid]["impressions"]) == (s_one["reach"], s_one["impressions"])
        r_one = aud.segments_estimate_raw(log, segs).first()
        assert (raw_batch[rid]["reach"], raw_batch[rid]["impressions"], raw_batch[rid]["clicks"]) == (
            r_one["reach"], r_one["impressions"], r_one["clicks"])
        i_one = aud.audience_intersection(activity, seg, [a for a in ads or [] if a],
                                          [s for s in sites or [] if s], segs).first()["overlap"]
        assert inter[rid] == i_one


def test_exact_request_counts(spark, log, req, rows):
    got = {r["request_id"]: r for r in exact.audience_intersection_exact(req, log).collect()}
    top = defaultdict(list)
    for r in exact.top_segments_per_request(req, log).collect():
        top[r["request_id"]].append((r["rank"], r["segment"], r["overlap"]))
    for rid, ads, sites, segs in REQUESTS:
        a = _cookies(_audience(rows, ads, sites))
        s = set().union(*[_seg_cookies(rows, g) for g in set(segs or [])]) if segs else set()
        assert (got[rid]["audience"], got[rid]["segment_reach"], got[rid]["overlap"]) == (len(a), len(s), len(a & s))
        counts = {g: len(a & _seg_cookies(rows, g)) for g in SEGS}
        ranked = sorted(((-v, g) for g, v in counts.items() if v > 0))[:10]
        assert top[rid] == [(i + 1, g, -v) for i, (v, g) in enumerate(ranked)]


def test_profile_batch_covers_every_segment(spark, log, req):
    activity, seg = rollups.activity_rollup(log), rollups.segment_rollup(log)
    prof = requests.audience_profile_batch(req, activity, seg)
    n_segments = seg.count()
    assert prof.count() == len(REQUESTS) * n_segments
    one = aud.segments_intersection(seg, aud.audience_estimate(activity, ["ad1"], ["s2"]))
    expect = {r["segment"]: r["overlap"] for r in one.collect()}
    got = {r["segment"]: r["overlap"] for r in prof.filter("request_id = 1").collect()}
    assert got == expect


def test_greedy_matches_brute_force(spark, log, rows):
    got = [tuple(r) for r in exact.greedy_segment_selection(spark, log, k=4).collect()]
    sets = {g: _seg_cookies(rows, g) for g in SEGS if _seg_cookies(rows, g)}
    covered, expect = set(), []
    for step in range(1, 5):
        best = sorted(((-len(c - covered), g) for g, c in sets.items() if g not in [e[1] for e in expect]))
        if not best or best[0][0] == 0:
            break
        added, g = -best[0][0], best[0][1]
        covered |= sets[g]
        expect.append((step, g, added, len(covered)))
    assert got == expect


def test_site_reach_curve_matches_brute_force(spark, log, rows):
    got = [tuple(r) for r in exact.site_reach_curve(log, "ad1").collect()]
    per_site = defaultdict(set)
    for r in rows:
        if r[0] == "ad1" and r[1] is not None and r[2] is not None:
            per_site[r[1]].add(r[2])
    order = sorted(per_site, key=lambda s: (-len(per_site[s]), s))
    seen, expect = set(), []
    for i, s in enumerate(order, start=1):
        seen |= per_site[s]
        expect.append((i, s, len(per_site[s]), len(seen)))
    assert got == expect
    assert exact.site_reach_curve(log, "unknown").count() == 0


def test_segment_composition_exact(spark, log, rows):
    got = {r["segment"]: r for r in exact.segment_composition(log, ["ad2"], None).collect()}
    a = _cookies(_audience(rows, ["ad2"], None))
    t = _cookies(rows)
    for g in SEGS:
        s = _seg_cookies(rows, g)
        if not s:
            continue
        assert got[g]["overlap"] == len(a & s)
        assert got[g]["share"] == pytest.approx(len(a & s) / len(a))
        assert got[g]["base_share"] == pytest.approx(len(s) / len(t))


def test_duplicates_and_validation(spark, log, req):
    timed = log.select("*", F.lit(None).cast("timestamp").alias("event_time"),
                       F.lit(None).cast("timestamp").alias("ingest_time"))
    report = quality.duplicate_rows_report(timed).first()
    assert report["total_rows"] == 420
    assert report["exact_copies"] == 420 - timed.distinct().count()
    assert report["redelivered"] == 0
    ad_cat = spark.createDataFrame([("ad1", 1, 1, "A", None, "video")], AD_CATALOG)
    seg_cat = spark.createDataFrame([("g:a", "g", "p", None), ("g:b", "g", "p", None)],
                                    "segment string, category string, provider string, description string")
    val = {r["request_id"]: r for r in quality.request_validation(req, ad_cat, seg_cat).collect()}
    assert val[1]["unknown_ads"] == [] and val[1]["unknown_segments"] == ["h:x"] and not val[1]["valid"]
    assert val[2]["unknown_segments"] == [" g:a", "G:b", "g:c"]
    assert val[3]["unknown_ads"] == ["AD1", "nope"]
    assert val[4]["empty_request"] and not val[4]["valid"]
