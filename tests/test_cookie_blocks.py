"""Exact answers to many requests, with the cookies dealt into several blocks."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest

from reachlens.plans import cookie_blocks, exact, requests
from tests.fixtures import log_df


@pytest.fixture(scope="module")
def rows():
    """Every ad reaches part of the cookies of one large site; some ids, lists and elements are missing."""
    rows = [(f"ad{n % 7}", "large", f"c{n % 50}", 1, 0, [f"s{n % 3}", f"s{n % 5}", None]) for n in range(200)]
    return rows + [(None, "small", "c1", 1, 0, None), ("ad1", None, "", 1, 0, []), ("ad2", "small", None, 1, 0, ["s1"])]


REQUESTS = [(1, ["ad1", "ad2", "ad1"], ["large"], ["s1", "s4"]), (2, ["ad1"], None, ["s0", "none"]),
            (3, None, ["large", "small"], None), (4, [], [], ["s2"]), (5, ["ad1", "ad3", None], ["small"], ["s3"])]


def cookies_of(rows, request):
    _, ads, sites, wanted = ([x for x in part or [] if x is not None] if i else part for i, part in enumerate(request))
    audience = {r[2] for r in rows if r[2] is not None and (r[0] in ads or r[1] in sites)}
    return audience, {r[2] for r in rows if r[2] is not None and set(r[5] or []) & set(wanted)}


@pytest.fixture
def asked(spark, monkeypatch):
    for blocks in (cookie_blocks.over_blocks, cookie_blocks.over_row_blocks):
        monkeypatch.setattr(blocks, "__defaults__", (40,))
    return spark.createDataFrame(REQUESTS, "request_id long, ads array<string>, sites array<string>, segments array<string>")


def test_counts_of_blocks_add_up(spark, rows, asked):
    got = {tuple(row) for row in exact.audience_intersection_exact(asked, log_df(spark, [(*r, ) for r in rows])).collect()}
    sets = {request[0]: cookies_of(rows, request) for request in REQUESTS}
    assert got == {(i, len(a), len(s), len(a & s)) for i, (a, s) in sets.items()}


def test_segments_of_blocks_add_up(spark, rows, asked):
    carried = {(r[2], s) for r in rows if r[2] is not None for s in r[5] or [] if s is not None}
    want = set()
    for request in REQUESTS:
        audience, _ = cookies_of(rows, request)
        counts = Counter(s for cookie, s in carried if cookie in audience)
        best = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:3]
        want |= {(request[0], rank, *entry) for rank, entry in enumerate(best, 1)}
    assert {tuple(row) for row in exact.top_segments_per_request(asked, log_df(spark, rows), 3).collect()} == want


def _segment_counts(spark, rows, asked):
    names = ["request_id", "ads", "sites", "kind", "key"]
    return cookie_blocks.segment_counts(log_df(spark, rows).toArrow(), pa.table([pa.array(c, t) for c, t in zip(zip(*asked), (
        pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string(), pa.string()))], names))


def test_cookies_shared_by_requests_are_counted_once(spark, monkeypatch):
    rows = [("usual", "s", f"c{n}", 1, 0, ["a"]) for n in range(50)] + [("x", "large", f"c{n}", 1, 0, ["a", "b"]) for n in range(40, 140)]
    taken = []
    lists = cookie_blocks.segment_lists
    monkeypatch.setattr(cookie_blocks, "segment_lists", lambda parts, *rest: taken.extend(parts) or lists(parts, *rest))
    found = _segment_counts(spark, rows, [(n, ["usual", f"ad{n}"], ["large"], "ad", "usual") for n in range(30)]).to_pylist()
    assert sum(len(cookies) for _, cookies in taken) == 140
    assert sorted((row["request_id"], *row["segments"], *row["overlaps"]) for row in found if row["request_id"] is not None) == [
        (n, "a", "b", 90, 90) for n in range(30)]


def test_rows_of_a_repeated_request_each_add_their_cookies(spark):
    rows = [("usual", None, "c1", 1, 0, ["a"]), ("x", "s", "c2", 1, 0, ["a", None]), ("y", "s", "", 1, 0, ["b"]), ("x", "s", "c3", 1, 0, None)]
    found = _segment_counts(spark, rows * 2, [(1, ["usual", "x"], [], "ad", "usual")] * 2 + [(1, ["y"], ["none"], "ad", "usual")])
    counts = Counter()
    for row in found.to_pylist():
        counts.update({(row["request_id"], s): n for s, n in zip(row["segments"], row["overlaps"])})
    assert counts == {(None, "a"): 1, (1, "a"): 2, (1, "b"): 1}


def test_requests_without_cookies_or_segments_count_nothing(spark):
    asked = [(1, ["x"], [], "ad", "x"), (2, ["none"], ["s"], "ad", "none")]
    assert _segment_counts(spark, [("x", "s", "c1", 1, 0, None), ("x", "s", "c2", 1, 0, [None])], asked).num_rows == 0
    assert _segment_counts(spark, [], asked).num_rows == 0


def test_measures_of_blocks_add_up(spark, rows, asked):
    rows = rows + [("ad1", "large", None, 5, None, ["s1", "s4"]), ("ad1", "large", "c1", None, 3, ["s0"])] * 2
    want = set()
    for request in REQUESTS:
        found = [r for r in rows if set(r[5] or []) & set(request[3] or [])]
        want.add((request[0], len({r[2] for r in found} - {None}), sum(r[3] or 0 for r in found), sum(r[4] or 0 for r in found)))
    assert {tuple(row) for row in requests.segments_estimate_raw_batch(asked, log_df(spark, rows)).collect()} == want


def test_segment_lists_of_blocks_are_moved_whole(spark, rows, asked):
    plan = exact.top_segments_per_request(asked, log_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(request_id" in plan
    assert not re.search(r"hashpartitioning\(request_id#\d+L?, kind#\d+, key#\d+, segment#", plan)
