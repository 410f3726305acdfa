"""Counting many cookies at once against a cap."""

from __future__ import annotations

import pandas as pd

from reachlens.streaming.frequency_cap import BEFORE, COUNTED, count_rows


def test_cookies_are_counted_together():
    rows = pd.DataFrame(
        [(1, "a", 30, 4), (1, "a", 10, 4), (1, "a", 20, 4), (1, "b", 10, 10), (2, "a", 5, 11)],
        columns=[*COUNTED, "arrived", "impressions"])
    seen, over = count_rows(None, iter([rows[:2], rows[2:]]), 10)
    assert sorted(over[[*COUNTED, "arrived"]].itertuples(index=False, name=None)) == [(1, "a", 30), (2, "a", 5)]
    assert set(seen["arrived"]) == {BEFORE}
    later = pd.DataFrame([(1, "a", 40, 1), (1, "b", 50, 1)], columns=rows.columns)
    seen, over = count_rows(seen, iter([later]), 10)
    assert over[[*COUNTED, "arrived"]].to_numpy().tolist() == [[1, "b", 50]]
    assert dict(zip(zip(seen["campaign_id"], seen["cookie_id"]), seen["impressions"])) == {(1, "a"): 13, (1, "b"): 11, (2, "a"): 11}
