"""Similar audiences, segment bundles, click credit and reach forecasts against plain versions on small logs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.plans import attribution, forecast, similar_audiences
from reachlens.sources import schemas
from tests.compare import duckdb_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def rows():
    """A random log: small and large ads, two cookies that saw nearly every ad, and NULLs."""
    pick = random.Random(5)
    made = []
    for _ in range(900):
        ad = f"ad{min(pick.randrange(30), pick.randrange(30))}"
        cookie = pick.choice(["bot", "bot", "crawler", None, "", *[f"c{pick.randrange(60)}"] * 5])
        listed = pick.choice([None, [], pick.choices(["a", "b", "c", "d", None], k=4)])
        at = None if pick.random() < 0.02 else START + dt.timedelta(hours=pick.randrange(28 * 24))
        made.append((ad, "x", cookie, 1, pick.choice([0, 0, 0, 1, 3, None, -1]), listed, at, START))
    return made + made[:40]


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, schemas.IMPRESSION_LOG_TIMED)


@pytest.fixture(scope="module")
def ads(spark):
    return spark.createDataFrame([(f"ad{i}", i // 3, i // 10) for i in range(32) if i != 4], "ad_id string, campaign_id long, advertiser_id long")


@pytest.mark.parametrize("least", [0.05, 0.3, 1.0])
@pytest.mark.parametrize("paired_ads", [0, 3, 1000])
def test_similar_audiences(rows, log, ads, paired_ads, least):
    campaign = {r["ad_id"]: r["campaign_id"] for r in ads.collect()}
    audience = {ad: {r[2] for r in rows if r[0] == ad and r[2] is not None} for ad in campaign}
    expected = {}
    for a, b in itertools.combinations(sorted(audience), 2):
        shared, either = len(audience[a] & audience[b]), len(audience[a] | audience[b])
        if campaign[a] != campaign[b] and shared and shared / either >= least:
            expected[a, b] = (shared, shared / either)
    found = similar_audiences.similar_audience_pairs(similar_audiences.ad_cookies(log, ads), ads, least, paired_ads).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_click_credit(rows, log, ads):
    owner = {r["ad_id"]: r["advertiser_id"] for r in ads.collect()}
    credit, week = dict.fromkeys(owner, 0.0), dt.timedelta(hours=168)
    for ad, _, cookie, _, clicks, _, at, _ in rows:
        if ad in owner and (clicks or 0) > 0:
            path = {ad}
            if cookie is not None and at is not None:
                path |= {r[0] for r in rows if owner.get(r[0]) == owner[ad] and r[2] == cookie and r[6] and at - week < r[6] <= at}
            for other in path:
                credit[other] += clicks / len(path)
    found = attribution.click_attribution(log, ads).collect()
    assert {r["ad_id"]: pytest.approx(r["credit"]) for r in found} == credit
    assert sum(r["clicks"] for r in found) == pytest.approx(sum(credit.values()))


def test_forecast_of_the_test_log(spark, small_dir):
    found = {r["campaign_id"]: r for r in jobs.reach_forecast(spark, small_dir).collect()}
    _, true = duckdb_rows(small_dir, """
        SELECT campaign_id, count(DISTINCT cookie_id) FROM ad_catalog LEFT JOIN (SELECT * FROM impression_log
        WHERE event_time >= '2026-03-02' AND event_time < '2026-03-30') USING (ad_id) GROUP BY 1""")
    assert found.keys() == {campaign for campaign, _ in true}
    assert sum(r["forecast"] for r in found.values()) == pytest.approx(sum(n for _, n in true), rel=0.03)
    errors = sorted(abs(found[c]["forecast"] / n - 1) for c, n in true if found[c]["reach"] >= 100)
    assert errors[len(errors) // 2] <= 0.04
    assert all(r["forecast"] >= r["reach"] for r in found.values())


def test_forecast_reads_the_flight_so_far_only(log, ads):
    day = lambda n: START.date() + dt.timedelta(n)
    whole = forecast.reach_forecast(log, ads, day(7), day(14), day(21)).collect()
    flight = log.filter((F.col("event_time") >= F.lit(START + dt.timedelta(7))) & (F.col("event_time") < F.lit(START + dt.timedelta(14))))
    assert sorted(whole) == sorted(forecast.reach_forecast(flight, ads, day(7), day(14), day(21)).collect())
    with pytest.raises(ValueError):
        forecast.reach_forecast(log, ads, day(7), day(14), day(22))
