"""How many people a campaign will have reached at its end, told from its first part.

Cookies seen once tell how many are still unseen.  The estimator of Good and Toulmin
(1956) uses how many cookies were seen once, twice and so on: when delivery goes on
for a share t of the time so far, t*f1 - t^2*f2 + t^3*f3 - ... new ones are expected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.plans.timeline import MICROS_PER_DAY


def reach_forecast(log: DataFrame, ad_catalog: DataFrame, start: dt.date, today: dt.date, end: dt.date) -> DataFrame:
    """``campaign_id, reach, forecast``: exact cookies from ``start`` until before ``today``, and those expected until ``end``.

    Dates begin at 00:00 UTC.  Campaigns without rows have zeros.  The rest of the
    flight must not be longer than the part behind it.
    """
    if not start < today < end or end - today > today - start:
        raise ValueError("dates must rise, and the time ahead must not be longer than that behind")
    first, last = (F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY)) for day in (start, today))
    flight = log.filter((F.col("event_time") >= first) & (F.col("event_time") < last) & F.col("cookie_id").isNotNull())
    campaigns = ad_catalog.select("ad_id", "campaign_id")
    # a showing delivered twice tells nothing about how often the cookie comes back
    showings = flight.select("ad_id", "cookie_id", "event_time").distinct().groupBy("ad_id", "cookie_id").agg(F.count("*").alias("times"))
    seen = showings.join(campaigns, "ad_id").groupBy("campaign_id", "cookie_id").agg(F.sum("times").alias("times"))
    ahead = (end - today) / (today - start)
    found = seen.groupBy("campaign_id").agg(F.count("*").alias("reach"), F.sum(-F.pow(F.lit(-ahead), F.col("times"))).alias("unseen"))
    reach = F.coalesce("reach", F.lit(0))
    return campaigns.select("campaign_id").distinct().join(found, "campaign_id", "left").select(
        "campaign_id", reach.alias("reach"), (reach + F.greatest(F.round(F.coalesce("unseen", F.lit(0.0))), F.lit(0.0))).cast("bigint").alias("forecast"))
