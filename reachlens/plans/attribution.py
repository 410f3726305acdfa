"""Credit for clicks, shared among the ads that led to them.

An ad counts towards a click while one of its showings to that cookie is less than a
week old.  Written as events in order of time (an ad starts to count, stops counting,
a click), running sums answer everything in one pass: how many ads count at a click,
and how much credit was given out while an ad counted.  No click is joined to its
showings, so even a very active cookie costs no more than sorting its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.plans.timeline import MICROS_PER_HOUR

#: Order of events at the same time: a showing exactly ``hours`` old counts no more, one of this moment does.
STOP, START, CLICK = 0, 1, 2


def click_attribution(log: DataFrame, ad_catalog: DataFrame, hours: int = 168) -> DataFrame:
    """``ad_id, advertiser_id, clicks, credit`` of every catalog ad.

    Each click is shared equally among the advertiser's ads that the cookie met less
    than ``hours`` before, its own included.  A click without a cookie or time is
    credited to its own ad.  An advertiser's credit adds up to its clicks.
    """
    ads = ad_catalog.select("ad_id", "advertiser_id")
    clicks = F.greatest(F.coalesce("clicks", F.lit(0)), F.lit(0))
    shown = log.filter("ad_id is not null").groupBy("ad_id", "cookie_id", F.unix_micros("event_time").alias("at")).agg(
        F.sum(clicks).alias("clicks")).join(ads, "ad_id")
    placed = F.col("cookie_id").isNotNull() & F.col("at").isNotNull()

    span = hours * MICROS_PER_HOUR
    of_ad = Window.partitionBy("cookie_id", "advertiser_id", "ad_id").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(of_ad) >= span, F.lit(True))
    stops = F.coalesce(F.lead("at").over(of_ad) - F.col("at") >= span, F.lit(True))
    event = lambda wanted, at, kind, n: F.when(wanted, F.struct(at.alias("at"), F.lit(kind).alias("kind"), n.cast("bigint").alias("clicks")))
    zero = F.lit(0)
    events = shown.filter(placed).select("ad_id", "cookie_id", "advertiser_id", F.array_compact(F.array(
        event(starts, F.col("at"), START, zero), event(stops, F.col("at") + span, STOP, zero),
        event(F.col("clicks") > 0, F.col("at"), CLICK, F.col("clicks")))).alias("events"))
    events = events.select("ad_id", "cookie_id", "advertiser_id", F.inline("events"))

    so_far = Window.partitionBy("cookie_id", "advertiser_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("kind") == START, 1).when(F.col("kind") == STOP, -1).otherwise(0)
    counting = events.withColumn("counting", F.sum(change).over(so_far))
    given = counting.withColumn("given", F.sum(F.when(F.col("kind") == CLICK, F.col("clicks") / F.col("counting")).otherwise(0.0)).over(so_far))
    shares = given.groupBy("ad_id").agg(F.sum(-change * F.col("given")).alias("credit"))

    totals = shown.groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.sum(F.when(~placed, F.col("clicks"))).alias("alone"))
    return ads.join(totals, "ad_id", "left").join(shares, "ad_id", "left").select(
        "ad_id", "advertiser_id", F.coalesce("clicks", zero).cast("bigint").alias("clicks"),
        (F.coalesce("credit", F.lit(0.0)) + F.coalesce("alone", zero)).alias("credit"))
