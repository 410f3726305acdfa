"""Reach reports: per ad, site, campaign, advertiser, category and cube.

Reach is a sketch estimate (exact up to 2,048 cookies at lg k 11); measures
are exact sums.  Catalog-level reports first roll the log up to one sketch per
ad (a table bounded by the number of ads), then join that small table to the
catalog, so the raw log is never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.sketches import (
    DEFAULT_LG_K, build_sketch, merge_sketches, sketch_difference_size, sketch_size, sketch_union)
from reachlens.operators.rollups import DEFAULT_FAN_IN, MEASURES, exact_rollup, sketch_rollup
from reachlens.operators.segments import explode_segments


def _zero():
    return F.lit(0).cast("bigint")


def _reach_table(df: DataFrame, keys, lg_k: int, fan_in) -> DataFrame:
    rows = df.select(*keys, "cookie_id", *MEASURES)
    rolled = sketch_rollup(rows, keys, lg_k=lg_k, fan_in=fan_in)
    return rolled.select(*keys, sketch_size("cookies_sketch").alias("reach"), *MEASURES)


def ad_reach(log: DataFrame, lg_k: int = DEFAULT_LG_K, fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """Per ad: reach over all sites, sums, and average frequency ``impressions / reach``."""
    t = _reach_table(log, ["ad_id"], lg_k, fan_in)
    freq = F.when(F.col("reach") > 0, F.col("impressions") / F.col("reach"))
    return t.select("ad_id", "reach", *MEASURES, freq.cast("double").alias("frequency"))


def site_reach(log: DataFrame, lg_k: int = DEFAULT_LG_K, fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """Per site: reach over all ads and summed measures."""
    return _reach_table(log, ["site_id"], lg_k, fan_in)


def ad_sketches(log: DataFrame, lg_k: int = DEFAULT_LG_K, fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """One row per non-NULL ad: ``ad_id, cookies_sketch, impressions, clicks``."""
    rows = log.filter(F.col("ad_id").isNotNull()).select("ad_id", "cookie_id", *MEASURES)
    return sketch_rollup(rows, ["ad_id"], lg_k=lg_k, fan_in=fan_in)


def _catalog_reach(log, catalog, keys, lg_k, fan_in, extra=()):
    joined = catalog.join(ad_sketches(log, lg_k, fan_in), "ad_id", "left")
    merged = joined.groupBy(*keys).agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"),
        *[F.sum(m).alias(m) for m in MEASURES], *extra)
    return merged


def campaign_reach(log: DataFrame, catalog: DataFrame, lg_k: int = DEFAULT_LG_K,
                   fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """Per catalog campaign: reach once across its ads and sites; 0 for a campaign without rows."""
    merged = _catalog_reach(log, catalog, ["campaign_id", "advertiser_id"], lg_k, fan_in)
    return merged.select(
        "campaign_id", "advertiser_id", sketch_size("cookies_sketch").alias("reach"),
        *[F.coalesce(F.col(m), _zero()).alias(m) for m in MEASURES])


def campaign_incremental_reach(log: DataFrame, catalog: DataFrame, lg_k: int = DEFAULT_LG_K,
                               fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """Per catalog campaign: its reach, and the part that the advertiser's other campaigns do not reach.

    The others' cookies are the union of all campaigns before and all after it,
    two running unions, so the work grows with the campaigns and not their pairs.
    """
    merged = _catalog_reach(log, catalog, ["advertiser_id", "campaign_id"], lg_k, fan_in)
    in_order = Window.partitionBy("advertiser_id").rowsBetween(Window.unboundedPreceding, -1)
    before, after = (
        merge_sketches("cookies_sketch", lg_k).over(in_order.orderBy(order))
        for order in (F.asc("campaign_id"), F.desc("campaign_id")))
    others = merged.withColumn("others", sketch_union(before, after, lg_k))
    return others.select(
        "advertiser_id", "campaign_id", sketch_size("cookies_sketch").alias("reach"),
        sketch_difference_size("cookies_sketch", "others").alias("incremental_reach"))


def advertiser_reach(log: DataFrame, catalog: DataFrame, lg_k: int = DEFAULT_LG_K,
                     fan_in=DEFAULT_FAN_IN) -> DataFrame:
    """Per advertiser: its name, number of catalog campaigns, reach once across campaigns."""
    merged = _catalog_reach(
        log, catalog, ["advertiser_id"], lg_k, fan_in,
        extra=(F.min("advertiser_name").alias("advertiser_name"),
               F.count_distinct("campaign_id").cast("bigint").alias("campaigns")))
    return merged.select(
        "advertiser_id", "advertiser_name", "campaigns", sketch_size("cookies_sketch").alias("reach"),
        *[F.coalesce(F.col(m), _zero()).alias(m) for m in MEASURES])


def reach_cube(activity: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Reach and measures by (ad, site) with every subtotal and the grand total.

    A cube over the activity rollup: the union of stored sketches gives each
    subtotal's reach, a cookie counted once however many rows it spans.  The
    ``all_ads`` and ``all_sites`` flags tell a subtotal's NULL key from a real
    NULL key of the log.
    """
    cubed = activity.cube("ad_id", "site_id").agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"),
        *[F.sum(m).alias(m) for m in MEASURES],
        F.grouping("ad_id").alias("g_ad"), F.grouping("site_id").alias("g_site"))
    return cubed.select(
        "ad_id", "site_id", (F.col("g_ad") == 1).alias("all_ads"), (F.col("g_site") == 1).alias("all_sites"),
        sketch_size("cookies_sketch").alias("reach"), *MEASURES)


def category_reach(segment_rollup: DataFrame, segment_catalog: DataFrame,
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per taxonomy category: catalog segments and reach of cookies carrying any of them.

    Merges the segment rollup's sketches of the category's catalog segments;
    names missing from the catalog, or cased or spaced differently, count for
    nothing.  The catalog is the fixed-size side of the join.
    """
    cat = segment_catalog.select("segment", "category")
    joined = cat.join(segment_rollup.select("segment", "cookies_sketch"), "segment", "left")
    merged = joined.groupBy("category").agg(
        F.count("*").cast("bigint").alias("segments"),
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"))
    return merged.select("category", "segments", sketch_size("cookies_sketch").alias("reach"))


def segment_ctr(log: DataFrame) -> DataFrame:
    """Per segment: summed impressions and clicks of its (row, element) pairs and their ratio."""
    sums = explode_segments(log, list(MEASURES)).groupBy("segment").agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    ctr = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    return sums.select("segment", *MEASURES, ctr.cast("double").alias("ctr"))


def top_sites_by_reach(log: DataFrame, top: int = 5) -> DataFrame:
    """For every ad, the ``top`` sites by exact reach (ties by site_id), ranks without gaps.

    The window is partitioned by ad and holds one row per site of the ad.
    """
    rows = log.filter(F.col("ad_id").isNotNull() & F.col("site_id").isNotNull())
    reach = exact_rollup(rows, ["ad_id", "site_id"], measures=["impressions"]).filter(F.col("reach") > 0)
    order = Window.partitionBy("ad_id").orderBy(F.desc("reach"), F.asc("site_id"))
    ranked = reach.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("ad_id", "rank", "site_id", "reach", "impressions")


def ad_frequency_distribution(log: DataFrame, cap: int = 10) -> DataFrame:
    """Per ad, how many cookies saw it 0 (or less), 1, 2, ... up to ``cap`` or more times."""
    rows = log.filter(F.col("ad_id").isNotNull() & F.col("cookie_id").isNotNull())
    per_cookie = rows.groupBy("ad_id", "cookie_id").agg(
        F.coalesce(F.sum("impressions"), _zero()).alias("freq"))
    bucket = F.when(F.col("freq") <= 0, F.lit(0)).when(F.col("freq") >= cap, F.lit(cap)).otherwise(F.col("freq"))
    return per_cookie.groupBy("ad_id", bucket.cast("int").alias("frequency")).agg(
        F.count("*").cast("bigint").alias("cookies"))


def reach_accuracy_audit(log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per ad: sketch reach next to the exact distinct cookie count, and their error.

    Both are taken from the distinct cookies of each ad, so the sketches are built
    once per ad and not carried along with every cookie.  ``relative_error`` is NULL
    for an ad without cookies.
    """
    per_ad = log.select("ad_id", "cookie_id").distinct().groupBy("ad_id").agg(
        sketch_size(build_sketch("cookie_id", lg_k)).alias("sketch_reach"),
        F.count("cookie_id").alias("exact_reach"),
    )
    error = F.col("sketch_reach") - F.col("exact_reach")
    return per_ad.select(
        "ad_id", "sketch_reach", "exact_reach", error.alias("error"),
        F.when(F.col("exact_reach") > 0, error / F.col("exact_reach")).alias("relative_error"),
    )
