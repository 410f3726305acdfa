"""Exact audience counts for auditing sketch answers and for planning tools.

Exact distinct counts need cookie-level data, so these jobs work on distinct
memberships rather than sketches:

- ``(key, cookie)`` pairs, de-duplicated map-side before any shuffle, so a
  cookie with millions of rows adds one pair per key;
- each cookie's segment set, one row per cookie.  Joining audience pairs to
  it is one-to-one, and the set is expanded afterwards row by row, with the
  per-(key, segment) counts pre-aggregated in the same task, so no join ever
  emits all pairs of a group.

Many requests at once are counted over blocks of cookies (``cookie_blocks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reachlens.operators.filters import ads_or_sites
from reachlens.operators.segments import cookie_segment_pairs
from reachlens.plans import cookie_blocks
from reachlens.plans.cookies import cookie_sets
from reachlens.plans.requests import clean_requests
from reachlens.util import string_array

def key_cookies(log: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, cookie_id)`` pairs with both non-NULL."""
    rows = log.select(key, "cookie_id")
    return rows.filter(F.col(key).isNotNull() & F.col("cookie_id").isNotNull()).distinct()


def cookie_segment_sets(log: DataFrame) -> DataFrame:
    """``cookie_id, segment_set``: the sorted distinct segments of each cookie's rows.

    A set is bounded by the segment vocabulary, whatever the cookie's volume.
    Distinct (cookie, segment) pairs come first, so the set is built from at most
    one row per segment.
    """
    pairs = cookie_segment_pairs(log)
    return pairs.groupBy("cookie_id").agg(F.array_sort(F.collect_set("segment")).alias("segment_set"))


def audience_intersection_exact(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per request: exact ``audience``, ``segment_reach`` and ``overlap`` cookie counts."""
    req = clean_requests(requests)
    kind = req.schema["request_id"].dataType.simpleString()
    counts = cookie_blocks.over_blocks(
        log, req, cookie_blocks.audience_counts, f"request_id {kind}, audience long, segment_reach long, overlap long")
    return counts.groupBy("request_id").agg(*[F.sum(c).alias(c) for c in ("audience", "segment_reach", "overlap")])


def top_segments_per_request(requests: DataFrame, log: DataFrame, top: int = 10) -> DataFrame:
    """For every request, the ``top`` segments sharing the most cookies with its audience.

    Exact overlaps; ties by segment in byte order; ranks without gaps.
    """
    req = clean_requests(requests)
    keys = req.select("request_id", F.explode(F.concat(
        F.transform("ads", lambda x: F.struct(F.lit("ad").alias("kind"), x.alias("key"))),
        F.transform("sites", lambda x: F.struct(F.lit("site").alias("kind"), x.alias("key"))),
    )).alias("k")).select("request_id", "k.kind", "k.key")
    # requests that share a popular ad or site have its cookies counted once
    usual = keys.join(keys.groupBy("kind", "key").agg(F.count("*").alias("requests")), ["kind", "key"])
    first = usual.groupBy("request_id").agg(F.max(F.struct("requests", "kind", "key")).alias("f")).select(
        "request_id", "f.kind", "f.key")
    kind = req.schema["request_id"].dataType.simpleString()
    counts = cookie_blocks.over_blocks(
        log, req.drop("segments").join(first, "request_id"), cookie_blocks.segment_counts,
        f"request_id {kind}, kind string, key string, segments array<string>, overlaps array<int>")
    # the lists are moved as they are, and taken apart where they are added up
    counts = counts.repartition("request_id", "kind", "key").select(
        "request_id", "kind", "key", F.inline(F.arrays_zip(F.col("segments").alias("segment"), F.col("overlaps").alias("overlap"))))
    sharing = first.withColumnRenamed("request_id", "sharing")
    overlaps = counts.groupBy("request_id", "kind", "key", "segment").agg(F.sum("overlap").alias("overlap")).join(
        sharing, ["kind", "key"], "left").groupBy(F.coalesce("request_id", "sharing").alias("request_id"), "segment").agg(
        F.sum("overlap").alias("overlap"))
    order = Window.partitionBy("request_id").orderBy(F.desc("overlap"), F.asc("segment"))
    ranked = overlaps.filter(F.col("overlap") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select(
        "request_id", F.col("rank").cast("int"), "segment", "overlap")


def segment_composition(log: DataFrame, ads=None, sites=None) -> DataFrame:
    """Share of an audience in every segment and its affinity index against all cookies.

    ``overlap = |A and S|``, ``share = overlap / |A|``, ``base_share = |S| / |T|``
    and ``index = 100 * share / base_share``, all exact.  ``|A|`` and ``|T|``
    enter as scalar subqueries.  Each cookie's set knows whether the cookie is in
    the audience, so the audience is not joined to it.
    """
    audience = (
        log.filter(ads_or_sites(ads, sites)).select("cookie_id")
        .filter(F.col("cookie_id").isNotNull()).distinct()
    )
    a_size = audience.agg(F.count("*").alias("n")).scalar()
    t_size = log.filter(F.col("cookie_id").isNotNull()).agg(F.count_distinct("cookie_id")).scalar()
    members = cookie_sets(log, ads_or_sites(ads, sites)).select("in_audience", F.explode("segment_set").alias("segment"))
    counts = members.groupBy("segment").agg(
        F.count("*").alias("segment_cookies"), F.count_if("in_audience").cast("bigint").alias("overlap"))
    share = F.when(a_size > 0, F.col("overlap") / a_size)
    base = F.col("segment_cookies") / t_size
    return counts.select(
        "segment", "overlap", share.alias("share"), base.alias("base_share"),
        (F.lit(100.0) * share / base).alias("index"),
    )


def exclusive_ad_reach(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every catalog ad: exact reach, and the cookies no other ad of its campaign reached."""
    ads = catalog.select("ad_id", "campaign_id")
    pairs = key_cookies(log, "ad_id").join(ads, "ad_id")
    per_cookie = Window.partitionBy("campaign_id", "cookie_id")
    flagged = pairs.withColumn("ads_of_cookie", F.count("*").over(per_cookie))
    counts = flagged.groupBy("ad_id").agg(
        F.count("*").alias("reach"), F.count_if(F.col("ads_of_cookie") == 1).alias("exclusive_reach"))
    zero = F.lit(0).cast("bigint")
    return ads.join(counts, "ad_id", "left").select(
        "ad_id", "campaign_id",
        F.coalesce(F.col("reach").cast("bigint"), zero).alias("reach"),
        F.coalesce(F.col("exclusive_reach").cast("bigint"), zero).alias("exclusive_reach"),
    )


GREEDY_SCHEMA = StructType([
    StructField("step", IntegerType(), False),
    StructField("segment", StringType(), True),
    StructField("added", LongType(), False),
    StructField("covered", LongType(), False),
])


def greedy_segment_selection(spark: SparkSession, log: DataFrame, k: int = 5) -> DataFrame:
    """Greedy maximum coverage: pick ``k`` segments covering the most distinct cookies.

    Cookies with the same segments are covered together, so the log is reduced once
    to the number of cookies per distinct segment set.  Each step counts, over the sets
    that hold no chosen segment yet, the cookies of every segment and takes the best
    (ties by segment in byte order); only that row reaches the driver.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    sets = cookie_segment_sets(log).groupBy("segment_set").agg(F.count("*").alias("cookies")).checkpoint()
    rows, covered, chosen = [], 0, []
    for step in range(1, k + 1):
        left = sets.filter(~F.arrays_overlap("segment_set", string_array(chosen)))
        best = (
            left.select("cookies", F.explode("segment_set").alias("segment")).groupBy("segment").agg(F.sum("cookies").alias("added"))
            .orderBy(F.desc("added"), F.asc("segment")).first()
        )
        if best is None:
            break
        covered += best["added"]
        chosen.append(best["segment"])
        rows.append((step, best["segment"], best["added"], covered))
    return spark.createDataFrame(rows, GREEDY_SCHEMA)


def site_reach_curve(log: DataFrame, ad: str) -> DataFrame:
    """Reach curve of one ad: distinct cookies gained as its sites are added, largest first.

    Each cookie counts at the first rank that reaches it, so the cumulative
    reach is a running sum of per-rank gains; no set is ever re-unioned.  The
    per-site tables hold one row per site of the ad.
    """
    pairs = key_cookies(log.filter(F.col("ad_id") == F.lit(ad)), "site_id")
    site_reach = pairs.groupBy("site_id").agg(F.count("*").cast("bigint").alias("site_reach"))
    ranked = site_reach.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("site_reach"), F.asc("site_id"))).cast("int"))
    first = pairs.join(ranked.select("site_id", "rank"), "site_id").groupBy("cookie_id").agg(
        F.min("rank").alias("rank"))
    gains = first.groupBy("rank").agg(F.count("*").alias("gain"))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.join(gains, "rank", "left").select(
        "rank", "site_id", "site_reach",
        F.sum(F.coalesce(F.col("gain"), F.lit(0))).over(running).cast("bigint").alias("cumulative_reach"),
    )
