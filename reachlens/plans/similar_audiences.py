"""Ads of different campaigns that reach the same people, searched over the whole catalog.

Ads are never compared one by one: two ads meet only through a cookie that saw both.
A cookie that saw very many ads would make all of them meet, so these few are left
out at first.  Each ad keeps the list of them that it reached, which gives the exact
overlap of a pair at the end, and a pair that shares nothing else can be similar only
if both ads reached hardly anyone else; just those ads are joined through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ads that a cookie saw at most for its pairs of ads to be counted one by one.
PAIRED_ADS = 200


def ad_cookies(log: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """``cookie_id, ads``: the distinct catalog ads that each cookie saw, in order."""
    pairs = log.filter("cookie_id is not null and ad_id is not null").select("ad_id", "cookie_id").distinct()
    known = pairs.join(ad_catalog.select("ad_id"), "ad_id", "left_semi")
    return known.groupBy("cookie_id").agg(F.sort_array(F.collect_list("ad_id")).alias("ads"))


def similar_audience_pairs(cookies: DataFrame, ad_catalog: DataFrame, min_similarity: float = 0.05,
                           paired_ads: int = PAIRED_ADS) -> DataFrame:
    """``ad_a, ad_b, shared, similarity`` of every two ads of different campaigns at least ``min_similarity`` alike.

    ``cookies`` comes from ``ad_cookies``; store it first, as it is read several times.
    Similarity is the cookies of both ads divided by those of either.  Both values are
    exact and no pair is missed, whatever ``paired_ads``, which only decides how the
    pairs are found.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    busy = F.size("ads") > paired_ads
    seen = cookies.select(F.explode("ads").alias("ad_id"), F.when(busy, F.col("cookie_id")).alias("busy"))
    ads = seen.groupBy("ad_id").agg(F.count("*").alias("size"), F.sort_array(F.collect_list("busy")).alias("busy")).join(
        ad_catalog.select("ad_id", "campaign_id"), "ad_id")

    later = F.slice("ads", F.col("place") + 2, F.size("ads"))
    met = cookies.filter(~busy).select("ads", F.posexplode("ads").alias("place", "ad_a")).select("ad_a", F.explode(later).alias("ad_b"))
    met = met.groupBy("ad_a", "ad_b").agg(F.count("*").alias("met"))

    # the overlap is at most the smaller list of busy cookies, and must be a share of the larger audience
    mostly_busy = ads.filter(F.size("busy") >= min_similarity * F.col("size")).select(
        "ad_id", "size", F.size("busy").alias("most"), F.explode("busy").alias("cookie"))
    a, b = (mostly_busy.toDF(*[f"{c}_{side}" for c in mostly_busy.columns]) for side in "ab")
    enough = F.least("most_a", "most_b") >= min_similarity * F.greatest("size_a", "size_b")
    through_busy = a.join(b, (F.col("cookie_a") == F.col("cookie_b")) & (F.col("ad_id_a") < F.col("ad_id_b")) & enough).select(
        F.col("ad_id_a").alias("ad_a"), F.col("ad_id_b").alias("ad_b"), F.lit(0).cast("bigint").alias("met")).distinct()

    found = met.unionByName(through_busy).groupBy("ad_a", "ad_b").agg(F.sum("met").alias("met"))
    for side in "ab":
        found = found.join(ads.toDF(f"ad_{side}", f"size_{side}", f"busy_{side}", f"campaign_{side}"), f"ad_{side}")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    at_most = found.withColumn("shared", F.col("met") + F.least(F.size("busy_a"), F.size("busy_b")))
    possible = at_most.filter("campaign_a <> campaign_b").filter(similarity >= min_similarity)
    exact = possible.withColumn("shared", F.col("met") + F.size(F.array_intersect("busy_a", "busy_b")))
    return exact.select("ad_a", "ad_b", "shared", similarity.alias("similarity")).filter(F.col("similarity") >= min_similarity)
