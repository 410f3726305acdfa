"""Data-quality audits of the log and of audience requests.

These size what the exact-matching audience queries cannot see: segment names
missing from the taxonomy, ad ids missing from the catalog, repeated
deliveries, and requests naming ads or segments that match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.util import clean_list

#: Leading or trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def loose_name(col) -> Column:
    """A name with edge white space removed and lower-cased (Unicode rules)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def unknown_segments(log: DataFrame, segment_catalog: DataFrame) -> DataFrame:
    """Segment names of the log missing from the taxonomy, with volume and likely meaning.

    ``rows`` counts log rows listing the name at least once; ``cookies`` is
    exact; ``catalog_segment`` is the catalog name equal to it ignoring edge
    white space and case.
    """
    listed = log.select("cookie_id", F.explode(F.array_distinct("segments")).alias("segment")).filter(
        F.col("segment").isNotNull())
    catalog = segment_catalog.select("segment")
    unknown = listed.join(catalog, "segment", "left_anti")
    volume = unknown.groupBy("segment").agg(
        F.count("*").alias("rows"), F.count_distinct("cookie_id").cast("bigint").alias("cookies"))
    # catalog names may differ only in case or spaces: the first one stands for all
    loose = catalog.groupBy(loose_name("segment").alias("loose")).agg(F.min("segment").alias("catalog_segment"))
    return volume.join(loose, loose_name("segment") == F.col("loose"), "left").select(
        "segment", "rows", "cookies", "catalog_segment")


def orphan_ads(log: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Ad ids of the log missing from the catalog, with volume and the catalog id ignoring case.

    The log is first reduced to one row per ad id, so only that small table
    meets the catalog.
    """
    per_ad = log.filter(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.count("*").alias("rows"), F.sum("impressions").alias("impressions"))
    ids = ad_catalog.select("ad_id")
    orphans = per_ad.join(ids, "ad_id", "left_anti")
    lowered = ids.groupBy(F.lower("ad_id").alias("lower_id")).agg(F.min("ad_id").alias("catalog_ad_id"))
    return orphans.join(lowered, F.lower("ad_id") == F.col("lower_id"), "left").select(
        "ad_id", "rows", "impressions", "catalog_ad_id")


def duplicate_rows_report(log: DataFrame, arrival: str = "ingest_time") -> DataFrame:
    """Exact copies and redeliveries (rows equal but for ``arrival``).

    Copies are counted by a grouping over every column, whose partial phase
    collapses repeated rows inside each map task, so even a row repeated
    across a third of the log reaches its reducer as one row per task.  The
    distinct rows are then grouped by every column but the arrival time.
    NULLs compare equal and arrays compare element by element.
    """
    rest = [c for c in log.columns if c != arrival]
    copies = log.groupBy(*rest, arrival).agg(F.count("*").alias("n"))
    per_content = copies.groupBy(*rest).agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
    totals = per_content.agg(
        F.sum("n").alias("total"), F.sum("versions").alias("distinct_rows"), F.count("*").alias("contents"))
    zero = F.lit(0).cast("bigint")
    return totals.select(
        F.coalesce(F.col("total"), zero).cast("bigint").alias("total_rows"),
        F.coalesce(F.col("total") - F.col("distinct_rows"), zero).cast("bigint").alias("exact_copies"),
        F.coalesce(F.col("distinct_rows") - F.col("contents"), zero).cast("bigint").alias("redelivered"),
    )


def request_validation(requests: DataFrame, ad_catalog: DataFrame, segment_catalog: DataFrame) -> DataFrame:
    """Flag each request's ads and segments that match no catalog entry byte for byte.

    ``unknown_ads`` and ``unknown_segments`` list the distinct non-NULL
    elements found in no catalog, in byte order; ``empty_request`` is true
    when ads and sites are both NULL or empty lists.
    """
    empty = F.array().cast("array<string>")  # size(NULL) depends on the session
    listed = F.size(F.coalesce("ads", empty)) + F.size(F.coalesce("sites", empty))
    req = requests.select(
        "request_id", clean_list("ads").alias("ads"), clean_list("segments").alias("segments"),
        (listed == 0).alias("no_lists"))
    bad_ads = req.select("request_id", F.explode("ads").alias("ad_id")).join(
        ad_catalog.select("ad_id"), "ad_id", "left_anti").select(
        "request_id", F.col("ad_id").alias("bad_ad"), F.lit(None).cast("string").alias("bad_segment"))
    bad_segments = req.select("request_id", F.explode("segments").alias("segment")).join(
        segment_catalog.select("segment"), "segment", "left_anti").select(
        "request_id", F.lit(None).cast("string").alias("bad_ad"), F.col("segment").alias("bad_segment"))
    seeds = req.select("request_id", F.lit(None).cast("string").alias("bad_ad"),
                       F.lit(None).cast("string").alias("bad_segment"),
                       F.col("no_lists").alias("empty_request"))
    flagged = [df.withColumn("empty_request", F.lit(None).cast("boolean")) for df in (bad_ads, bad_segments)]
    out = seeds.unionByName(flagged[0]).unionByName(flagged[1]).groupBy("request_id").agg(
        F.array_sort(F.collect_set("bad_ad")).alias("unknown_ads"),
        F.array_sort(F.collect_set("bad_segment")).alias("unknown_segments"),
        F.bool_or("empty_request").alias("empty_request"))
    valid = (F.size("unknown_ads") == 0) & (F.size("unknown_segments") == 0) & ~F.col("empty_request")
    return out.select("request_id", "unknown_ads", "unknown_segments", "empty_request", valid.alias("valid"))
