"""A clean log from a dirty one: catalog names, host names, and each delivery once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.plans.quality import loose_name
from reachlens.util import checked_broadcast

#: Most segment names that are written into the query itself.
TAXONOMY_ROWS = 10_000
#: Most misspelt ads that are sent to every task.
MISSPELT_ADS = 1_000_000
#: A full address up to the end of its host.
_ADDRESS = r"(?s)^[\s\p{Z}]*[hH][tT][tT][pP][sS]?://([^/?#]*).*$"


def catalog_names(raw: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """``raw, name`` for the values of ``raw`` that are no catalog names but mean exactly one of them.

    Both sides are compared without white space at their edges and in lower case.
    """
    catalog = catalog.select(name).filter(f"{name} is not null").distinct()
    meant = catalog.groupBy(loose_name(name).alias("loose")).agg(F.min(name).alias("name"), F.count("*").alias("names"))
    unknown = raw.toDF("raw").distinct().join(catalog, F.col("raw") == F.col(name), "left_anti")
    return unknown.join(meant.filter("names = 1"), loose_name("raw") == F.col("loose")).select("raw", "name")


def with_catalog_ads(log: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """The log with misspelt ads under their catalog names; only the few misspellings are joined to it.

    They are sent to the log, which stays where it is: an ad with a large share of the
    rows would otherwise fill one task.
    """
    names = checked_broadcast(catalog_names(log.select("ad_id"), ad_catalog, "ad_id"), MISSPELT_ADS)
    fixed = log.join(names, F.col("ad_id") == F.col("raw"), "left")
    return fixed.withColumn("ad_id", F.coalesce("name", "ad_id")).select(*log.columns)


def with_catalog_segments(log: DataFrame, segment_catalog: DataFrame, limit: int = TAXONOMY_ROWS) -> DataFrame:
    """The log with segments under their catalog names, each once and in order; NULL lists become empty.

    Up to ``limit`` misspellings are replaced inside each list.  A log with more has
    its lists taken apart, joined to them and put together again.
    """
    names = catalog_names(log.select(F.explode("segments")), segment_catalog, "segment")
    found = names.limit(limit + 1).collect()
    if len(found) <= limit:
        known = F.create_map(*[F.lit(value) for row in found for value in row]) if found else F.lit(None).cast("map<string,string>")
        misspelt = [row["raw"] for row in found]
        fixed = F.transform("segments", lambda s: F.when(s.isin(misspelt), known[s]).otherwise(s) if found else s)
        listed = F.array_sort(F.array_distinct(F.filter(fixed, lambda s: s.isNotNull())))
        return log.withColumn("segments", F.coalesce(listed, F.array().cast("array<string>")))
    sets = log.select("segments").distinct()
    parts = sets.select("segments", F.explode_outer("segments").alias("raw")).join(names, "raw", "left")
    fixed = parts.groupBy(F.col("segments").alias("listed")).agg(F.array_sort(F.collect_set(F.coalesce("name", "raw"))).alias("fixed"))
    joined = log.join(fixed, F.col("segments").eqNullSafe(F.col("listed")), "left")
    return joined.withColumn("segments", F.col("fixed")).select(*log.columns)


def host_name(site: str):
    """The host of a full address, or the site itself, without white space at its edges and in lower case."""
    return loose_name(F.regexp_replace(site, _ADDRESS, "$1"))


def repaired_log(log: DataFrame, ad_catalog: DataFrame, segment_catalog: DataFrame) -> DataFrame:
    """One row per delivery of the log, with repaired names and its earliest ``ingest_time``.

    Rows equal in all other columns, NULL equal to NULL, are one delivery.
    Repairing the result again changes nothing.  Few rows are repeated, so they are
    dealt to tasks before they are compared: a task that reads the log keeps none.
    """
    named = with_catalog_segments(with_catalog_ads(log, ad_catalog), segment_catalog).withColumn("site_id", host_name("site_id"))
    delivery = [c for c in log.columns if c != "ingest_time"]
    return named.repartition("cookie_id", "event_time", "ad_id", "site_id").groupBy(*delivery).agg(F.min("ingest_time").alias("ingest_time"))
