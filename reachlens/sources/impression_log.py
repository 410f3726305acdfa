"""The impression log: fixed-schema scan, row coercion and validated ingest.

A log row is a cookie's counted activity on one ad and one site.  The
audience jobs read six columns; a delivered log also carries ``event_time``
and ``ingest_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from reachlens.sources import schemas

LOG_COLUMNS = [f.name for f in schemas.IMPRESSION_LOG.fields]
TIMED_COLUMNS = [f.name for f in schemas.IMPRESSION_LOG_TIMED.fields]

#: Reasons a row is quarantined at ingest, in the order they are tested.
NULL_MEASURE = "null_measure"
NULL_SEGMENT = "null_segment"
#: Partition value of accepted rows in the ingest output.
VALID = "valid"


def scan(spark: SparkSession, path: str) -> DataFrame:
    """Load a log under its fixed six-column schema; types are never inferred.

    Only the six columns are read from storage (the times are pruned), and
    values come back unchanged: NULLs, case, spaces, element order, repeated
    and NULL elements all survive.
    """
    return spark.read.schema(schemas.IMPRESSION_LOG).parquet(path)


def normalize(log: DataFrame) -> DataFrame:
    """Coerce rows the way a typed row reader does.

    Missing ids become ``''`` and a missing segment list becomes empty; array
    elements, measures (NULL included) and row count are kept.  Idempotent.
    """
    def text(name):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    return log.select(
        text("ad_id").alias("ad_id"),
        text("site_id").alias("site_id"),
        text("cookie_id").alias("cookie_id"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.coalesce(
            F.col("segments").cast("array<string>"), F.array().cast("array<string>")
        ).alias("segments"),
    )


def quarantine_reason() -> F.Column:
    """Why a row is rejected by the typed reader, or NULL for a valid row.

    A row needs both measures, and its segment list must hold no NULL
    element.  A NULL or empty list, NULL ids or times and zero or negative
    measures are all accepted.
    """
    has_null_element = F.coalesce(
        F.exists(F.col("segments"), lambda s: s.isNull()), F.lit(False)
    )
    return (
        F.when(F.col("impressions").isNull() | F.col("clicks").isNull(), F.lit(NULL_MEASURE))
        .when(has_null_element, F.lit(NULL_SEGMENT))
    )


def ingest(spark: SparkSession, source_path: str, target_path: str, mode: str = "errorifexists") -> None:
    """Load raw log files and split them into curated and quarantined rows.

    One pass over the input: every row is written once under ``target_path``,
    partitioned by ``reason`` (``valid`` for curated rows).  ``curated`` and
    ``quarantine`` read the two sides back with partition pruning, so each
    input row lands in exactly one of them.  An existing ``target_path`` is
    refused unless another save ``mode`` is passed.
    """
    raw = spark.read.schema(schemas.IMPRESSION_LOG_TIMED).parquet(source_path)
    staged = raw.withColumn("reason", F.coalesce(quarantine_reason(), F.lit(VALID)))
    staged.write.mode(mode).partitionBy("reason").parquet(target_path)


def _ingested(spark: SparkSession, target_path: str) -> DataFrame:
    schema = StructType(
        schemas.IMPRESSION_LOG_TIMED.fields + [StructField("reason", StringType(), True)]
    )
    return (
        spark.read.schema(schema)
        .option("basePath", target_path)
        .parquet(target_path)
    )


def curated(spark: SparkSession, target_path: str) -> DataFrame:
    """Accepted rows of an ingest run, all eight columns unchanged."""
    df = _ingested(spark, target_path)
    return df.filter(F.col("reason") == VALID).select(*TIMED_COLUMNS)


def quarantine(spark: SparkSession, target_path: str) -> DataFrame:
    """Rejected rows of an ingest run, with the reason of each."""
    df = _ingested(spark, target_path)
    return df.filter(F.col("reason") != VALID).select(*TIMED_COLUMNS, "reason")
