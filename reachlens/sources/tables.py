"""Readers for the tables of a data folder: one Parquet dataset per table.

A data folder holds ``impression_log``, ``ad_catalog``, ``segment_catalog``
and ``audience_requests``, each as ``<name>.parquet`` (a file or a folder of
part files).  Every reader applies the declared schema, so a column is never
typed by inference and unused columns are pruned at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reachlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def impression_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full eight-column log, times included."""
    return read_table(spark, data_dir, "impression_log", schemas.IMPRESSION_LOG_TIMED)


def ad_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_catalog", schemas.AD_CATALOG)


def segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_catalog", schemas.SEGMENT_CATALOG)


def audience_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audience_requests", schemas.AUDIENCE_REQUESTS)
