"""Sources: fixed-schema scan, coercion and validated ingest with quarantine."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reachlens.sources import impression_log as il
from reachlens.sources import schemas, tables
from tests.fixtures import edge_cases


def test_scan_uses_declared_schema(spark, tiny_dir):
    df = il.scan(spark, tables.table_path(tiny_dir, "impression_log"))
    assert df.schema == schemas.IMPRESSION_LOG


def test_normalize_is_idempotent_and_removes_nulls(spark):
    once = il.normalize(edge_cases(spark))
    twice = il.normalize(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    row = once.filter(F.col("impressions") == 32).first()
    assert (row["ad_id"], row["segments"]) == ("", [])
    assert once.filter(F.col("ad_id").isNull() | F.col("cookie_id").isNull() | F.col("segments").isNull()).count() == 0
    assert once.filter(F.col("impressions").isNull()).count() == 1


def test_ingest_splits_every_row_once(spark):
    data = tempfile.mkdtemp(prefix="ingest-src-")
    src = os.path.join(data, "log")
    timed = edge_cases(spark).select("*", F.current_timestamp().alias("event_time"),
                                     F.current_timestamp().alias("ingest_time"))
    timed.write.parquet(src)
    target = os.path.join(data, "ingested")
    il.ingest(spark, src, target)
    curated = il.curated(spark, target)
    quarantined = il.quarantine(spark, target)
    assert curated.columns == [f.name for f in schemas.IMPRESSION_LOG_TIMED.fields]
    assert curated.count() + quarantined.count() == timed.count() == 7
    reasons = sorted(r["reason"] for r in quarantined.collect())
    assert reasons == ["null_measure"]
    nulls = spark.createDataFrame([("a", "x", "c", 1, 1, ["s", None], None, None)], schemas.IMPRESSION_LOG_TIMED)
    src2 = os.path.join(data, "log2")
    nulls.write.parquet(src2)
    il.ingest(spark, src2, os.path.join(data, "ingested2"))
    assert [r["reason"] for r in il.quarantine(spark, os.path.join(data, "ingested2")).collect()] == ["null_segment"]


def test_recommended_settings():
    from reachlens.session import recommended_settings

    conf = recommended_settings(400, "hdfs:///shared/reachlens")
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "1200"
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/reachlens"
    assert "spark.checkpoint.dir" not in recommended_settings(8)
