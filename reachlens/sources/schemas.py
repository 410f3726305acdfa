"""Declared schemas of every table the library reads or writes.

Types are never inferred: readers pass these schemas to ``spark.read``.
All fields are nullable, as the log enforces no key.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: The six columns the audience jobs read from an impression log.
IMPRESSION_LOG = StructType(
    [
        StructField("ad_id", StringType(), True),
        StructField("site_id", StringType(), True),
        StructField("cookie_id", StringType(), True),
        StructField("impressions", LongType(), True),
        StructField("clicks", LongType(), True),
        StructField("segments", ArrayType(StringType(), True), True),
    ]
)

#: The full log as delivered: the six columns plus event and arrival times.
IMPRESSION_LOG_TIMED = StructType(
    IMPRESSION_LOG.fields
    + [
        StructField("event_time", TimestampType(), True),
        StructField("ingest_time", TimestampType(), True),
    ]
)

#: Stored ad-and-site rollup.
ACTIVITY_LOG = StructType(
    [
        StructField("ad_id", StringType(), True),
        StructField("site_id", StringType(), True),
        StructField("cookies_sketch", BinaryType(), True),
        StructField("impressions", LongType(), True),
        StructField("clicks", LongType(), True),
    ]
)

#: Stored segment rollup.
SEGMENT_LOG = StructType(
    [
        StructField("segment", StringType(), True),
        StructField("cookies_sketch", BinaryType(), True),
        StructField("impressions", LongType(), True),
        StructField("clicks", LongType(), True),
    ]
)

AD_CATALOG = StructType(
    [
        StructField("ad_id", StringType(), True),
        StructField("campaign_id", LongType(), True),
        StructField("advertiser_id", LongType(), True),
        StructField("advertiser_name", StringType(), True),
        StructField("ad_name", StringType(), True),
        StructField("ad_format", StringType(), True),
    ]
)

SEGMENT_CATALOG = StructType(
    [
        StructField("segment", StringType(), True),
        StructField("category", StringType(), True),
        StructField("provider", StringType(), True),
        StructField("description", StringType(), True),
    ]
)

AUDIENCE_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("ads", ArrayType(StringType(), True), True),
        StructField("sites", ArrayType(StringType(), True), True),
        StructField("segments", ArrayType(StringType(), True), True),
        StructField("title", StringType(), True),
        StructField("submitted_at", TimestampType(), True),
    ]
)
