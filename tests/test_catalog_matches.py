"""Reports against catalogs whose names differ only in case or edge spaces."""

from __future__ import annotations

from reachlens.plans import quality


def test_similar_catalog_names_give_one_row(spark):
    log = spark.createDataFrame(
        [("AD-1", "c1", 2, [" Geo:x"]), ("AD-1", "c2", 3, [" Geo:x", None])],
        "ad_id string, cookie_id string, impressions long, segments array<string>",
    )
    segments = spark.createDataFrame([("geo:x",), ("GEO:x",)], "segment string")
    ads = spark.createDataFrame([("ad-1",), ("Ad-1",)], "ad_id string")
    assert [tuple(r) for r in quality.unknown_segments(log, segments).collect()] == [(" Geo:x", 2, 2, "GEO:x")]
    assert [tuple(r) for r in quality.orphan_ads(log, ads).collect()] == [("AD-1", 2, 5, "Ad-1")]
