"""Estimates never exceed what they estimate a part of."""

from __future__ import annotations

from pyspark.sql import functions as F

from reachlens import jobs
from reachlens.functions import sketches


def test_overlap_is_at_most_either_side(spark, data_root):
    rows = jobs.sketch_overlap(spark, f"{data_root}/sf0.1")
    column = "overlap" if "overlap" in rows.columns else rows.columns[-1]
    sizes = jobs.sketch_size(spark, f"{data_root}/sf0.1").select(
        F.col("ad_id").alias("a"), F.col("site_id").alias("s"), F.col("reach").alias("size")
    )
    joined = rows.join(sizes, F.col("ad_id").eqNullSafe(F.col("a")) & F.col("site_id").eqNullSafe(F.col("s")))
    assert joined.count() > 0
    assert joined.filter(F.col(column) > F.col("size")).count() == 0


def test_overlap_and_difference_of_a_small_and_a_large_set(spark):
    ids = spark.range(200_000).select(F.col("id").cast("string").alias("c"), "id")
    large = ids.agg(sketches.build_sketch("c").alias("large"))
    small = ids.groupBy((F.col("id") % 20_000).alias("k")).agg(sketches.build_sketch("c").alias("small"))
    both = small.crossJoin(large).select(
        sketches.sketch_overlap("small", "large").alias("o"), sketches.sketch_size("small").alias("n"),
        sketches.sketch_difference_size("small", "large").alias("d"),
    )
    assert both.filter("o > n or d > n").count() == 0
