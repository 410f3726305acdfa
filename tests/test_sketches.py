"""Sketch functions: identity of values, exactness, merging and overlap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachlens.functions.sketches import (
    EMPTY_THETA,
    build_sketch,
    merge_sketches,
    sketch_overlap,
    sketch_size,
)
from reachlens.operators.sketch_ops import sketch_build, sketch_merge
from tests.fixtures import column_cardinality


def test_column_cardinality(spark):
    log = column_cardinality(spark)
    row = log.agg(sketch_size(build_sketch("cookie_id")).alias("c"),
                  sketch_size(build_sketch("site_id")).alias("s")).first()
    assert (row["c"], row["s"]) == (3, 2)


def test_values_counted_by_string_form(spark):
    ints = spark.createDataFrame([(1,), (2,), (None,)], "v bigint")
    strs = spark.createDataFrame([("1",), ("2",), ("2",)], "v string")
    both = ints.select(F.col("v").cast("string").alias("v")).unionByName(strs)
    assert both.agg(sketch_size(build_sketch("v"))).first()[0] == 2
    assert ints.agg(sketch_size(build_sketch("v"))).first()[0] == 2


def test_empty_string_is_a_value_and_null_is_skipped(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("",)], "v string")
    assert df.agg(sketch_size(build_sketch("v"))).first()[0] == 2


def test_group_without_values_gets_empty_sketch(spark):
    df = spark.createDataFrame([("g", None), ("h", "x")], "k string, v string")
    rows = {r["k"]: r for r in df.groupBy("k").agg(build_sketch("v").alias("s")).collect()}
    assert bytes(rows["g"]["s"]) == EMPTY_THETA
    empty = spark.range(0).select(F.lit("x").alias("v")).agg(build_sketch("v").alias("s")).first()["s"]
    assert bytes(empty) == EMPTY_THETA


def test_exact_up_to_2048(spark):
    df = spark.range(2048).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("v"))
    assert df.agg(sketch_size(build_sketch("v"))).first()[0] == 2048


@pytest.mark.parametrize("n", [10_000, 200_000])
def test_estimate_within_bound(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("v")).repartition(7)
    est = df.agg(sketch_size(build_sketch("v"))).first()[0]
    assert abs(est - n) <= 0.08 * n


def test_hll_estimate_within_bound(spark):
    n = 50_000
    df = spark.range(n).select(F.col("id").cast("string").alias("v"))
    row = df.agg(build_sketch("v", kind="hll").alias("s")).select(
        sketch_size("s", kind="hll").alias("e"), F.length("s").alias("b")).first()
    assert abs(row["e"] - n) <= 0.08 * n + 1
    assert row["b"] <= 4096


def test_merged_parts_equal_whole(spark):
    df = spark.range(1500).select((F.col("id") % 7).alias("part"), F.col("id").cast("string").alias("v"))
    parts = df.groupBy("part").agg(build_sketch("v").alias("cookies_sketch"))
    merged = parts.agg(sketch_size(merge_sketches("cookies_sketch")).alias("n")).first()["n"]
    assert merged == 1500
    twice = parts.unionByName(parts).agg(sketch_size(merge_sketches("cookies_sketch"))).first()[0]
    assert twice == 1500


def test_merge_keeps_precision_of_larger_sketches(spark):
    df = spark.range(10_000).select((F.col("id") % 4).alias("part"), F.col("id").cast("string").alias("v"))
    parts = df.groupBy("part").agg(build_sketch("v", lg_k=14).alias("s"))
    assert parts.agg(sketch_size(merge_sketches("s", lg_k=14))).first()[0] == 10_000


def test_overlap_symmetric_and_exact_in_exact_mode(spark):
    a = spark.range(0, 300).select(F.col("id").cast("string").alias("v"))
    b = spark.range(200, 700).select(F.col("id").cast("string").alias("v"))
    sa = a.agg(build_sketch("v").alias("a"))
    sb = b.agg(build_sketch("v").alias("b"))
    row = sa.crossJoin(sb).select(sketch_overlap("a", "b").alias("ab"), sketch_overlap("b", "a").alias("ba")).first()
    assert row["ab"] == row["ba"] == 100


def test_overlap_with_null_side_is_zero(spark):
    df = spark.createDataFrame([(None,)], "s binary")
    assert df.select(sketch_overlap("s", "s")).first()[0] == 0


def test_sketch_build_and_merge_operators(spark):
    log = column_cardinality(spark)
    built = {r["site_id"]: r["reach"] for r in sketch_build(log, "site_id").collect()}
    assert built == {"forbes.com": 2, "auto.com": 1}
    glob = sketch_build(log, None).collect()
    assert len(glob) == 1 and glob[0]["reach"] == 3
    per_site = sketch_build(log, "site_id").withColumn("ad_id", F.lit("bmw"))
    assert sketch_merge(per_site, "ad_id").first()["reach"] == 3


def test_sql_functions(spark):
    from reachlens.functions import sql_functions

    assert sql_functions.register(spark) == ["sketch_key", "sketch_size", "sketch_overlap", "sketch_union"]
    spark.createDataFrame([("g", "a"), ("g", ""), ("g", None), ("h", "a"), ("h", "b")], "k string, v string") \
        .createOrReplaceTempView("sql_fn_rows")
    row = spark.sql("""
        WITH s AS (
            SELECT k, theta_sketch_agg(sketch_key(v), 11) AS sk FROM sql_fn_rows GROUP BY k
        )
        SELECT sketch_size(g.sk) AS g_size, sketch_overlap(g.sk, h.sk) AS shared,
               sketch_size(sketch_union(g.sk, h.sk)) AS total, sketch_overlap(g.sk, NULL) AS none
        FROM s g JOIN s h ON g.k = 'g' AND h.k = 'h'
    """).first()
    assert (row["g_size"], row["shared"], row["total"], row["none"]) == (2, 1, 3, 0)
