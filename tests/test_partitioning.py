"""Partitioning rules: when inputs are spread and how many merge buckets are used."""

from __future__ import annotations

from reachlens.operators.partitioning import input_partitions, spread
from reachlens.operators.rollups import merge_buckets


def test_under_split_input_is_spread_by_key(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).selectExpr("CAST(id AS STRING) AS cookie_id").coalesce(1)
    spread_df, tasks = spread(one, "cookie_id")
    assert tasks == cores
    assert spread_df.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread_df.collect()) == sorted(r[0] for r in one.collect())


def test_well_split_input_is_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, 1, cores * 2).selectExpr("CAST(id AS STRING) AS cookie_id")
    same, tasks = spread(many, "cookie_id")
    assert same is many
    assert tasks == input_partitions(many) == cores * 2


def test_merge_buckets():
    assert merge_buckets(1) == 1
    assert merge_buckets(64) == 1
    assert merge_buckets(65) == 9
    assert merge_buckets(800_000) == 895
    assert merge_buckets(800_000, fan_in=None) == 1
