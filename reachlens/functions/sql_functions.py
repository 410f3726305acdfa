"""The sketch functions as SQL functions, for users who write Spark SQL.

``register(spark)`` creates session-scoped SQL functions whose bodies are
built-in expressions, so they are inlined into the plan and run in the JVM
like the DataFrame versions:

- ``sketch_key(v)``: the identity of a value for counting (``''`` kept);
- ``sketch_size(s)``: the estimate of a Theta sketch;
- ``sketch_overlap(a, b)``: estimated shared values, NULL counting as empty;
- ``sketch_union(a, b)``: union of two Theta sketches at the given precision.

Aggregates stay the built-ins: ``theta_sketch_agg(sketch_key(cookie_id), 11)``
builds a sketch and ``theta_union_agg(cookies_sketch, 11)`` merges them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reachlens.functions.sketches import DEFAULT_LG_K, EMPTY_THETA

_EMPTY = "X'" + EMPTY_THETA.hex().upper() + "'"


def register(spark: SparkSession, lg_k: int = DEFAULT_LG_K) -> list[str]:
    """Create the SQL functions in ``spark``; returns their names."""
    statements = {
        "sketch_key": (
            "CREATE OR REPLACE TEMPORARY FUNCTION sketch_key(v STRING) RETURNS STRING "
            "RETURN CASE WHEN v = '' THEN chr(0) ELSE v END"
        ),
        "sketch_size": (
            "CREATE OR REPLACE TEMPORARY FUNCTION sketch_size(s BINARY) RETURNS BIGINT "
            "RETURN CAST(theta_sketch_estimate(s) AS BIGINT)"
        ),
        "sketch_overlap": (
            "CREATE OR REPLACE TEMPORARY FUNCTION sketch_overlap(a BINARY, b BINARY) RETURNS BIGINT "
            f"RETURN CAST(least(theta_sketch_estimate(theta_intersection(coalesce(a, {_EMPTY}), "
            f"coalesce(b, {_EMPTY}))), theta_sketch_estimate(coalesce(a, {_EMPTY})), "
            f"theta_sketch_estimate(coalesce(b, {_EMPTY}))) AS BIGINT)"
        ),
        "sketch_union": (
            "CREATE OR REPLACE TEMPORARY FUNCTION sketch_union(a BINARY, b BINARY) RETURNS BINARY "
            f"RETURN theta_union(coalesce(a, {_EMPTY}), coalesce(b, {_EMPTY}), {int(lg_k)})"
        ),
    }
    for statement in statements.values():
        spark.sql(statement)
    return list(statements)
