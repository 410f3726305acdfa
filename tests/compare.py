"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

TABLES = ["impression_log", "ad_catalog", "segment_catalog", "audience_requests"]

#: Columns of sketch queries that hold the size of a cookie set: exact up to 2,048.
SIZES = {"reach", "campaigns", "audience_reach", "segments_reach"}
#: Columns of sketch queries that hold the size of an intersection or difference.
OVERLAPS = {"overlap", "remaining", "incremental_reach"}
#: All columns of sketch queries that hold an estimate or a value derived from one.
ESTIMATED = SIZES | OVERLAPS | {"frequency"}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, BinaryType)]
    rows = df.select(*keep).collect()
    return keep, [tuple(_norm(_utc(v)) for v in row) for row in rows]


def _utc(v):
    """PySpark returns timestamps as naive local times of this process; make them UTC."""
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    return tuple(map(_utc, v)) if isinstance(v, (list, tuple)) else v


def _norm(v):
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(row, exact_idx):
    return tuple((row[i] is None, repr(row[i])) for i in exact_idx)


def _close(a, b, col, n_bound: int, estimated: set[str]) -> bool:
    """``a`` (ours) agrees with ``b`` (exact).

    Where no cookie set is above 2,048, as ``n_bound``, the largest possible one,
    tells, everything is exact.  Beyond, sizes may be off by 8% and overlaps by
    4*sqrt(v*n/2048) + 4*n/2048.
    """
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        exact = col not in estimated or n_bound <= 2048
        return math.isclose(a, b, rel_tol=1e-9 if exact else 0.08, abs_tol=1e-9)
    if col not in estimated or n_bound <= 2048:
        return a == b
    if col in OVERLAPS:
        return abs(a - b) <= 4 * math.sqrt(b * n_bound / 2048) + 4 * n_bound / 2048
    return a == b if b <= 2048 else abs(a - b) <= 0.08 * b


def assert_same(spark_result, duck_result, ordered: bool = False, n_bound: int = 0,
                estimated: set[str] = ESTIMATED) -> None:
    """Same columns and rows; ``estimated`` names the columns that need not be exact."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    exact_idx = [i for i, c in enumerate(s_cols) if c not in estimated]
    if not ordered:
        s_rows = sorted(s_rows, key=lambda r: _sort_key(r, range(len(s_cols))))
        d_rows = sorted(d_rows, key=lambda r: _sort_key(r, range(len(d_cols))))
        if exact_idx:
            s_rows = sorted(s_rows, key=lambda r: _sort_key(r, exact_idx))
            d_rows = sorted(d_rows, key=lambda r: _sort_key(r, exact_idx))
    for s, d in zip(s_rows, d_rows):
        for i, col in enumerate(s_cols):
            assert _close(s[i], d[i], col, n_bound, estimated), f"{col}: {s[i]!r} vs {d[i]!r} in {s} / {d}"
