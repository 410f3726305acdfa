"""A stored table that changes by whole versions, with a ledger of commits.

Each change writes a complete new version folder, then appends one ledger row
naming it.  Readers only follow the ledger, so a change interrupted before
its ledger row leaves the table as it was, and a rerun can check the ledger
to skip work already committed.  Version folders are never overwritten; an
interrupted version folder is simply never referenced.

Layout under the table path: ``versions/<n>-<id>/`` and ``ledger/``.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

LEDGER = StructType([
    StructField("seq", LongType(), False),
    StructField("tag", StringType(), False),
    StructField("version", StringType(), True),
    StructField("clock", LongType(), True),
    StructField("extra", StringType(), True),
])


@dataclass(frozen=True)
class Commit:
    seq: int
    tag: str
    version: str | None
    clock: int | None
    extra: str | None


def commits(spark: SparkSession, path: str) -> list[Commit]:
    """Committed changes in order; empty for a table that does not exist yet."""
    try:
        rows = spark.read.schema(LEDGER).parquet(os.path.join(path, "ledger")).collect()
    except AnalysisException:
        return []
    return sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.seq)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest committed version, or None."""
    versions = [c.version for c in commits(spark, path) if c.version]
    return versions[-1] if versions else None


def new_version_path(path: str, seq: int) -> str:
    return os.path.join(path, "versions", f"{seq:08d}-{uuid.uuid4().hex}")


def commit(spark: SparkSession, path: str, seq: int, tag: str, version: str | None,
           clock: int | None = None, extra: str | None = None) -> None:
    """Append the ledger row that makes ``version`` current."""
    commit_all(spark, path, [Commit(seq, tag, version, clock, extra)])


def commit_all(spark: SparkSession, path: str, added: list[Commit]) -> None:
    """Append ledger rows in one file, so that all of them count or none."""
    rows = spark.createDataFrame([astuple(c) for c in added], LEDGER)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(path, "ledger"))


def write_version(df: DataFrame, path: str, seq: int) -> str:
    """Write ``df`` as a new version folder and return it (not yet committed)."""
    target = new_version_path(path, seq)
    df.write.mode("errorifexists").parquet(target)
    return target
