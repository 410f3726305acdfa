"""Token totals kept current by signed changes.

Totals by source, language and tokenizer version are additive, so they are never
recomputed: every batch of changes is rolled up to signed sums (an insert adds, a
delete subtracts, a revised count adds the difference) and stored beside the
others.  A batch has a name; it counts once, however often it is applied, and a
batch whose writing broke off does not count at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.byte_bpe import encode

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every row; a NULL or empty text has none."""
    return encode(docs, rank_path).select("doc_id", "n_tokens")


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sums of a batch of changes by source, language and tokenizer.

    ``changes`` has the keys, ``change`` (insert, delete or revise), ``tokens``
    (the count that is added or withdrawn) and ``old_tokens`` (the count a
    revision replaces).  NULL counts are 0, NULL keys form groups, other kinds of
    change add nothing, and repeated rows count each.
    """
    tokens, old = (F.coalesce(F.col(c), F.lit(0)) for c in ("tokens", "old_tokens"))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    difference = F.when(F.col("change") == "revise", tokens - old).otherwise(sign * tokens)
    return changes.groupBy(*KEYS).agg(
        F.sum(sign).cast("long").alias("documents"), F.sum(difference).cast("long").alias("tokens")
    )


def committed(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every batch that was written to its end; of several attempts, always the same one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/attempt=*/_SUCCESS")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    batches: dict[str, str] = {}
    for folder in sorted((str(f.getPath().getParent()) for f in files), reverse=True):
        batches[folder.split("/batch=")[1].split("/")[0]] = folder
    return batches


def apply_batch(changes: DataFrame, table: str, batch: str) -> None:
    """Add a batch of changes to the stored totals; one that is there already is left as it is."""
    if batch not in committed(changes.sparkSession, table):
        signed_totals(changes).write.parquet(f"{table}/batch={batch}/attempt={uuid.uuid4().hex}")


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer; groups without documents are left out."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    folders = list(committed(spark, table).values())
    deltas = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    summed = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.filter("documents <> 0 or tokens <> 0")
