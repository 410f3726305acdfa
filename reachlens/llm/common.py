"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest as xxh64

from reachlens.sources import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    Later steps then read files that survive a lost executor instead of
    recomputing everything above them.
    """
    path = storage.new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether a table holds at most ``max_rows`` rows, reading no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """``docs`` without the rows whose doc_id ``find`` returns; all columns stay.

    ``find`` gets doc_id, text and ``columns``.  Its doc_id also tells these
    apart, so documents with no id or a shared one are judged each.
    """
    key, mark = free_name(docs, "key"), free_name(docs, "mark")
    parts = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"), *columns]
    keyed = docs.withColumn(key, F.struct(*parts))
    found = find(keyed.select(F.col(key).alias("doc_id"), "text", *columns)).select(F.col("doc_id").alias(mark)).distinct()
    return keyed.join(found, F.col(key) == F.col(mark), "left_anti").select(*docs.columns)


def read(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shingle_hashes(words: list[bytes], size: int, seed: int = 0) -> np.ndarray:
    """XXH64 of every run of ``size`` space-joined words, repeats included.

    A shorter text gives one hash, of all its words; no words give none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.array([xxh64(joined[a:b], seed) for a, b in spans], np.uint64)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut smaller, for work that needs much memory per row."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def by_size(batches: Iterator[pa.RecordBatch], column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes in each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
