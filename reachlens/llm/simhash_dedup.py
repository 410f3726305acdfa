"""Near-duplicate documents by SimHash, compared bit-sliced.

A document's fingerprint holds, per bit, the majority vote of the hashes of its
word shingles; near copies differ in few bits.  Fingerprints within the radius
agree on at least two of radius + 2 blocks of their bits, so each is entered
once for every two blocks and only compared within such buckets.  There the
fingerprints stand vertically, 64 to a machine word and one word array per bit:
one comparison adds a bit of 64 distances at once into carry-save counters, and
a word is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import free_name, read, shingle_hashes, stored
from reachlens.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Larger buckets are cut into parts of about this size, compared part by part in separate tasks.
BUCKET_LIMIT = 4096
#: Fingerprints held by a task at once, and comparisons of one with a word of 64 made at once.
CHUNK_ROWS = 200_000
CHUNK_PAIRS = 65_536
ALL = np.uint64(2**64 - 1)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # sums of up to 255 rows fit in bytes, which add quickly
    votes = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp (its 64 bits as a long) of every row; texts without words have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [
                fingerprint(shingle_hashes((text.as_py() or b"").lower().split(), shingle_words, SEED))
                for text in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fp"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def bucket_masks(radius: int) -> list[int]:
    """Bit masks of every two of radius + 2 blocks, as signed longs."""
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    masks = [a | b for a, b in itertools.combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def within_radius(prints: np.ndarray, group_ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j < group_ends[i], of fingerprints differing in at most ``radius`` bits."""
    count = len(prints)
    padded = np.zeros(-(-count // 64) * 64, np.uint64)
    padded[:count] = prints
    columns = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(np.ascontiguousarray(columns), axis=1, bitorder="little").view(np.uint64)

    first = np.arange(1, count + 1)
    words = np.where(first < group_ends, (group_ends - 1) // 64 - first // 64 + 1, 0)
    cuts = np.searchsorted(np.cumsum(words), np.arange(0, words.sum() + CHUNK_PAIRS, CHUNK_PAIRS), "right")
    for start, end in itertools.pairwise([0, *np.unique(cuts[1:]).tolist(), count]):
        n = words[start:end]
        if not n.sum():
            continue
        one = np.repeat(np.arange(start, end), n)
        word = np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n) + (one + 1) // 64
        low = np.maximum(one + 1 - 64 * word, 0).astype(np.uint64)
        high = np.maximum(64 * (word + 1) - group_ends[one], 0).astype(np.uint64)
        live = (ALL << low) & (ALL >> high)
        counters = [np.zeros(len(one), np.uint64) for _ in range(radius.bit_length())]
        beyond = np.zeros(len(one), np.uint64)  # distances that no longer fit in the counters
        for bit in range(64):
            carry = planes[bit][word] ^ (np.uint64(0) - (prints[one] >> np.uint64(bit) & np.uint64(1)))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            beyond |= carry
            if bit % 8 == 7:
                over, equal = beyond, ~beyond
                for k in reversed(range(len(counters))):
                    if radius >> k & 1:
                        equal = equal & counters[k]
                    else:
                        over = over | (equal & counters[k])
                        equal = equal & ~counters[k]
                live &= ~over
                keep = live != 0
                if not keep.all():
                    one, word, live, beyond = one[keep], word[keep], live[keep], beyond[keep]
                    counters = [counter[keep] for counter in counters]
                if not len(one):
                    break
        if len(one):
            row, lane = np.nonzero(np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield one[row], 64 * word[row] + lane


def join_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge the sets of linked positions; a set is labelled by its smallest position."""
    while True:
        a, b = labels[one], labels[other]
        differ = a != b
        if not differ.any():
            return
        one, other, a, b = one[differ], other[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges (u, v) that connect all distinct fingerprints ``fp`` within the radius, directly or in steps.

    A bucket's links are reduced to one edge per fingerprint before they leave
    the task, so large groups of near copies do not multiply.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in bucket_masks(radius)])
    entries = prints.select("fp", F.posexplode(masks).alias("table", "mask"))
    entries = entries.select("fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
    large = stored(entries.groupBy("table", "key").count().filter(F.col("count") > bucket_limit), "large-buckets")
    parts = F.coalesce(F.ceil(F.col("count") / bucket_limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (
        entries.join(large, ["table", "key"], "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("table", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fp")
    )
    bucket = ["table", "key", "a", "b"]

    def compare(rows: list[np.ndarray]) -> pa.RecordBatch:
        keys, prints = np.stack(rows[:4]), rows[4].view(np.uint64)
        new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        ends = np.repeat([*new, len(prints)], np.diff([0, *new, len(prints)]))
        labels = np.arange(len(prints))
        for one, other in within_radius(prints, ends, radius):
            join_labels(labels, one, other)
        linked = labels != np.arange(len(prints))
        return pa.RecordBatch.from_arrays([pa.array(rows[4][linked]), pa.array(rows[4][labels[linked]])], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 5
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if len(held[0]) >= CHUNK_ROWS:
                keys = np.stack(held[:4])
                changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
                if len(changes):  # the last bucket may go on in the next batch
                    cut = changes[-1] + 1
                    yield compare([h[:cut] for h in held])
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield compare(held)

    return cells.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(run, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable over fingerprints that differ
    in at most ``radius`` bits.  NULL and empty texts share fingerprint zero and
    are linked like all others; a NULL doc_id is never a component_id unless its
    component has no other.  Other columns are not read.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(distinct, radius)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.select("fp", "root").join(smallest, "root").drop("root")
    return prints.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id; all columns stay.

    Rows are told apart by doc_id and text, so a doc_id that is NULL (it comes
    last) or stands for several texts costs no other group its document.
    """
    name = free_name(docs, "key")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn(name, key)
    groups = near_duplicates(keyed.select(F.col(name).alias("doc_id"), "text"), shingle_words, radius)
    firsts = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(name))
    return keyed.join(firsts, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
