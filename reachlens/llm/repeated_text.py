"""Exact removal of long repeated strings, by prefix-free parsing.

Documents are cut into phrases where a rolling hash triggers, so equal text is
cut alike wherever it stands.  The parse (which phrase stands where) and the
dictionary (each distinct phrase once, with its number of places) then replace
the corpus: highly repetitive text shrinks to a few dictionary entries.

Phrases overlap by one byte less than the length searched for, so every string
of that length lies inside one phrase, and equal strings lie in phrases with the
same trigger string.  A phrase with several places is repeated throughout.  The
other dictionary entries that share their trigger string are compared by hashes
of their strings, first of neighbouring strings together, then of single ones.
Hashes are only ever counted, so no task has to hold what a trigger has in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as content_hash
from xxhash import xxh3_128_digest as string_hash
from zstandard import compress, decompress

from reachlens.llm.common import in_slices, read, stored

LENGTH = 400
#: Text parsed at once; longer documents are parsed in overlapping pieces.
PIECE_BYTES = 1 << 20
#: Strings that start side by side and are first compared as one.
SECTION = 16

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(BASE, PIECE_BYTES + 1), _powers(INVERSE, PIECE_BYTES + 1)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every string of ``width`` bytes, from running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * UP[: len(data)], out=sums[1:])
    count = len(data) - width + 1
    mixed = (sums[width:] - sums[:count]) * DOWN[:count]
    return (mixed ^ (mixed >> np.uint64(29))) * BASE


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def parse(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Phrases of a text: start, size, place and hash of the trigger string, hash of the phrase.

    The trigger of a string of ``length`` bytes is the half-length string in it
    with the smallest rolling hash (the first of equals); strings starting side
    by side with the same trigger form one phrase.
    """
    width = length // 2
    position = (1 << 20) - 1
    for offset in range(0, len(text) - length + 1, PIECE_BYTES - length + 1):
        piece = text[offset : offset + PIECE_BYTES]
        if len(piece) < length:
            return
        hashes = rolling_hashes(np.frombuffer(piece, np.uint8), width)
        ordered = hashes & np.uint64(~position & 2**64 - 1) | np.arange(len(hashes), dtype=np.uint64)
        triggers = sliding_minimum(ordered, length - width + 1)
        starts = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]]))
        at = (triggers[starts] & np.uint64(position)).astype(np.int64)
        ends = np.append(starts[1:], len(triggers)) + length - 1
        for start, end, place, trigger in zip(starts.tolist(), ends.tolist(), at.tolist(), hashes[at].tolist()):
            yield offset + start, end - start, place - start, trigger, content_hash(piece[start:end])


def parsed(docs: DataFrame, length: int) -> DataFrame:
    """The parse of every row of ``docs`` (row, text): row, start, size, place, trigger, phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts, phrases = [], []
            for text in batch.column(1):
                before = len(phrases)
                phrases.extend(parse(text.as_py(), length))
                counts.append(len(phrases) - before)
            columns = list(zip(*phrases)) or [()] * 5
            numbers = pa.array(np.repeat(np.arange(len(counts)), counts))
            arrays = [pa.array(np.array(column, np.int32)) for column in columns[:3]]
            arrays += [pa.array(np.array(column, np.uint64).view(np.int64)) for column in columns[3:]]
            names = ["row", "start", "size", "place", "trigger", "phrase"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(numbers), *arrays], names)

    kind = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(run, f"row {kind}, start int, size int, place int, trigger long, phrase long")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the text compressed, for shuffling it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [compress(text.as_py(), 1) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def told_apart(strings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spans of strings with several places, and what is left to compare.

    ``strings`` has row, start, size, place, trigger and phrase.  What is left is
    each distinct phrase once, where its trigger has others too.
    """
    # stored, so that the join can split a trigger that much of the corpus shares
    common = stored(strings.groupBy("trigger").count().filter("count > 1").select("trigger"), "common-triggers")
    places = stored(strings.join(common, "trigger"), "common-phrases")
    first = F.min(F.struct("row", "start", "size", "place")).alias("first")
    dictionary = places.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), first)
    dictionary = stored(dictionary.select("trigger", "phrase", "n", "first.*"), "dictionary")
    several = dictionary.filter("n > 1").select("trigger", "phrase")
    whole = places.join(several, ["trigger", "phrase"]).select("row", "start", (F.col("start") + F.col("size")).alias("end"))
    ambiguous = dictionary.groupBy("trigger").count().filter("count > 1").select("trigger")
    return whole, dictionary.join(ambiguous, "trigger")


def sections(phrases: DataFrame, length: int) -> DataFrame:
    """``phrases`` (row, place, text) cut into overlapping sections of few strings, in the form of a parse.

    A section holds the strings that start ``SECTION`` places side by side,
    counted from the trigger string.  What all of these have in common is its
    trigger, so strings in sections of different triggers are never equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, hashes = [], [], []
            for i, (place, text) in enumerate(zip(batch["place"].to_pylist(), batch["text"])):
                text = decompress(text.as_py())
                for section in range(max(0, place - len(text) + length) // SECTION, place // SECTION + 1):
                    near = section * SECTION
                    far = min(near + SECTION - 1, length - length // 2)
                    start, end = max(0, place - far), min(len(text), place - near + length)
                    rows.append(i)
                    numbers.append((start, end - start, place - start))
                    shared = content_hash(text[place - near : place - far + length], section)
                    hashes.append((shared, content_hash(text[start:end])))
            numbers = np.array(numbers, np.int32).reshape(-1, 3)
            hashes = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
            arrays = [pa.array(column) for column in (*numbers.T, *hashes.T)]
            names = ["row", "start", "size", "place", "trigger", "phrase"]
            yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(rows, pa.int64())), *arrays], names)

    return phrases.select("row", "place", "text").mapInArrow(
        run, "row long, start int, size int, place int, trigger long, phrase long"
    )


def single_strings(left: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Every string of the sections ``left``: row, start and its 128-bit hash (high, low)."""
    wanted = left.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("sections"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows, starts, digests = [], [], []
            for i, (text, found) in enumerate(zip(batch["text"], batch["sections"].to_pylist())):
                text = decompress(text.as_py())
                for section in found:
                    these = range(section["start"], section["start"] + section["size"] - length + 1)
                    rows.extend([i] * len(these))
                    starts.extend(these)
                    digests.extend(string_hash(text[k : k + length]) for k in these)
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            arrays = [pa.array(np.array(starts, np.int32)), *(pa.array(column) for column in hashes.T)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(rows, pa.int64())), *arrays], ["row", "start", "high", "low"]
            )

    return wanted.join(phrases, "row").select("row", "text", "sections").mapInArrow(
        run, "row long, start int, high long, low long"
    )


def compared(phrases: DataFrame, length: int) -> DataFrame:
    """Spans (row, start, end) that dictionary phrases share with others of the same trigger.

    Only hashes are compared, by counting, so a trigger may have any number of
    phrases.  Whole sections go first; their single strings are hashed only
    where sections differ but may share some.
    """
    whole, left = told_apart(stored(sections(phrases, length), "sections"))
    strings = stored(single_strings(left, phrases, length), "strings")
    repeated = strings.groupBy("high", "low").count().filter("count > 1").select("high", "low")
    single = strings.join(repeated, ["high", "low"]).select("row", "start", (F.col("start") + length).alias("end"))
    # all strings of a phrase hold its trigger string, so together they cover one span
    spans = whole.unionByName(single).groupBy("row").agg(F.min("start").alias("from"), F.max("end").alias("to"))
    return spans.join(phrases.select("row", "at", "start"), "row").select(
        F.col("at").alias("row"), (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")
    )


def phrase_texts(dictionary: DataFrame, texts: DataFrame) -> DataFrame:
    """The phrases of ``dictionary``, numbered (row), with their compressed text cut from the packed documents.

    A repeated document gives its phrases again; all of their strings are repeated anyway.
    """
    entry = F.struct("start", "size", "place")
    wanted = dictionary.groupBy("row").agg(F.collect_list(entry).alias("entries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, entries) in enumerate(zip(batch["text"], batch["entries"].to_pylist())):
                text = decompress(text.as_py())
                cut = [compress(text[e["start"] : e["start"] + e["size"]], 1) for e in entries]
                columns = [pa.array([e[k] for e in entries], kind) for k, kind in kinds.items()]
                at = batch["row"].take(pa.array([i] * len(entries)))
                yield pa.RecordBatch.from_arrays([at, *columns, pa.array(cut, pa.binary())], ["at", *kinds, "text"])

    kinds = {"start": pa.int32(), "place": pa.int32()}
    kind = dictionary.schema["row"].dataType.simpleString()
    schema = f"at {kind}, start int, place int, text binary"
    cut = wanted.join(texts, "row").select("row", "text", "entries").mapInArrow(run, schema)
    return cut.withColumn("row", F.monotonically_increasing_id())


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (row, start, end in bytes) of ``docs`` (row, text) covered by strings with another place."""
    whole, left = told_apart(stored(parsed(docs, length), "parse"))
    return whole.unionByName(compared(stored(phrase_texts(left, packed(docs)), "phrase-texts"), length))


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row's text without the bytes that a repeated string covers.

    A string is repeated when its ``length`` bytes also start anywhere else in
    the corpus, the same document included; strings never cross documents.
    Returns doc_id, n_bytes, n_removed, spans (array of start and end, merged)
    and kept (binary).  NULL texts count as empty; repeated rows repeat each
    other and lose all text that is long enough; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # rows are known by id and content, so ids need not be unique
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("row"), text.alias("text"))
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = packed(rows).join(spans, "row", "left").select("row.doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, removed, merged, kept = [], [], [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                text, runs, parts, end = decompress(text.as_py()), [], [], 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append([*span])
                for start, stop in runs:
                    parts.append(text[end:start])
                    end = stop
                kept.append(b"".join([*parts, text[end:]]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                merged.append([{"start": a, "end": b} for a, b in runs])
            span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(merged, span_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept binary"
    return joined.mapInArrow(run, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, with a digest of what remains."""
    return remove_repeated(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
