"""Benchmark decontamination: test items that stand inside training documents.

A short item inside a long document has a tiny Jaccard similarity, so the search
asks for containment.  Items are partitioned by size (their number of word
shingles); every partition gets a MinHash sketch just large enough that a
document holding the wanted share of an item's shingles must hold one of its
sketch values.  Documents are scanned once against these values, and each
candidate is verified by the exact share of shingles it contains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import read, shingle_hashes, without

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Words from which on an item tells that a document was copied from the benchmark.
TELLING_WORDS = 8
#: Items are searched in blocks of about this much text, each sent to all executors.
BLOCK_CHARS = 20_000_000

#: ASCII characters other than letters and digits separate words.
SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(SEPARATORS).split()


class ItemIndex:
    """Shingles of all items of a block, and the size-partitioned sketch that finds candidates."""

    def __init__(self, texts: list[str | None], containment: float, size: int):
        words = [words_of(text) for text in texts]
        self.containment = containment
        #: shingle length -> (sorted sketch values, the item of each, a table for quick rejection)
        self.sketches = {}
        self.shingles = [np.unique(shingle_hashes(w, size)) for w in words]
        self.lengths = [min(size, len(w)) for w in words]
        for length in sorted(set(self.lengths) - {0}):
            values, items = [], []
            for item, shingles in enumerate(self.shingles):
                if self.lengths[item] == length:
                    upper = 2 ** len(shingles).bit_length() - 1  # largest item of its size partition
                    kept = shingles[: math.floor((1 - containment) * upper + 1e-9) + 1]
                    values.append(kept)
                    items.append(np.full(len(kept), item))
            values, items = np.concatenate(values), np.concatenate(items)
            order = np.argsort(values)
            seen = np.zeros(1 << 20, bool)
            seen[values & np.uint64(len(seen) - 1)] = True
            self.sketches[length] = values[order], items[order], seen

    def search(self, text: str | None) -> Iterator[tuple[int, float]]:
        """Items contained in the text, with the share of their shingles it holds."""
        words = words_of(text)
        for length, (values, items, seen) in self.sketches.items():
            if len(words) < length:
                continue
            hashes = shingle_hashes(words, length)
            hit = hashes[seen[hashes & np.uint64(len(seen) - 1)]]
            if not len(hit):
                continue
            found = items[np.isin(values, hit)]
            for item in np.unique(found).tolist():
                share = float(np.isin(self.shingles[item], hashes).mean())
                if share >= self.containment - 1e-9:
                    yield item, share


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """doc_id, item_id and containment of every item found in a document.

    An item is found when the document holds at least ``containment`` of its
    distinct word shingles; an item of fewer words is one shingle.  Case and
    ASCII punctuation do not matter.  NULL, empty and word-less texts contain
    nothing and are contained in nothing; repeated documents are reported each.
    """
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_kind}, containment double"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        ids = rows["item_id"].combine_chunks()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows["text"].to_pylist(), containment, shingle_words))

        def run(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (row, item, share)
                    for row, text in enumerate(batch.column(1))
                    for item, share in index.value.search(text.as_py())
                ]
                rows, items, shares = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        ids.take(pa.array(items, pa.int64())),
                        pa.array(shares, pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_items(docs: DataFrame, items: DataFrame, min_words: int = TELLING_WORDS) -> DataFrame:
    """The documents that contain no item, with all their columns.

    Items of fewer than ``min_words`` words, such as an answer that is one name, stand
    in many texts by chance and remove nothing.
    """
    telling = items.filter(F.regexp_count("text", F.lit(r"[A-Za-z0-9[^\x00-\x7F]]+")) >= min_words)
    return without(docs, lambda rows: contained_items(rows, telling))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a training document."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
