"""Byte-level BPE encoding and decoding by replaying the merges over a whole vocabulary.

Texts repeat their words, so a word is encoded once for all its places.  Every
task numbers the distinct words of its texts, lays their bytes out in one long
array, and keeps an inverted index from each token pair that can merge to the
places where it stands.  Merges are then applied in
rank order, each to all its places at once, and only the pairs beside a merged
place are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from reachlens.llm.common import read

#: Splits a text into the words that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words, each held as a number of four bytes, whose texts share one replay in a task.
HELD_WORDS = 4_000_000
#: A task replays earlier and starts its vocabulary anew beyond this many distinct words.
VOCABULARY_WORDS = 200_000
#: Words of the texts that are put out together.
OUTPUT_WORDS = 500_000

#: Stands between words: it merges with nothing.
GAP = 1 << 20
NONE = np.iinfo(np.int32).max


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which token pairs merge into which token, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:i]] << 21 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.keys = np.array([key for key, _ in pairs] + [1 << 62], np.int64)
        self.results = np.array([rank for _, rank in pairs] + [NONE], np.int32)
        # tokens that can go on to merge into one of a lower rank
        parts = np.stack([self.keys[:-1] >> 21, self.keys[:-1] & (1 << 21) - 1])
        self.turns_back = set(np.unique(parts[parts > self.results[:-1]]).tolist())

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token each pair merges into, or NONE."""
        wanted = left.astype(np.int64) << 21 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.results[at], NONE)


def encode_words(words: Iterable[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words in one array, and where each word starts in it (one entry more than words)."""
    text = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64)
    word_starts = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
    tokens = np.full(word_starts[-1] + 1, GAP, np.int32)
    inside = np.ones(len(tokens), bool)
    inside[word_starts[1:] - 1] = inside[-1] = False
    tokens[inside] = merges.byte_ids[text]
    after = np.arange(1, len(tokens) + 1, dtype=np.int32)
    before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    pair_rank = np.full(len(tokens), NONE, np.int32)
    pair_rank[:-1] = merges.lookup(tokens[:-1], tokens[1:])

    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def index(positions: np.ndarray) -> None:
        """Enter the pairs starting at these positions into the inverted index."""
        found = pair_rank[positions]
        positions, found = positions[found != NONE], found[found != NONE]
        if not len(found):
            return
        order = np.argsort(found, kind="stable")
        positions, found = positions[order], found[order]
        cuts = np.flatnonzero(np.diff(found)) + 1
        ranks = found[np.concatenate([[0], cuts])].tolist()
        for rank, start, end in zip(ranks, [0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(positions[start:end])

    index(np.arange(len(tokens), dtype=np.int32))
    while waiting:
        rank = heapq.heappop(waiting)
        found = places.pop(rank)
        at = found[0] if len(found) == 1 else np.concatenate(found)
        at = at[pair_rank[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            at = np.unique(at)
            if rank in merges.turns_back:
                # one place a word: its new neighbours may have to merge before the next place does
                owner = np.searchsorted(word_starts, at, "right")
                first = np.concatenate([[True], owner[1:] != owner[:-1]])
                if not first.all():
                    at, later = at[first], at[~first]
                    places[rank] = [later]
                    heapq.heappush(waiting, rank)
            else:
                # of pairs that overlap (as in "aaaa"), every other one merges, from the left
                new_run = np.concatenate([[True], after[at[:-1]] != at[1:]])
                if not new_run.all():
                    k = np.arange(len(at))
                    at = at[(k - np.maximum.accumulate(np.where(new_run, k, 0))) % 2 == 0]
        gone = after[at]
        following = after[gone]
        tokens[at] = rank
        tokens[gone] = -1
        pair_rank[gone] = NONE
        after[at] = following
        before[following] = at
        touched = np.concatenate([at, before[at]])
        touched = touched[touched >= 0]
        pair_rank[touched] = merges.lookup(tokens[touched], tokens[after[touched]])
        index(touched)

    kept = (tokens >= 0) & (tokens != GAP)
    starts = np.concatenate([[0], np.cumsum(kept)])[word_starts]
    return tokens[kept], starts


class Vocabulary:
    """Numbers for words, and the tokens of every word once ``replay`` has run."""

    def __init__(self, pattern, merges: Merges):
        self.pattern, self.merges = pattern, merges
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(itertools.count().__next__)  # numbers new words as they come
        self.tokens, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def words_of(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, self.pattern.findall(text)), np.int32)

    def replay(self) -> None:
        """Encode the words that are new since the last replay."""
        new = [word.encode() for word in itertools.islice(self.numbers, len(self.starts) - 1, None)]
        if new:
            tokens, starts = encode_words(new, self.merges)
            self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
            self.tokens = np.concatenate([self.tokens, tokens])

    def encode(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, given as word numbers, in one array, and where each text starts in it."""
        words = np.concatenate(texts)
        first = self.starts[words]
        lengths = self.starts[words + 1] - first
        ends = np.cumsum(lengths)
        at = np.repeat(first - (ends - lengths), lengths) + np.arange(lengths.sum())
        return self.tokens[at], np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])]


def encode_texts(
    rows: Iterable[tuple[object, str]], vocabulary: Vocabulary, held_words: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of some rows (id, text) with their tokens and where each row's start, until all rows are out."""
    ids, texts, held = [], [], 0

    def release() -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        vocabulary.replay()
        part = np.cumsum([0, *map(len, texts)])[:-1] // OUTPUT_WORDS
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(texts)]):
            yield ids[start:end], *vocabulary.encode(texts[start:end])

    for row_id, text in rows:
        ids.append(row_id)
        texts.append(vocabulary.words_of(text))
        held += len(texts[-1])
        full = len(vocabulary.numbers) > VOCABULARY_WORDS
        if full or held > held_words:
            yield from release()
            ids, texts, held = [], [], 0
            if full:
                vocabulary.clear()
    if ids:
        yield from release()


def _rank_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, rank_path: str | None = None, held_words: int = HELD_WORDS) -> DataFrame:
    """doc_id, n_tokens and ids (array of int) of every row's text.

    The ids equal those of ordinary byte-level BPE without special tokens.  A
    NULL text is encoded as the empty one, to no ids; repeated rows are encoded
    each; other columns are not read.  ``rank_path`` must be readable on every
    executor and defaults to the file in the folder TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        vocabulary = Vocabulary(regex.compile(SPLIT_PATTERN), Merges(load_ranks(_rank_path(rank_path))))
        rows = (
            (doc_id, text.as_py() or "")
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
        )
        for ids, tokens, starts in encode_texts(rows, vocabulary, held_words):
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens, pa.int32()))
            columns = [pa.array(ids, id_type), pa.array(np.diff(starts), pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    id_field = docs.schema["doc_id"]
    id_type = to_arrow_type(id_field.dataType)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_field.dataType.simpleString()}, n_tokens long, ids array<int>"
    )


def lists_of(ids: pa.ListArray) -> Iterator[np.ndarray]:
    """The ids of every row; none for NULL.  Far quicker than Arrow's own conversion to Python lists."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for start, end in itertools.pairwise([0, *np.cumsum(lengths).tolist()]):
        yield flat[start:end]


def bytes_of(ids: pa.ListArray, token_bytes: dict[int, bytes]) -> list[bytes]:
    """The bytes that every row's ids stand for."""
    return [b"".join(map(token_bytes.__getitem__, row.tolist())) for row in lists_of(ids)]


def load_tokens(path: str) -> dict[int, bytes]:
    """Token bytes by rank."""
    return {rank: token for token, rank in load_ranks(path).items()}


def decode(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the bytes its ids stand for; NULL ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = load_tokens(_rank_path(rank_path))
        for batch in batches:
            decoded = pa.array(bytes_of(batch["ids"], token_bytes), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def digests(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """SHA-256 of the ids (little-endian unsigned 32-bit) and of the bytes decoded from them.

    The bytes are hashed where they are decoded, so only digests leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = load_tokens(_rank_path(rank_path))
        for batch in batches:
            of_ids = [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in lists_of(batch["ids"])]
            of_bytes = [hashlib.sha256(decoded).hexdigest() for decoded in bytes_of(batch["ids"], token_bytes)]
            columns = [batch["doc_id"], batch["n_tokens"], pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return digests(encode(read(spark, data_dir, "documents")))
