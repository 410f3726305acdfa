"""Subword pieces that know where they came from: encoding with offsets, and decoding.

A piece model first normalises a text: its compiled character map replaces the
longest known prefix, again and again, then white space is tidied and marked.
The normaliser here records for every normalised byte the source byte it came
from, so each piece is projected back to a span of the original text, whatever
the map replaced, merged or dropped.  Texts repeat their words, so every task
cuts a word into pieces once for all its places.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from reachlens.llm.byte_bpe import Vocabulary, lists_of
from reachlens.llm.common import by_size, read

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
#: Spaces with the characters after them; no piece goes on past these.
WORD = re.compile(rf"[ {SPACE_MARK}]*[^ {SPACE_MARK}]+|[ {SPACE_MARK}]+")
TRAILING = re.compile(rf"(?: |{SPACE_MARK})+\Z".encode())
#: A task starts its vocabulary anew beyond this many characters of distinct words.
VOCABULARY_CHARACTERS = 3_000_000


class CharacterMap:
    """Replacements from a compiled character map: a double-array trie, then the replacing texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size :]
        # an ASCII character before another one needs no look at the trie, unless a rule is all ASCII
        plain = [b for b in range(128) if not self._ascii_rule(b)]
        self.plain = re.compile(b"[" + b"".join(b"\\x%02x" % b for b in plain) + b"]+(?![\x80-\xff])") if plain else None

    def _next(self, node: int, byte: int) -> int | None:
        """The node that ``byte`` leads to."""
        node ^= self._offset(node) ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def _offset(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 512) >> 6)

    def _value(self, node: int) -> int | None:
        """Where the text that replaces a key ending at ``node`` starts."""
        return self.units[node ^ self._offset(node)] & 0x7FFFFFFF if self.units[node] & 256 else None

    def _ascii_rule(self, byte: int) -> bool:
        node = self._next(0, byte)
        if node is None:
            return False
        return self._value(node) is not None or any(self._next(node, b) is not None for b in range(1, 128))

    def longest(self, data: bytes, at: int) -> tuple[int, int]:
        """Length of the longest key that ``data`` holds at a place, and where its replacement starts; 0 if none."""
        node, length, start = 0, 0, 0
        for i in range(at, len(data)):
            node = self._next(node, data[i])
            if node is None:
                break
            value = self._value(node)
            if value is not None:
                length, start = i + 1 - at, value
        return length, start

    def replace(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """``data`` after all replacements, and for each byte of it the source byte that it came from."""
        parts, sources, at = [], [], 0
        while at < len(data):
            run = self.plain.match(data, at) if self.plain else None
            if run:
                parts.append(run[0])
                sources.append(np.arange(at, run.end()))
                at = run.end()
                continue
            length, start = self.longest(data, at)
            if length:
                parts.append(self.texts[start : self.texts.index(0, start)])
            else:
                length = 1 + sum(data[at] >= first for first in (0xC0, 0xE0, 0xF0))
                parts.append(data[at : at + length])
            sources.append(np.full(len(parts[-1]), at))
            at += length
        return b"".join(parts), np.concatenate(sources) if sources else np.zeros(0, np.int64)


class Normalizer:
    """What a model does to a text before cutting it, with the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.tidy = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def only_adds_space(self, text: str) -> bool:
        """Whether a text stays as it is but for the space before it."""
        plain = self.prefix and not self.map and not self.tidy
        return plain or self(text)[0] == " " + text

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes and of its end.

        A space counts as three bytes there, like the mark that stands for it in pieces.
        """
        data = text.encode()
        end = len(data)
        sources = np.arange(end)
        if self.map:
            data, sources = self.map.replace(data)
        if self.tidy:
            space = np.frombuffer(data, np.uint8) == 32
            kept = ~(space & np.concatenate([[True], space[:-1]]))
            last = len(TRAILING.sub(b"", data))
            end = int(sources[last]) if last < len(data) else end
            kept[last:] = False
            data, sources = np.frombuffer(data, np.uint8)[kept].tobytes(), sources[kept]
        if self.prefix and data:
            data, sources = b" " + data, np.concatenate([sources[:1], sources])
        widths = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
        return data.decode(), np.append(np.repeat(sources, widths), end)


class Pieces(Vocabulary):
    """Pieces of every distinct word, and how many normalised bytes each piece takes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with white space as a suffix or with pieces defined by users are not supported")
        self.normalize = Normalizer(proto.normalizer_spec)
        # texts come normalised, so the model itself shall leave them as they are
        proto.normalizer_spec.CopyFrom(
            schema.NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end_id, self.unknown = self.model.eos_id(), self.model.unk_id()
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.byte_pieces = {i: int(p.piece[3:-1], 16) for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        self.cuts_at_spaces = not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in proto.pieces)
        super().__init__(WORD if self.cuts_at_spaces else re.compile(r"(?s).+"), None)

    def clear(self) -> None:
        super().clear()
        self.lengths, self.characters = np.zeros(0, np.int32), 0

    def bytes_of(self, piece: int) -> bytes:
        """The text bytes that a piece stands for."""
        if piece in self.byte_pieces:
            return bytes([self.byte_pieces[piece]])
        return self.model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()

    def replay(self) -> None:
        """Cut the words that are new since the last call."""
        new = list(self.numbers)[len(self.starts) - 1 :]
        if not new:
            return
        cut = self.model.encode(new, num_threads=1, return_type="numpy")
        tokens = np.concatenate(cut)
        lengths = self.sizes[tokens]
        ends = np.cumsum(np.fromiter(map(len, cut), np.int64))
        for word in np.unique(np.searchsorted(ends, np.flatnonzero(tokens == self.unknown), "right")).tolist():
            # an unknown piece is as long as the text that it stands for
            surfaces = [p.surface for p in self.model.encode(new[word], return_type="proto").pieces]
            lengths[ends[word] - len(cut[word]) : ends[word]] = [len(s.replace(" ", SPACE_MARK).encode()) for s in surfaces]
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.tokens, self.lengths = np.concatenate([self.tokens, tokens]), np.concatenate([self.lengths, lengths])
        self.characters += sum(map(len, new))

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with an end id after each, the source bytes they start and end at, and each text's first."""
        normal = [self.normalize(text) for text in texts]
        numbers = [self.words_of(text) for text, _ in normal]
        self.replay()
        tokens, firsts = self.encode(numbers)
        own = self.tokens
        self.tokens = self.lengths
        lengths, _ = self.encode(numbers)
        self.tokens = own
        # the end id takes up the one place that a text's sources have for its end
        ids, lengths = np.insert(tokens, firsts[1:], self.end_id), np.insert(lengths, firsts[1:], 1)
        firsts = firsts + np.arange(len(firsts))
        sources = np.concatenate([source for _, source in normal])
        places = np.cumsum(lengths, dtype=np.int64)
        starts = sources[places - lengths]
        ends = sources[np.minimum(places, len(sources) - 1)]
        ends[firsts[1:] - 1] = starts[firsts[1:] - 1]
        return ids, starts, ends, firsts


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids, starts and ends of every row's text.

    ``ids`` are the model's, with its end id last; ``starts`` and ``ends`` are the
    bytes of the original text (UTF-8) that each piece stands for.  White space
    that the model puts before a text has an empty span, and so has the end id.
    A NULL text is encoded as the empty one, to the end id alone; repeated rows
    are encoded each; other columns are not read.  ``model_path`` must be
    readable on every executor and defaults to the file in TOKENIZER_DIR.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(_model_path(model_path), "rb") as file:
            pieces = Pieces(file.read())
        for batch in by_size(batches, "text", 500_000):
            ids, starts, ends, firsts = pieces.spans([text or "" for text in batch["text"].to_pylist()])
            lists = [pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(a, pa.int32())) for a in (ids, starts, ends)]
            columns = [batch["doc_id"].cast(id_type), pa.array(np.diff(firsts), pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "starts", "ends"])
            if pieces.characters > VOCABULARY_CHARACTERS:
                pieces.clear()

    kind = docs.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind.simpleString()}, n_tokens long, ids array<int>, starts array<int>, ends array<int>"
    )


def _decoder(model_path: str | None):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=_model_path(model_path))
    return lambda ids: model.decode([row.tolist() for row in lists_of(ids)], num_threads=1) if len(ids) else []


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with the text that its ids stand for; NULL ids give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = _decoder(model_path)
        for batch in batches:
            decoded = pa.array(texts_of(batch["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded string")


def digests(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """SHA-256 of the ids (decimal, spaces between) and of the decoded text, and the source bytes that pieces cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = _decoder(model_path)
        for batch in batches:
            of_ids = [hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest() for ids in lists_of(batch["ids"])]
            of_texts = [hashlib.sha256(text.encode()).hexdigest() for text in texts_of(batch["ids"])]
            covered = [int((b - a).sum()) for a, b in zip(lists_of(batch["starts"]), lists_of(batch["ends"]))]
            columns = [batch["doc_id"], batch["n_tokens"], pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(covered, pa.int64())], names)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of every document, with digests of its ids and of the text decoded from them."""
    return digests(encode(read(spark, data_dir, "documents")))
