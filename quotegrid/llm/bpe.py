"""Byte-level BPE encoding and decoding of whole text columns.

The vocabulary file is read once on the driver (tens of thousands of entries,
independent of the data) and travels with the tasks.  Every text is split into
pieces by the vocabulary's pattern; each distinct piece is merged once and its
ids are kept, since the same pieces come back all the time.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotegrid.llm.words import map_texts, small_batches
from quotegrid.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies cut a text before merging.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Longer pieces use a heap instead of scanning for the smallest rank.
SHORT_PIECE = 64

# Merged pieces kept per task; the memory is started afresh when it is full.
KEPT_PIECES = 200_000

_NO_RANK = sys.maxsize


def _letter_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + n): b for n, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary that encodes and decodes texts."""

    def __init__(self, vocabulary: dict):
        letters = _letter_bytes()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        model = vocabulary["model"]
        ids = {raw(token): number for token, number in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # (id, id) -> (rank, merged id)
        self.merges = {}
        for rank, (left, right) in enumerate(pairs):
            left, right = raw(left), raw(right)
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.added = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self.tokens = {number: token for token, number in ids.items()}
        self.tokens |= {number: text.encode() for text, number in self.added.items()}
        self._start()

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _start(self) -> None:
        self._piece = regex.compile(PIECE)
        longest_first = sorted(self.added, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, longest_first))) if self.added else None
        self._kept: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_piece", "_special", "_kept")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _rank(self, left: int, right: int) -> int:
        found = self.merges.get((left, right))
        return found[0] if found else _NO_RANK

    def merge_short(self, piece: bytes) -> list[int]:
        """Merge by scanning: ``ranks[i]`` is the rank of joining parts i and i + 1."""
        parts = [self.byte_ids[b] for b in piece]
        ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < _NO_RANK:
            at = ranks.index(least)
            parts[at] = self.merges[parts[at], parts[at + 1]][1]
            del parts[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = self._rank(parts[at], parts[at + 1])
            if at:
                ranks[at - 1] = self._rank(parts[at - 1], parts[at])
        return parts

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap of ranks, for pieces of any length."""
        parts = [self.byte_ids[b] for b in piece]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [
            (self.merges[pair][0], at, *pair)
            for at, pair in enumerate(zip(parts, parts[1:], strict=False))
            if pair in self.merges
        ]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if parts[at] != left or gone == len(parts) or parts[gone] != right:
                continue
            parts[at], parts[gone] = self.merges[left, right][1], -1
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            for first, second in ((before[at], at), (at, after[at])):
                if first >= 0 and second < len(parts) and (pair := (parts[first], parts[second])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], first, *pair))
        return [part for part in parts if part >= 0]

    def _encode_plain(self, text: str) -> bytes:
        pieces, kept = self._piece.findall(text), self._kept
        try:
            return b"".join(map(kept.__getitem__, pieces))
        except KeyError:
            pass
        if len(kept) > KEPT_PIECES:
            kept.clear()
        packed = []
        for piece in pieces:
            ids = kept.get(piece)
            if ids is None:
                raw = piece.encode()
                merged = self.merge_short(raw) if len(raw) <= SHORT_PIECE else self.merge_long(raw)
                ids = b"".join(number.to_bytes(4, "little") for number in merged)
                if len(raw) <= SHORT_PIECE:
                    kept[piece] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        packed, start = [], 0
        for found in self._special.finditer(text) if self._special else ():
            packed += [self._encode_plain(text[start : found.start()]), self.added[found[0]].to_bytes(4, "little")]
            start = found.end()
        return b"".join([*packed, self._encode_plain(text[start:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def _encode_batches(batches: Iterator[pa.RecordBatch], pairs: BytePairs, decode: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids = [pairs.encode(text or "") for text in batch.columns[-1].to_pylist()]
        columns, names = [*batch.columns[:-1], pa.array(ids, pa.binary())], [*batch.schema.names[:-1], "token_ids"]
        if decode:
            columns.append(pa.array(map(pairs.decode, ids), pa.string()))
            names.append("decoded_text")
        yield pa.RecordBatch.from_arrays(columns, names)


def encode_texts(
    docs: DataFrame, vocabulary_path: str, keep: list[str], text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``keep`` plus ``token_ids``, packed as little-endian 32-bit integers.

    With ``decode``, ``decoded_text`` is what the ids decode to, in the same pass.
    A null text counts as empty and has no tokens.  Repeated rows and null ids
    stay as they are.
    """
    pairs = BytePairs.from_file(vocabulary_path)
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = T.StructType(rows.schema[:-1].fields).add("token_ids", "binary")
    if decode:
        schema = schema.add("decoded_text", "string")
    return map_texts(rows, partial(_encode_batches, pairs=pairs, decode=decode), schema)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` to rows that hold packed token ids; null stays null."""
    pairs, place = BytePairs.from_file(vocabulary_path), encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, place):
            ids = batch.column(ids_col).to_pylist()
            texts = pa.array([None if i is None else pairs.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded_text"])

    return map_texts(encoded, decode, T.StructType([*encoded.schema.fields]).add("decoded_text", "string"))


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of ids and of the decoded text."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary_file(), ["doc_id"], decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
