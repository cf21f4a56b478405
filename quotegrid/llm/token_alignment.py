"""Align the tokens that two tokenizers make of the same texts.

Both cut the same bytes, so their tokens are two rows of end positions.  One
numpy vector holds a pointer pair for every document of a batch and moves all
pairs one token on at each step.  A step links the tokens under the pointers,
and where both end at one byte it cuts the text into groups.  Long documents are
worked on from several places at once.

How many documents hold a pair of linked tokens is counted over the whole
corpus.  Texts are kept as blocks, and every block asks once for each distinct
pair in it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quotegrid.llm.bpe import PIECE, BytePairs, vocabulary_file
from quotegrid.llm.ngram_scores import pack, unpack
from quotegrid.llm.words import map_texts, slices, text_bytes
from quotegrid.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"

# Bytes of text that are aligned at once, tokens from one start, links of a block.
STEP_BYTES = 2 << 20
LANE_TOKENS = 256
BLOCK_LINKS = 4_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class TokenizerPair:
    """A byte-level vocabulary (A) and a sentencepiece model (B), sent to tasks as data.

    The ids of A's tokens must be in the order of its merges.
    """

    def __init__(self, vocabulary_path: str, model_path: str):
        pairs = BytePairs.from_file(vocabulary_path)
        added = set(pairs.added.values())
        self.ranks = {token: number for number, token in pairs.tokens.items() if number not in added}
        with open(model_path, "rb") as file:
            self.model = file.read()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=PIECE, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        found = [b""] * (max(self.ranks.values()) + 1)
        for token, number in self.ranks.items():
            found[number] = token
        return found

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in pieces]

    @cached_property
    def a_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.a_bytes])

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.b_bytes])

    @cached_property
    def names(self) -> np.ndarray:
        """Ids as text: for A, then B, each one within a group and at its end."""
        a = [f"{n}{mark}" for n in range(len(self.a_bytes)) for mark in ",|"]
        return np.array(a + [f"{n}{mark}" for n in range(len(self.b_bytes)) for mark in ",;"], object)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both, or none where the bytes of either aren't a space and the text."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text)
        wanted = whole.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != wanted or b"".join(map(self.b_bytes.__getitem__, b)) != wanted:
            return [], []
        return a, b


def lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links ``(a, b)`` of overlapping tokens, in no order, and which tokens of A end with one of B.

    ``a_ends`` and ``b_ends`` are the byte ends of tokens over the same bytes.
    ``starts`` are the tokens of A where documents begin.
    """
    stops = np.append(starts[1:], len(a_ends))
    lanes = -(-(stops - starts) // lane_tokens)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(starts, lanes) + lane_tokens * number
    stop = np.minimum(a + lane_tokens, np.repeat(stops, lanes))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links_a, links_b, cuts = [a[:0]], [b[:0]], np.zeros(len(a_ends), bool)
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = a_ends[a], b_ends[b]
        cuts[a[end_a == end_b]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), cuts


def _group_digests(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, bounds: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2``."""
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    b_first = np.concatenate([[0], np.flatnonzero(b_cut) + 1])
    merged = np.empty(len(a) + len(b), np.int64)
    merged[np.arange(len(a)) + b_first[a_group]] = 2 * a + a_cut
    merged[np.arange(len(b)) + np.flatnonzero(a_cut)[b_group] + 1] = 2 * (len(pair.a_bytes) + b) + b_cut
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        groups = "".join(pair.names[merged[start:end]])
        found.append(hashlib.sha256(groups[:-1].encode()).hexdigest() if groups else "")
    return found


class _Block:
    """Documents that ask for the counts of their linked pairs together."""

    def __init__(self):
        self.ids, self.counts, self.digests, self.links = [], [], [], []

    def add(self, pair: TokenizerPair, ids: pa.Array, texts: list[str | None]) -> None:
        encoded = [pair.encode(text or "") for text in texts]
        a, b = (np.array([n for own in side for n in own], np.int64) for side in zip(*encoded, strict=True))
        n_a, n_b = (np.array([len(own) for own in side]) for side in zip(*encoded, strict=True))
        a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
        a_starts = np.cumsum(n_a) - n_a
        links_a, links_b, a_cut = lockstep(a_ends, b_ends, a_starts[n_a > 0])
        b_cut = np.zeros(len(b), bool)
        b_cut[np.searchsorted(b_ends, a_ends[a_cut])] = True
        owner = np.repeat(np.arange(len(texts)), n_a)
        of_link = owner[links_a]
        self.ids.append(ids)
        n_links = np.bincount(of_link, minlength=len(texts))
        self.counts.append(np.stack([n_a, n_b, np.bincount(owner[a_cut], minlength=len(texts)), n_links]))
        bounds = np.concatenate([[0], np.cumsum(n_a + n_b)])
        self.digests += _group_digests(pair, a, b, a_cut, b_cut, bounds)
        codes = a[links_a] * len(pair.b_bytes) + b[links_b]
        self.links.append(codes[np.argsort(of_link, kind="stable")])

    def size(self) -> int:
        return sum(map(len, self.links))

    def row(self, number: int) -> pa.RecordBatch:
        counts = np.concatenate(self.counts, axis=1)
        pairs, place = np.unique(np.concatenate(self.links), return_inverse=True)
        owner = np.repeat(np.arange(counts.shape[1]), counts[-1])
        held = np.unique(owner * max(len(pairs), 1) + place) % max(len(pairs), 1)
        holders = np.bincount(held, minlength=len(pairs))
        whole = [pa.concat_arrays(self.ids), *map(pa.array, counts), pa.array(self.digests, pa.string())]
        offsets = pa.array([0, counts.shape[1]], pa.int32())
        columns = [pa.array([number]), *(pa.ListArray.from_arrays(offsets, values) for values in whole)]
        packed = pack(place.astype(np.uint32)), pack(pairs), pack(holders.astype(np.int64))
        names = ["block", "ids", *COUNTS, "digests", "links", "pairs", "holders"]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array([p], pa.binary()) for p in packed)], names)


def _to_blocks(
    batches: Iterator[pa.RecordBatch], pair: TokenizerPair, id_type: pa.DataType, block_links: int
) -> Iterator[pa.RecordBatch]:
    number, block = TaskContext.get().partitionId() << 32, _Block()
    for batch in batches:
        ids, texts = batch.column("id").cast(id_type), batch.column("text")
        for first, last in slices(text_bytes(texts), STEP_BYTES):
            block.add(pair, ids.slice(first, last - first), texts.slice(first, last - first).to_pylist())
            if block.size() >= block_links:
                yield block.row(number)
                number, block = number + 1, _Block()
    if block.ids:
        yield block.row(number)


def _pairs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, holders in zip(*(batch.column(c).to_pylist() for c in ("block", "pairs", "holders")), strict=True):
            pairs = unpack(pairs, np.int64)
            columns = [np.full(len(pairs), block), pairs, unpack(holders, np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["block", "pair", "n"])


def _tell(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of every document's links."""
    links = unpack(block["links"][0].as_py(), np.uint32)
    order = np.argsort(answers["pair"].to_numpy())
    sizes = block["n_links"].combine_chunks().flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    told = []
    for name in ("best", "n"):
        sums = np.concatenate([[0], np.cumsum(answers[name].to_numpy()[order].astype(np.int64)[links])])
        told.append(pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    whole = [block[name].combine_chunks().flatten() for name in ("ids", *COUNTS, "digests")]
    return pa.table([*whole[:-1], *told, whole[-1]], ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(
    docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text", block_links: int = BLOCK_LINKS
) -> DataFrame:
    """How the two tokenizers' tokens of each text correspond.

    Both encode the text after a space.  Tokens that overlap are linked, and
    positions where tokens of both end cut the text into groups.  Returns the
    id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``count_sum``, which adds
    up over all links how many documents hold that pair of ids linked;
    ``n_best``, the links whose pair is held most among those of its A id, ties
    included; and ``groups_sha256``, a digest of the ids by group.

    Null and empty texts, and those that a tokenizer doesn't keep byte by byte,
    have zeros and an empty digest.  Repeated rows count as documents of their
    own, null ids stay, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    arrow_type, counts = to_arrow_type(id_type), ", ".join(f"{name} array<long>" for name in COUNTS)
    blocks = map_texts(
        rows,
        lambda batches: _to_blocks(batches, pair, arrow_type, block_links),
        f"block long, ids array<{id_type.simpleString()}>, {counts}, digests array<string>, links binary, pairs binary, holders binary",
    ).checkpoint()
    held = blocks.select("block", "pairs", "holders").mapInArrow(_pairs_of_blocks, "block long, pair long, n long")
    totals = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {len(pair.b_bytes)}"))
    totals = totals.checkpoint()
    # One row for each id of A.
    most = F.broadcast(totals.groupBy("a").agg(F.max("n").alias("most")))
    totals = totals.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = held.select("block", "pair").join(totals, "pair")
    schema = T.StructType([T.StructField("id", id_type)])
    for name in [*COUNTS, "n_best", "count_sum"]:
        schema = schema.add(name, "long")
    schema = schema.add("groups_sha256", "string")
    asking = blocks.drop("pairs", "holders").groupBy("block")
    return asking.cogroup(answers.groupBy("block")).applyInArrow(_tell, schema).withColumnRenamed("id", id_col)


def corpus_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of all documents, with the vocabularies in TOKENIZER_DIR."""
    pair = TokenizerPair(vocabulary_file(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return align_tokens(read_table(spark, data_dir, "documents"), pair)
