"""Score texts with a word bigram model by deleted interpolation.

The probability of a word mixes its share after the previous word, its share
of all words, and an even share.  How much each counts depends on how often the
previous word was seen; these weights are learned by expectation-maximisation
on texts that were left out of the counts.

Texts are kept as blocks of word numbers.  Each block asks for the counts of
its distinct words and pairs, so that a frequent pair travels once per block
rather than once per occurrence, and never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quotegrid.llm.words import map_texts, mix, pair_hash, slices, text_bytes, word_hashes
from quotegrid.sources.tables import read_table

# What a text is for: its words are counted, they tune the mixture, or neither.
COUNTED, TUNING, HELD_OUT = 0, 1, 2
TUNING_SHARE = 0.05

BLOCK_TOKENS = 1_500_000

# Counts are summed by ranges of hashes, each about what this many blocks ask for.
BLOCKS_PER_RANGE = 4

# Contexts are grouped by the logarithm of their count.
CONTEXTS = 48
EM_STEPS = 60

# Tuning tokens are summed up by probabilities rounded to this many nats.
ROUNDING = 0.25

# One end closes every text; it is also what the first word follows.
END = mix(np.uint64([0xE2D]))

COUNT_SCHEMA = "block long, role int, part long, pairs boolean, counted binary, trained binary, types long, counted_types long"


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of their width; most high bytes are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Number the words of texts with one role, frequent words first."""
    held: dict[int, list] = {role: [] for role in (COUNTED, TUNING, HELD_OUT)}
    written = 0

    def block(role: int) -> pa.RecordBatch:
        nonlocal written
        ids, lengths, tokens = zip(*held[role], strict=True)
        held[role] = []
        words, number, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        written += 1
        ids, lengths = pa.concat_arrays(ids), np.concatenate(lengths)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([(TaskContext.get().partitionId() << 32) + written]),
                pa.array([role], pa.int32()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *(pa.array([pack(x)], pa.binary()) for x in (lengths, place[number], words[order])),
            ],
            ["block", "role", "ids", "lengths", "tokens", "words"],
        )

    for batch in batches:
        roles = batch.column("role").to_numpy()
        for role in held:
            chosen = batch.filter(pa.array(roles == role))
            texts = text_bytes(chosen.column("text"))
            for first, last in slices(texts):
                hashes, bounds = word_hashes(texts, first, last)
                tokens = np.insert(hashes, bounds[1:], END[0])
                held[role].append((chosen.column("id").slice(first, last - first).cast(id_type), np.diff(bounds) + 1, tokens))
                if sum(len(t) for _, _, t in held[role]) >= BLOCK_TOKENS:
                    yield block(role)
    yield from (block(role) for role in held if held[role])


def _words_and_pairs(tokens: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For single words, then for pairs: the key of each token, distinct keys' hashes, and counts.

    Hashes are in ascending order, and tokens refer to that order.
    """
    end = np.flatnonzero(words == END[0])[0]
    before = np.concatenate([[end], tokens[:-1]]).astype(np.int64)
    codes, number, count = np.unique(before * len(words) + tokens, return_inverse=True, return_counts=True)
    pairs = pair_hash(words[codes // len(words)], words[codes % len(words)])
    for hashes, own, counts in ((words, tokens, np.bincount(tokens, minlength=len(words))), (pairs, number, count)):
        order = np.argsort(hashes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield place[own], hashes[order], counts[order]


def _ask(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct words and pairs of each block, by ranges of their hashes."""
    starts = np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(64 - max(bits, 1))
    for batch in batches:
        for row in batch.select(["block", "role", "tokens", "words"]).to_pylist():
            found = _words_and_pairs(unpack(row["tokens"], np.uint32), unpack(row["words"], np.uint64))
            for pairs, (_, hashes, counts) in enumerate(found):
                cuts = [0, *np.searchsorted(hashes, starts).tolist(), len(hashes)]
                ranges = [(part, slice(*ends)) for part, ends in enumerate(zip(cuts, cuts[1:])) if ends[0] < ends[1]]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([row["block"]] * len(ranges), pa.int64()),
                    "role": pa.array([row["role"]] * len(ranges), pa.int32()),
                    "part": pa.array([part for part, _ in ranges], pa.int64()),
                    "pairs": pa.array([bool(pairs)] * len(ranges)),
                    "hashes": pa.array([pack(hashes[own]) for _, own in ranges], pa.binary()),
                    "counts": pa.array([pack(counts[own].astype(np.int64)) for _, own in ranges], pa.binary()),
                })


def _answer(asked: pa.Table) -> pa.Table:
    """Sum the counts of one range of hashes and tell each block its own."""
    rows = asked.to_pylist()
    hashes = [unpack(r["hashes"], np.uint64) for r in rows]
    counts = np.concatenate([unpack(r["counts"], np.int64) for r in rows])
    ends = np.cumsum([len(h) for h in hashes])
    roles = np.repeat([r["role"] for r in rows], [len(h) for h in hashes])
    distinct, number = np.unique(np.concatenate(hashes), return_inverse=True)
    counted = np.bincount(number, counts * (roles == COUNTED), len(distinct)).astype(np.int64)
    trained = np.bincount(number, counts * (roles != HELD_OUT), len(distinct)).astype(np.int64)
    answers = []
    for at, (row, end, own) in enumerate(zip(rows, ends, hashes, strict=True)):
        mine = number[end - len(own) : end]
        answer = {k: row[k] for k in ("block", "role", "part", "pairs")} | {"trained": pack(trained[mine])}
        answer["counted"] = pack(counted[mine]) if row["role"] == TUNING else None
        first = at == 0 and not row["pairs"]
        answers.append(answer | {"types": int((trained > 0).sum()) * first, "counted_types": int((counted > 0).sum()) * first})
    fields = [("block", pa.int64()), ("role", pa.int32()), ("part", pa.int64()), ("pairs", pa.bool_())]
    fields += [("counted", pa.binary()), ("trained", pa.binary()), ("types", pa.int64()), ("counted_types", pa.int64())]
    return pa.Table.from_pylist(answers, pa.schema(fields))


@dataclass
class Mixture:
    """Size of the training texts and the weight of each estimate by context count."""

    tokens: int
    types: int
    weights: np.ndarray

    def estimates(self, word: np.ndarray, pair: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Three probabilities per token: after its context, overall, and even."""
        after = pair / np.maximum(context, 1)
        return np.stack([after, word / max(self.tokens, 1), np.full(len(word), 1 / (self.types + 1))])


def context_group(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + count).astype(np.int64), CONTEXTS - 1)


def _counts_of_tokens(block: pa.Table, answers: pa.Table, which: str) -> tuple[np.ndarray, ...]:
    """Counts of each token of a block, of its pair, and of the word before it."""
    (row,) = block.select(["tokens", "words"]).to_pylist()
    found = _words_and_pairs(unpack(row["tokens"], np.uint32), unpack(row["words"], np.uint64))
    told = sorted(answers.select(["pairs", "part", which]).to_pylist(), key=lambda r: r["part"])
    word, pair = (
        np.concatenate([unpack(r[which], np.int64) for r in told if r["pairs"] == bool(pairs)])[own]
        for pairs, (own, _, _) in enumerate(found)
    )
    end_count = word[-1:]  # a block's last token is an end
    return word, pair, np.concatenate([end_count, word[:-1]])


def _tuning_cells(_: tuple, block: pa.Table, answers: pa.Table, sizes: Mixture) -> pa.Table:
    """Tuning tokens counted by context group and rounded probabilities."""
    word, pair, context = _counts_of_tokens(block, answers, "counted")
    after, overall, _ = sizes.estimates(word, pair, context)
    with np.errstate(divide="ignore"):
        rounded = [np.maximum(np.rint(np.log(p) / ROUNDING), -999).astype(np.int64) for p in (after, overall)]
    cells, count = np.unique(np.stack([context_group(context), *rounded]), axis=1, return_counts=True)
    return pa.table([*map(pa.array, cells), pa.array(count)], ["context", "after", "overall", "tokens"])


def learn_weights(cells: np.ndarray, types: int) -> np.ndarray:
    """Expectation-maximisation over ``context, after, overall, tokens`` rows.

    Contexts without tuning tokens take the weights of all tokens together.
    """
    group, after, overall, tokens = cells.T
    even = np.full(len(cells), 1 / (types + 1))
    chances = np.stack([*(np.where(x > -999, np.exp(x * ROUNDING), 0) for x in (after, overall)), even])

    def fit(own: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(EM_STEPS if own.any() else 0):
            share = weights[:, None] * chances[:, own]
            weights = (share / share.sum(axis=0) * tokens[own]).sum(axis=1) / tokens[own].sum()
        # Every word keeps a chance.
        return (weights + 1e-6) / (1 + 3e-6)

    together = fit(np.ones(len(cells), bool))
    return np.stack([fit(group == g) if (group == g).any() else together for g in range(CONTEXTS)])


def _score_block(_: tuple, block: pa.Table, answers: pa.Table, mixture: Mixture) -> pa.Table:
    word, pair, context = _counts_of_tokens(block, answers, "trained")
    weights = mixture.weights[context_group(context)].T
    # Nothing is known about what follows a word that was never seen.
    weights = np.where(context > 0, weights, np.stack([0 * weights[0], *(weights[1:] / weights[1:].sum(axis=0))]))
    model = np.log10((weights * mixture.estimates(word, pair, context)).sum(axis=0))
    base = np.log10((word + 0.5) / (mixture.tokens + 0.5 * (mixture.types + 1)))
    lengths = unpack(block["lengths"][0].as_py(), np.int64)
    starts = np.cumsum(lengths) - lengths
    role = block["role"][0].as_py()
    columns = [
        block["ids"].combine_chunks().flatten(),
        pa.array(np.full(len(lengths), role == HELD_OUT)),
        pa.array(lengths),
        pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
        pa.array(np.full(len(lengths), mixture.tokens)),
        pa.array(np.add.reduceat(base, starts)),
        pa.array(np.add.reduceat(model, starts)),
    ]
    return pa.table(columns, ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def train_and_score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Mixture]:
    """Learn from the texts that aren't held out and score all of them.

    Words are runs of other characters than ASCII white space, with A-Z
    lower-cased; one end closes each text and counts as a token.  Returns, per
    row, the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    single words) and ``score`` (by the model), and the mixture that was learned.

    A null text is empty and a null ``held_out`` means false.  Repeated rows
    count and are scored each time; null ids stay.  Without training texts
    every word has an even chance.  Other columns are ignored.
    """
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), text_col), F.lit(1000)) < 1000 * TUNING_SHARE
    role = F.when(held_out, HELD_OUT).when(tuning, TUNING).otherwise(COUNTED)
    rows = docs.select(F.col(id_col).alias("id"), role.cast("int").alias("role"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    blocks = map_texts(
        rows,
        partial(_to_blocks, id_type=to_arrow_type(id_type)),
        f"block long, role int, ids array<{id_type.simpleString()}>, lengths binary, tokens binary, words binary",
    ).checkpoint()
    bits = (max(0, blocks.count() - 1) // BLOCKS_PER_RANGE).bit_length()
    asked = blocks.mapInArrow(
        partial(_ask, bits=bits), "block long, role int, part long, pairs boolean, hashes binary, counts binary"
    )
    answers = asked.groupBy("pairs", "part").applyInArrow(_answer, COUNT_SCHEMA).checkpoint()

    types, counted_types = answers.agg(F.sum("types"), F.sum("counted_types")).first()
    sizes = blocks.mapInArrow(_block_sizes, "role int, tokens long").groupBy("role").agg(F.sum("tokens").alias("tokens"))
    tokens = {r.role: r.tokens for r in sizes.collect()}
    counted = Mixture(tokens.get(COUNTED, 0), counted_types or 0, np.zeros(0))
    tuned = blocks.filter(F.col("role") == TUNING).groupBy("block")
    cells = tuned.cogroup(answers.filter(F.col("role") == TUNING).groupBy("block")).applyInArrow(
        partial(_tuning_cells, sizes=counted), "context long, after long, overall long, tokens long"
    )
    cells = cells.groupBy("context", "after", "overall").agg(F.sum("tokens")).collect()
    weights = learn_weights(np.array(cells, np.int64).reshape(-1, 4), counted.types)
    mixture = Mixture(tokens.get(COUNTED, 0) + tokens.get(TUNING, 0), types or 0, weights)
    schema = T.StructType([T.StructField("id", id_type), T.StructField("held_out", T.BooleanType())])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("base_score", "double").add("score", "double")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        partial(_score_block, mixture=mixture), schema
    )
    return scored.withColumnRenamed("id", id_col), mixture


def _block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int.from_bytes(t[:8], "little") for t in batch.column("tokens").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("role"), pa.array(sizes, pa.int64())], ["role", "tokens"])


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return train_and_score(read_table(spark, data_dir, "documents"), held_out)[0]
