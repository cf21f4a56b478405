"""Find secrets with rules and a linear-chain conditional random field.

Three rules find assignments, access keys and long hexadecimal strings.  The
random field learns from what they find what secrets and their surroundings
look like, and tags further tokens as the beginning or inside of a secret.
Its features are the shape of a token, the shapes and words beside it, and how
rich in digits the whole text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotegrid.llm.words import TextBytes, map_texts, mix, slices, small_batches, text_bytes
from quotegrid.sources.tables import read_table

TAGGED = "tagged"
# Per kind: the pattern, the group that holds the secret, and its least length.
RULES = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = [*RULES, TAGGED]
# Texts without any of these have no assignment; looking for them is quicker.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
LONG_HEX = re.compile(r"[0-9a-f]{24}")

# Texts that the field learns from, and the words of context around each token.
SAMPLE_TEXTS = 4000
REACH = 8
STEPS = 60
STEP_SIZE = 0.5

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
WORDS = 4096
EDGE = 639
SHAPES = EDGE + 1
RICHNESS = 4

_CLASS = np.full(256, 2, np.uint8)  # signs are tokens of their own
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[[*range(0x80, 256), *b"+/_.-"]] = 1
_CLASS[[b for b in range(128) if chr(b).isalnum()]] = 1
# Four counts share a number: digits, capitals, letters beyond f, other bytes.
_COUNTS = np.zeros(256, np.int64)
_COUNTS[[*b"0123456789"]] = 1
_COUNTS[ord("A") : ord("Z") + 1] = 1 << 12
_COUNTS[ord("g") : ord("z") + 1] = 1 << 24
_COUNTS[[*range(0x80, 256), *b"+/_.-"]] = 1 << 36


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def rule_spans(text: str) -> list[tuple[Span, tuple[int, int]]]:
    """What the rules find, each with where the secret itself lies."""
    lowered = text.lower()
    found = []
    for kind, (pattern, group, least) in RULES.items():
        if kind == "assign" and not any(hint in lowered for hint in ASSIGN_HINTS):
            continue
        if kind == "access" and "AKIA" not in text or kind == "hex" and not LONG_HEX.search(text):
            continue
        found += [
            (Span(m.start(), m.end(), kind), m.span(group))
            for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least
        ]
    return sorted(found, key=lambda f: (f[0].start, KINDS.index(f[0].kind)))


class Tokens(NamedTuple):
    """Tokens of several texts: byte ranges, one row of feature numbers each, and bounds by text."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


# Feature tables, one after the other: own shape, richness of the text, shapes beside, words before.
_SIZES = np.array([SHAPES, RICHNESS, SHAPES, SHAPES, WORDS, WORDS])
_OFFSETS = np.cumsum(_SIZES) - _SIZES
WEIGHT_ROWS = int(_SIZES.sum())


def tokenize(texts: TextBytes, first: int, last: int) -> Tokens:
    """Tokens and their features, by numpy on the bytes of the texts."""
    offsets = texts.offsets[first : last + 1]
    data, offsets = texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
    kind = _CLASS[data]
    begins = kind == 2
    begins[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = kind[edges] > 0
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Tokens(starts, starts, np.zeros((0, len(_SIZES)), np.int64), bounds)
    solid = kind > 0
    at = np.flatnonzero(begins[solid])
    chars = data[solid]
    length = np.diff(at, append=len(chars))
    counts = np.add.reduceat(_COUNTS[chars], at)
    counts = np.where(length < 4096, counts, 0)
    digits, capitals, letters, others = (counts >> (12 * k) & 4095 for k in range(4))
    size = np.searchsorted([1, 3, 7, 15, 23, 39], length)
    share = (digits > 0).astype(np.int64) + (digits * 3 > length)
    shape = ((size * 3 + share) * 2 + (capitals > 0)) * 8 + (letters > 0) * 4 + (others > 0) * 2
    shape = np.where(kind[starts] == 2, 400 + data[starts].astype(np.int64), shape)
    place = np.minimum(np.arange(len(chars)) - np.repeat(at, length), 15)
    folded = mix((chars | 0x20).astype(np.uint64) * np.uint64(16) + place.astype(np.uint64))
    word = (np.add.reduceat(folded, at) >> np.uint64(52)).astype(np.int64)
    text = np.repeat(np.arange(last - first), np.diff(bounds))
    rich = np.bincount(text, share > 0, last - first) / np.maximum(np.diff(bounds), 1)
    rich = np.searchsorted([0.02, 0.1, 0.4], rich)[text]

    def beside(values: np.ndarray, step: int, edge: int) -> np.ndarray:
        moved = np.full(len(values), edge)
        low, high = max(0, -step), len(values) - max(0, step)
        same = text[low:high] == text[low + step : high + step]
        moved[low:high] = np.where(same, values[low + step : high + step], edge)
        return moved

    columns = [shape, rich, beside(shape, -1, EDGE), beside(shape, 1, EDGE), beside(word, -1, 0), beside(word, -2, 0)]
    return Tokens(starts, starts + length, np.stack(columns, axis=1) + _OFFSETS, bounds)


class Field(NamedTuple):
    """Weights of features and of neighbouring tags."""

    features: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.features[features[:, k]] for k in range(features.shape[1]))

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The likeliest tags by Viterbi decoding.

        Where ``outside`` leads by more than both moves beside it could make
        up for, it is on the best path.  Only the stretches in between, which
        are few, have to be decoded.
        """
        scores = self.scores(tokens.features)
        tags = np.zeros(len(scores), np.int64)
        room = 2 * (self.moves.max() - self.moves.min())
        unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= room)
        if not len(unsure):
            return tags
        text = np.searchsorted(tokens.bounds, unsure, "right")
        cuts = np.flatnonzero((np.diff(unsure) > 1) | (np.diff(text) > 0)) + 1
        for stretch in np.split(unsure, cuts):
            tags[stretch] = self._decode(scores[stretch])
        return tags

    def _decode(self, scores: np.ndarray) -> list[int]:
        best, back = self.moves[OUTSIDE] + scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        path = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - most).sum(axis=axis)) + most.squeeze(axis)


def fit_field(features: np.ndarray, tags: np.ndarray) -> Field:
    """Maximise the likelihood of tag sequences of equal length by gradient steps.

    ``features`` has sequence, place and feature; expected counts come from the
    forward and backward sums of each sequence.
    """
    many, length, kinds = features.shape
    weights, moves = np.zeros((WEIGHT_ROWS, 3)), np.zeros((3, 3))
    seen, moved = np.full((WEIGHT_ROWS, 3), 1e-3), np.full((3, 3), 1e-3)
    truth = np.eye(3)[tags]
    true_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    for _ in range(STEPS if many else 0):
        scores = sum(weights[features[:, :, k]] for k in range(kinds))
        ahead, behind = np.zeros((length, many, 3)), np.zeros((length, many, 3))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[:, t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        off = truth - np.exp(ahead + behind - total[:, None]).transpose(1, 0, 2)
        step = true_moves - 0.01 * moves
        for t in range(length - 1):
            joint = ahead[t][:, :, None] + moves + (scores[:, t + 1] + behind[t + 1])[:, None, :]
            step = step - np.exp(joint - total[:, None, None]).sum(axis=0)
        grown = -0.01 * weights
        for k in range(kinds):
            own = features[:, :, k].ravel()
            for tag in range(3):
                grown[:, tag] += np.bincount(own, off[:, :, tag].ravel(), WEIGHT_ROWS)
        seen += grown**2
        moved += step**2
        weights += STEP_SIZE * grown / np.sqrt(seen)
        moves += STEP_SIZE * step / np.sqrt(moved)
    return Field(weights.astype(np.float32), moves.astype(np.float32))


def learn_from_texts(texts: list[str]) -> Field:
    """Learn from windows around secrets and around all other tokens with digits.

    The secrets are those that the rules find; every 400th token
    gives a window too.
    """
    column = text_bytes(pa.array(texts, pa.string()))
    features, tags = [np.zeros((0, 2 * REACH + 1, len(_SIZES)), np.int64)], [np.zeros((0, 2 * REACH + 1), np.int64)]
    for first, last in slices(column):
        tokens = tokenize(column, first, last)
        own = np.zeros(len(tokens.starts), np.int64)
        base = column.offsets[first]
        for row in range(first, last):
            for _, secret in rule_spans(texts[row]):
                start, end = (column.offsets[row] - base + len(texts[row][:at].encode()) for at in secret)
                low, high = np.searchsorted(tokens.ends, start, "right"), np.searchsorted(tokens.starts, end)
                own[low:high] = INSIDE
                own[low : low + 1] = BEGIN
        shape = tokens.features[:, 0]
        digits = (shape // 16 % 3 > 0) & (shape < 400)
        middle = np.flatnonzero((own > 0) | digits | (np.arange(len(own)) % 400 == 0))
        middle = middle[(middle >= REACH) & (middle < len(own) - REACH)]
        window = middle[:, None] + np.arange(-REACH, REACH + 1)
        features.append(tokens.features[window])
        tags.append(own[window])
    return fit_field(np.concatenate(features), np.concatenate(tags))


def learn_secrets(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_TEXTS) -> Field:
    """Learn from about ``sample`` different texts, chosen by their hash."""
    rows = docs.select(F.col(text_col).alias("text")).filter("text is not null")
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    return learn_from_texts([r.text for r in chosen.distinct().orderBy("text").collect()])


def _find(column: pa.Array, field: Field) -> Iterator[list[Span]]:
    """All spans of each text, by start and kind; tagged ones lie clear of the rules'."""
    texts, raw = column.to_pylist(), text_bytes(column)
    for first, last in slices(raw):
        tokens = tokenize(raw, first, last)
        tags = field.tags(tokens)
        tagged = np.flatnonzero(tags)
        of_text = np.searchsorted(tokens.bounds, tagged, "right") - 1
        for row in range(first, last):
            text = texts[row] or ""
            spans = [span for span, _ in rule_spans(text)]
            ranges: list[list[int]] = []
            begin = raw.offsets[row] - raw.offsets[first]
            for token in tagged[slice(*np.searchsorted(of_text, [row - first, row - first + 1]))].tolist():
                low, high = int(tokens.starts[token] - begin), int(tokens.ends[token] - begin)
                if tags[token] == INSIDE and ranges and ranges[-1][2] == token - 1:
                    ranges[-1][1:] = [high, token]
                else:
                    ranges.append([low, high, token])
            if ranges:
                covered = np.zeros(len(text), bool)
                for span in spans:
                    covered[span.start : span.end] = True
                # The number of code points up to each byte.
                begins = (raw.data[raw.offsets[row] : raw.offsets[row + 1]] & 0xC0) != 0x80
                place = np.concatenate([[0], np.cumsum(begins)])
                for low, high, _ in ranges:
                    start, end = int(place[low]), int(place[high])
                    if not covered[start:end].any():
                        spans.append(Span(start, end, TAGGED))
            yield sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _add_spans(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in small_batches(batches):
        found = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in spans] for spans in _find(batch.columns[-1], field)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(found, kind)], [*batch.schema.names[:-1], "secrets"]
        )


def find_secrets(docs: DataFrame, field: Field, keep: list[Column | str], text_col: str = "text") -> DataFrame:
    """``keep`` plus ``secrets``: kind, start and end (exclusive) of each, in code points.

    Spans of the rules may overlap each other and are all listed; ``tagged``
    ones are the field's own.  A null text has none.  Rows are looked at one by
    one, so repeated rows get the same answer.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    found = T.StructType.fromDDL("secrets array<struct<kind:string,start:int,end:int>>")
    schema = T.StructType([*rows.schema[:-1].fields, *found.fields])
    return map_texts(rows, partial(_add_spans, field=field), schema)


def _mask(batches: Iterator[pa.RecordBatch], field: Field, place: int, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, place):
        column = batch.column(place)
        masked = []
        for text, spans in zip(column.to_pylist(), _find(column, field), strict=True):
            parts, at = [], 0
            for span in spans:
                if span.start >= at:
                    parts += [text[at : span.start], mark]
                at = max(at, span.end)
            masked.append("".join([*parts, text[at:]]) if spans else text)
        columns = list(batch.columns)
        columns[place] = pa.array(masked, column.type)
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def mask_secrets(docs: DataFrame, field: Field, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text_col`` replaced by ``mark``."""
    masked = partial(_mask, field=field, place=docs.columns.index(text_col), mark=mark)
    return map_texts(docs, masked, docs.schema)


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, learn_secrets(docs), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != TAGGED)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
