"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier per bit predicts that
bit from byte n-grams, and the language whose codeword disagrees least with
all predictions, weighted by their loss, is chosen.  A wrong bit is outvoted
by the others; two codewords that are about equally near mark an ambiguous
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotegrid.llm.words import TextBytes, map_texts, small_batches, text_bytes
from quotegrid.sources.tables import read_table

UNKNOWN = "und"

# Byte n-grams are counted in this many hashed buckets.
BUCKETS = 8192
NGRAM_SIZES = (1, 2, 3, 4)

# Rows that are counted and scored at a time.
ROWS = 256

# Labelled texts that the classifiers learn from, for each language.
SAMPLE_PER_LANGUAGE = 400

STEPS = 150
STEP_SIZE = 20.0
DECAY = 1e-5

# A text is ambiguous when the second language is at least this likely.
AMBIGUOUS = 0.25

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngram_profiles(texts: TextBytes, first: int, last: int) -> np.ndarray:
    """One row per text: square roots of its n-gram counts, scaled to length 1."""
    start, end = texts.offsets[first], texts.offsets[last]
    folded = _FOLDED[texts.data[start:end]]
    profiles = np.zeros((last - first, BUCKETS), np.float32)
    code = np.zeros(len(folded), np.uint32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        code = code[: len(folded) - size + 1] * np.uint32(0x01000193) + folded[size - 1 :] + np.uint32(size)
        if size not in NGRAM_SIZES:
            continue
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        for row in range(last - first):
            low, high = texts.offsets[first + row] - start, texts.offsets[first + row + 1] - start - size + 1
            if high > low:
                profiles[row] += np.bincount(bucket[low:high], minlength=BUCKETS)
    np.sqrt(profiles, out=profiles)
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    return profiles


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages use every way to split them in two, so that any two
    codewords differ in more than half of the bits.  More languages use the
    best of several random codes, whose length grows with their logarithm.
    """
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, languages).T
    rng = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    tried = [rng.choice([-1, 1], (languages, bits)) for _ in range(100)]
    return max(tried, key=lambda code: -(code @ code.T - 2 * bits * np.eye(languages)).max()).astype(np.float32)


@dataclass
class LanguageCodes:
    """Classifiers for the bits of the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def learn(cls, texts: list[str], labels: list[str]) -> LanguageCodes:
        """Logistic regressions for all bits together, every language weighing the same."""
        languages = sorted(set(labels))
        code = codewords(len(languages))
        column = text_bytes(pa.array(texts, pa.string()))
        profiles = ngram_profiles(column, 0, len(texts))
        number = np.searchsorted(languages, labels)
        wanted = code[number]
        share = (1 / np.bincount(number)[number] / len(languages)).astype(np.float32)[:, None]
        weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
        for _ in range(STEPS if code.shape[1] else 0):
            pull = wanted * share / (1 + np.exp(wanted * (profiles @ weights + bias)))
            weights += STEP_SIZE * (profiles.T @ pull - DECAY * weights)
            bias += pull.sum(axis=0)
        return cls(languages, code, weights, bias)

    def likelihoods(self, profiles: np.ndarray) -> np.ndarray:
        """How likely each language is, from the loss of its codeword."""
        votes = profiles @ self.weights + self.bias
        loss = np.logaddexp(0, -votes[:, None, :] * self.code[None]).sum(axis=2)
        scores = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return scores / scores.sum(axis=1, keepdims=True)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageCodes | None:
    """Learn from about ``per_language`` different texts of each language.

    Rows without text or language are left out; None when no row is left.
    Texts are chosen by their hash, so the same table gives the same model.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # A text that fills many rows counts once, or it would keep the others out.
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("count"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # One row per language: small enough to meet the texts where they are.
    chosen = rows.join(F.broadcast(counts), "lang").filter(draw * F.col("count") < per_language)
    sample = chosen.select("lang", "text").distinct().orderBy("lang", "text").collect()
    return LanguageCodes.learn([r.text for r in sample], [r.lang for r in sample]) if sample else None


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageCodes | None) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        column = batch.columns[-1]
        has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.full(len(column), UNKNOWN, object)
        best, second = np.zeros(len(column)), np.zeros(len(column))
        texts = text_bytes(column)
        for first in range(0, len(column) if model else 0, ROWS):
            last = min(first + ROWS, len(column))
            likely = model.likelihoods(ngram_profiles(texts, first, last))
            rows = np.flatnonzero(has_letter[first:last])
            names[first + rows] = np.array(model.languages, object)[likely[rows].argmax(axis=1)]
            ordered = np.sort(np.pad(likely, ((0, 0), (1, 0))), axis=1)
            best[first + rows], second[first + rows] = ordered[rows, -1], ordered[rows, -2]
        columns = [pa.array(names, pa.string()), pa.array(best), pa.array(second >= AMBIGUOUS)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "lang_pred", "score", "ambiguous"])


def predict_languages(docs: DataFrame, model: LanguageCodes | None, keep: list[Column | str], text_col: str = "text") -> DataFrame:
    """``keep`` plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    A null text, a text without a letter, and every text when there is no
    model get ``und`` with score 0.  Repeated rows get the same answer.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = T.StructType(rows.schema[:-1].fields).add("lang_pred", "string")
    schema = schema.add("score", "double").add("ambiguous", "boolean")
    return map_texts(rows, partial(_predict, model=model), schema)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return predict_languages(docs, model, ["doc_id", held_out.alias("held_out")])
