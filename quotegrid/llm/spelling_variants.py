"""Group the spelling variants of a corpus' words.

Every beginning of a word is a node of a trie, and every ending is a node of a
trie of reversed words.  With numbered nodes, a word that skips one letter is a
pair of integers: the node before the gap and the node after it.  Two words that
skip a letter and get the same pair differ in that letter only.  If a whole word
splits into the same pair, the letter was inserted or deleted.  One join on these
pairs so finds all words at one edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.llm.words import map_texts
from quotegrid.sources.tables import read_table

LEAST_LETTERS = 5
LEAST_COUNT = 3

# One in this many words of a document loses a letter, as a typing error would.
ERROR_RATE = 97

# A word is taken for a variant of one that is this many times as frequent.
FREQUENCY_RATIO = 2

# Distinct words a task counts before it passes the counts on.
HELD_WORDS = 500_000

# a-z and the Latin letters U+00C0 to U+00FF, in UTF-8.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def _partial_counts(counts: Counter) -> pa.RecordBatch:
    words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])


def _without_letter(word: bytes, number: int) -> bytes:
    letters = word.decode()
    at = number % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def _count(batches: Iterator[pa.RecordBatch], error_rate: int | None) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for id_, text in zip(batch.column("id").to_pylist(), texts, strict=True):
            words = RUN.findall((text or b"").lower())
            counts.update(words)
            if error_rate:
                start = crc32(f"{id_ or ''}:".encode())
                for word in set(words):
                    number = crc32(word, start)
                    if number % error_rate == 0:
                        times = words.count(word)
                        counts[word] -= times
                        counts[_without_letter(word, number)] += times
            if len(counts) > HELD_WORDS:
                yield _partial_counts(counts)
                counts = Counter()
    yield _partial_counts(counts)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", error_rate: int | None = None) -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough.

    Words are runs of Latin letters with A-Z lower-cased.  With ``error_rate``,
    about one in that many words of each document loses a letter first, always
    the same one; this plants known errors to measure corrections with.  A null
    text has no words and a null id counts as an empty one.  Repeated rows count
    each time.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    counts = map_texts(rows, lambda batches: _count(batches, error_rate), "word string, n long")
    counts = counts.filter(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def _splits(words: DataFrame) -> DataFrame:
    """The nodes around each cut of a word, with and without the letter after the cut.

    A node's number is the hash of its path, so that tasks number it alike.
    ``first`` is false for a letter that repeats the one before it: skipping
    either gives the same word.
    """
    cuts = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("cut"))
    cut, end = F.col("cut"), F.char_length("word")
    letter, before = F.substring("word", cut + 1, F.lit(1)), F.substring("word", cut, F.lit(1))
    skips = F.when(cut < end, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    cuts = cuts.select("*", ((cut == 0) | (letter != before)).alias("first"), F.explode(skips).alias("skipped"))
    return cuts.select(
        F.xxhash64(F.substring("word", F.lit(1), cut)).alias("before"),
        F.xxhash64(F.substring("word", cut + F.col("skipped") + 1, end)).alias("after"),
        "word", "n", "first", "skipped",
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of distinct words at one edit, both ways.

    An edit inserts, deletes or replaces one code point.  Words that skip a
    letter between the same nodes differ in that letter only, so no join key has
    many more rows than the alphabet has letters.  The last test keeps the result
    exact should two nodes have one number.
    """
    splits = _splits(words)
    left, right = splits.alias("a"), splits.withColumnsRenamed({"word": "near", "n": "near_n"}).alias("b")
    replaced = (F.col("a.skipped") == 1) & (F.col("b.skipped") == 1) & (F.col("word") != F.col("near"))
    shorter = F.col("a.first") & (F.col("a.skipped") == 1) & (F.col("b.skipped") == 0)
    longer = F.col("b.first") & (F.col("b.skipped") == 1) & (F.col("a.skipped") == 0)
    same_nodes = (F.col("a.before") == F.col("b.before")) & (F.col("a.after") == F.col("b.after"))
    found = left.join(right, same_nodes & (replaced | shorter | longer) & (F.levenshtein("word", "near") == 1))
    return found.select("word", "near", "near_n")


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each chain of forms; every step doubles the reach."""
    roots = forms.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).filter("root <> next")
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.drop("next")
        if moved.filter("next is not null").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form and the root of every word in ``(word, n)``.

    ``form`` is the most frequent word at one edit (of equal ones the first in
    code-point order) if it is at least twice as frequent as the word, else
    null; ``form_n`` is its count.  ``root`` is where following forms ends, the
    word itself if it has none.  ``n_near`` counts the words at one edit.
    Counts double with each step, so there are no circles.  ``word`` must be
    distinct; null words are left out.
    """
    words = words.select("word", "n").filter("word is not null").checkpoint()
    near = near_words(words).groupBy("word")
    near = near.agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= FREQUENCY_RATIO * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    forms = forms.checkpoint()
    return forms.join(_follow(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def corpus_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with planted errors."""
    return group_variants(count_words(read_table(spark, data_dir, "documents"), error_rate=ERROR_RATE))
