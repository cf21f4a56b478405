"""Prepare a training corpus from ``documents``, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next one.  All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.llm.bpe import encode_texts, vocabulary_file
from quotegrid.llm.crf_secrets import learn_secrets, mask_secrets
from quotegrid.llm.key_filter import with_match
from quotegrid.llm.language_codes import UNKNOWN, learn_languages, predict_languages
from quotegrid.llm.shingle_join import shingle_components
from quotegrid.llm.source_mix import take_mix
from quotegrid.sources.tables import read_table, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language, such as blank ones."""
    found = predict_languages(docs, learn_languages(docs), [F.struct("*").alias("doc")])
    return found.filter(F.col("lang_pred") != UNKNOWN).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share four fifths of their five-word shingles, so a few changed
    words in a paragraph don't make a new document.

    Only texts that may have to go are shuffled.  Rows that repeat both id and
    text become one, also where the id is null.  Other rows without an id can't
    be told apart and stay.  So do rows that share an id if one of them has no
    copy with a smaller id.
    """
    components = shingle_components(docs, width=5, percent=80)
    groups = components.groupBy("doc_id").agg(F.max("component_id").alias("kept_id"))
    dropped = groups.filter("doc_id <> kept_id").select("doc_id").checkpoint()
    rows = docs.select(F.struct("*").alias("doc"))
    marked = with_match(rows, F.col("doc.doc_id"), dropped, "doc_id", "maybe_dropped")
    unsure = marked.filter("maybe_dropped").join(dropped, F.col("doc.doc_id") == dropped["doc_id"], "left_anti")
    kept = marked.filter("not maybe_dropped").unionByName(unsure).select("doc")
    return _without_repeats(docs, kept).select("doc.*")


def _without_repeats(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of those in ``kept`` that have the same id and text."""
    repeated = docs.groupBy(F.xxhash64("doc_id", "text").alias("repeated")).count().filter("count > 1")
    marked = with_match(kept, F.xxhash64("doc.doc_id", "doc.text"), repeated, "repeated", "maybe_repeated")
    unsure = marked.filter("maybe_repeated").withColumns({"id": F.col("doc.doc_id"), "text": F.col("doc.text")})
    return marked.filter("not maybe_repeated").select("doc").unionByName(unsure.dropDuplicates(["id", "text"]).select("doc"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the new text."""
    masked = mask_secrets(docs, learn_secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    decoded = encode_texts(docs, vocabulary_file(), ["doc_id", "lang", "source", "text"], decode=True)
    intact = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    n_tokens = (F.octet_length("token_ids") / 4).cast("long")
    return decoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids", intact.alias("intact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("source_mix", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is kept in the shared job folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
