"""Language identification: accuracy on texts that weren't learned from, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from quotegrid.llm.language_codes import UNKNOWN, codewords, corpus_languages, learn_languages, predict_languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = corpus_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert rows > 150 and right > 0.97


def test_codewords_are_far_apart():
    for languages in (2, 3, 4, 5, 12, 40):
        code = codewords(languages)
        distance = (code[:, None] != code[None]).sum(axis=2) + np.eye(languages) * 999
        assert len(code) == languages and distance.min() >= max(1, code.shape[1] // 4)


def test_odd_rows(spark):
    texts = ["le chat est dans la maison", "the cat is in the house", None, "", "12 34 !?", "é", "the cat " * 20000]
    labelled = [(t, lang, 1.0) for t, lang in zip(texts, ["fr", "en", "fr", "en", None, "fr", "en"], strict=True)]
    rows = spark.createDataFrame(labelled, "text string, lang string, score double")
    found = predict_languages(rows, learn_languages(rows), ["lang"]).collect()
    assert [r.lang_pred for r in found] == ["fr", "en", UNKNOWN, UNKNOWN, UNKNOWN, "fr", "en"]
    assert all(0 <= r.score <= 1 for r in found)
    one = learn_languages(rows.filter("lang = 'en'"))
    assert {r.lang_pred for r in predict_languages(rows, one, []).collect()} == {"en", UNKNOWN}
    assert learn_languages(rows.limit(0)) is None
    assert {r.lang_pred for r in predict_languages(rows, None, []).collect()} == {UNKNOWN}


def test_language_with_one_text_in_very_many_rows_is_learned(spark):
    english = [(f"the house number {n} is in this street", "en") for n in range(300)]
    rows = spark.createDataFrame([("le chat est dans la maison", "fr")] * 20_000 + english, "text string, lang string")
    assert learn_languages(rows).languages == ["en", "fr"]
