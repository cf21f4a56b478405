"""Scores of the interpolated bigram model against plain dictionaries."""

import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotegrid.llm import ngram_scores
from quotegrid.llm.ngram_scores import context_group, learn_weights, pack, train_and_score, unpack


def tokens_of(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("block", [20_000, 1_500_000])
def test_equals_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_scores, "BLOCK_TOKENS", block)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("role", F.lit("clash"))
    docs = docs.union(spark.createDataFrame([(10**9, None, None, None, 0, ""), (10**9 + 1, " \n", None, None, 0, "")], docs.schema))
    texts = {r.doc_id: tokens_of(r.text) for r in docs.select("doc_id", "text").collect()}
    held = {i for i in texts if crc32(str(i).encode()) % 5 == 1}
    scored, mixture = train_and_score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
    found = {r.doc_id: r for r in scored.collect()}
    assert found.keys() == texts.keys()
    words, pairs = Counter(), Counter()
    for i, tokens in texts.items():
        if i not in held:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    total, types = sum(words.values()), len(words)
    assert (mixture.tokens, mixture.types) == (total, types)
    for i, tokens in texts.items():
        row, base, score = found[i], 0.0, 0.0
        for before, word in zip([None, *tokens], tokens):
            base += math.log10((words[word] + 0.5) / (total + 0.5 * (types + 1)))
            a, b, c = mixture.weights[context_group(np.array([words[before]]))[0]]
            if not words[before]:
                a, b, c = 0, b / (b + c), c / (b + c)
            score += math.log10(a * pairs[before, word] / max(words[before], 1) + b * words[word] / total + c / (types + 1))
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i in held, len(tokens), total)
        assert row.n_known == sum(words[t] > 0 for t in tokens)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held)


def test_weights_follow_what_predicts(spark):
    """Where the previous word settles the next one, its estimate gets the weight."""
    cells = np.array([[3, 0, -20, 90], [3, -999, -20, 10], [5, -999, -8, 50], [5, -999, -999, 50]])
    weights = learn_weights(cells, 1000)
    assert weights.sum(axis=1) == pytest.approx(1) and weights[3, 0] > 0.85 and weights[5, 0] < 0.01


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b", 1)] * 3, "doc_id long, text string, block int")
    scored, mixture = train_and_score(rows, F.lit(None).cast("boolean"))
    assert [(r.doc_id, r.n_known, r.held_out) for r in scored.collect()] == [(None, 3, False)] * 3
    assert (mixture.tokens, mixture.types) == (9, 3)
    assert train_and_score(rows.limit(0), F.lit(False))[0].collect() == []
    nothing, _ = train_and_score(rows, F.lit(True))
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in nothing.collect())


def test_packing():
    for values in (np.arange(0), np.arange(1000) ** 3, np.array([2**63 - 1])):
        assert (unpack(pack(values.astype(np.int64)), np.int64) == values).all()
