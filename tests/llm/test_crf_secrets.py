"""Secret spans: the rules against plain matching, and what the field adds.

All credentials here are made up for the tests.
"""

import os
import random
import re
from itertools import product

import numpy as np
import pytest

from quotegrid.llm.crf_secrets import TAGGED, Field, Tokens, find_secrets, learn_from_texts, learn_secrets, mask_secrets


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def field(docs):
    return learn_secrets(docs)


def plain_spans(text):
    found = []
    assign = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.A) if len(m[1]) > 5]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]{24,}", text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_rules_in_all_documents(docs, field):
    found = find_secrets(docs, field, ["doc_id", "text"]).collect()
    tagged = 0
    for r in found:
        spans = [tuple(s) for s in r.secrets]
        assert [s for s in spans if s[0] != TAGGED] == plain_spans(r.text or "")
        tagged += sum(s[0] == TAGGED for s in spans)
    assert tagged < 0.01 * len(found)


def test_tags_secrets_that_no_rule_covers(spark, docs):
    rng = random.Random(6)

    def with_key(text):
        words = (text or "").split(" ")
        words.insert(rng.randrange(len(words)), "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)))
        return " ".join(words)

    texts = [r.text or "" for r in docs.select("text").orderBy("doc_id").limit(600).collect()]
    field = learn_from_texts([with_key(t) if n % 8 == 0 else t for n, t in enumerate(texts)])
    key = "AKIAQCN5VJTUYMSSXK"  # two characters short for the rule
    texts = [f"the ed of {key} was in the é and", "call +1 (269) 555-3296 or 4387513035237269 at 74.42.69.78 today", None, ""]
    rows = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, secrets int")
    found = [[tuple(s) for s in r.secrets] for r in find_secrets(rows, field, []).collect()]
    assert found == [[(TAGGED, 10, 28)], [], [], []] * 2
    masked = [tuple(r) for r in mask_secrets(rows, field).collect()]
    assert masked[:4] == [("the ed of [secret] was in the é and", 1), (texts[1], 1), (None, 1), ("", 1)]


def test_odd_texts(spark, field):
    texts = ['Token="ABCDEF"', "secret=token=abcdefg", "password: short", "ſecret=abcdef", "f" * 50_000, "\n é=", "日本 passwd = a1b2c3d4"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in find_secrets(rows, field, ["text"]).collect():
        assert [tuple(s) for s in r.secrets if s.kind != TAGGED] == plain_spans(r.text)
    assert find_secrets(rows.limit(0), learn_secrets(rows.limit(0)), ["text"]).collect() == []


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(100):
        many = random.Random(int(rng.integers(1000))).randrange(1, 7)
        weights = rng.normal(0, 3, (many, 3)).astype(np.float32)
        field = Field(weights, rng.normal(0, 1, (3, 3)).astype(np.float32))
        tokens = Tokens(np.arange(many), np.arange(many), np.arange(many)[:, None], np.array([0, many]))

        def total(path):
            moves = zip((0, *path), (*path, 0), strict=True)
            return sum(weights[i, t] for i, t in enumerate(path)) + sum(field.moves[m] for m in moves)

        best = max(product(range(3), repeat=many), key=total)
        assert total(tuple(field.tags(tokens).tolist())) == pytest.approx(total(best), abs=1e-4)
