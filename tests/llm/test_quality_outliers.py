"""Text statistics against plain Python, and which outliers are rejected."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotegrid.llm.quality_outliers import CONCENTRATION_STEPS, FEATURES, corpus_quality, judge_quality, robust_estimates


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def test_statistics_of_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = corpus_quality(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(docs[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_rejects_junk_and_keeps_plain_texts(spark):
    rng = random.Random(1)

    def text(words, ending=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) + ending for _ in range(words))

    rows = [(i, text(rng.randrange(60, 400)), "en", rng.choice(["a", None]), 0.0) for i in range(400)]
    # Junk made up for the test.
    rows += [(1000 + i, text(200, "$$$###" if i % 2 else "$$$"), "en", "a", 0.0) for i in range(40)]
    rows += [(2000, None, "en", "a", 0.0), (2001, "", None, None, 0.0), (2002, "a b c " * 50, "en", "a", 0.0)]
    # Junk and plain texts in a rare source and a rare language.
    rows += [(2003, text(100, "$$$"), "en", "rare", 0.0), (2004, text(100), "en", "rare", 0.0)]
    rows += [(2005, text(100, "$$$"), "xx", None, 0.0), (2006, text(100), "xx", None, 0.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double")
    found = {r.doc_id: r for r in judge_quality(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(400)) and not any(found[1000 + i].kept for i in range(40))
    assert [found[i].base_failed for i in (2000, 2001, 2002, 2003)] == [True, True, True, False]
    assert not found[2002].kept
    assert [found[i].kept for i in (2003, 2004, 2005, 2006)] == [False, True, False, True]
    assert all(r.distance is not None for r in found.values())
    assert judge_quality(frame.limit(0)).collect() == []


def tightest_part(values):
    """Centre and covariance of the part with the smallest determinant, by plain numpy."""
    least, results = np.array(list(FEATURES.values())), []
    low, middle, high = np.quantile(values, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    # Consistency of the covariance of the nearest three quarters in four dimensions.
    widen = 0.75 / (1 - np.exp(-5.385269 / 2) * (1 + 5.385269 / 2 + (5.385269 / 2) ** 2 / 2))
    for centre in (low, middle, high):
        spread = np.diag(np.maximum((high - low) / 1.349, least) ** 2)
        for _ in range(CONCENTRATION_STEPS):
            off = values - centre
            distance = (off @ np.linalg.inv(spread) * off).sum(axis=1)
            core = values[distance <= np.quantile(distance, 0.75, method="inverted_cdf")]
            centre, spread = core.mean(axis=0), np.cov(core.T, bias=True) * widen + np.diag(least**2)
        results.append((np.linalg.det(spread), centre, spread))
    return min(results, key=lambda result: result[0])[1:], len({round(r[0], 9) for r in results})


def test_estimates_equal_plain_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "even": rng.normal(size=(301, 4)) @ rng.normal(size=(4, 4)),
        "two kinds": np.concatenate([rng.normal(size=(160, 4)), rng.normal(8, 3, size=(141, 4))]),
        None: np.concatenate([rng.normal(size=(250, 4)), rng.normal(30, 1, size=(50, 4))]),
    }
    rows = [(name, *map(float, row)) for name, values in groups.items() for row in values]
    frame = spark.createDataFrame(rows, "kind string, " + ", ".join(f"{name} double" for name in FEATURES))
    found = {r.kind: r for r in robust_estimates(frame, ["kind"]).collect()}
    assert found.keys() == groups.keys()
    outcomes = set()
    for name, values in groups.items():
        (centre, spread), different = tightest_part(values)
        outcomes.add(different)
        assert [found[name][f"mean_{i}"] for i in range(4)] == pytest.approx(centre, abs=1e-6)
        root = np.array([[found[name][f"root_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
        assert root @ root.T == pytest.approx(spread, rel=1e-4, abs=1e-6)
    assert max(outcomes) > 1
