"""Source mixing against targets that are worked out by repeated resharing."""

import random
from collections import Counter

import pytest

from quotegrid.llm.source_mix import mix_sources, take_mix

SCHEMA = "doc_id long, text string, source string, target string"


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; hand on what is above a limit until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "c", "d", None, "é", "Z"] + ["b"] * 9), "x") for i in range(4000)]
    rows += [(9000, None, "a", "x"), (9001, "word " * 3000, "tiny", "x"), (9002, None, "blank", "x")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)
    assert len(found) == len(rows)
    rows_taken = Counter(r.doc_id for r in take_mix(spark.createDataFrame(rows, SCHEMA)).collect())
    assert rows_taken == Counter({r.doc_id: r.copies for r in found if r.copies})
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.size * r.copies
    assert all(r.source_size == sizes[r.source] for r in found)
    assert target == pytest.approx(reshared(sizes), abs=1e-3)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= (3000 if source == "tiny" else 60)


def test_larger_budgets_keep_what_smaller_ones_take(spark):
    rows = spark.createDataFrame([(i, "a b c", "ab"[i % 2], "") for i in range(2000)], SCHEMA)
    less = {r.doc_id: r.copies for r in mix_sources(rows, weights=(1, 3)).collect()}
    more = {r.doc_id: r.copies for r in mix_sources(rows, weights=(2, 3)).collect()}
    assert all(less[i] <= more[i] for i in range(0, 2000, 2)) and less != more


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b", None, "")] * 5, SCHEMA)
    assert {(r.target, r.taken) for r in mix_sources(rows).collect()} == {(10.0, 2)}
    assert mix_sources(rows.limit(0)).collect() == []
