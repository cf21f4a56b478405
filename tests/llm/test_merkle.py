"""Merkle fingerprints: equality, likeness and where an edit is."""

import time
from random import Random

from pyspark.sql import functions as F

from quotegrid.llm.merkle import edits, likeness, with_fingerprints

LONG = "\n\n".join("\n".join(f"Line {s}.{p}, first. Then more." for p in range(20)) for s in range(30))
PAIRS = [
    ("a, b. c\nd\n\ne", "a, b. c\nd\n\ne"), (None, ""), ("", "x"), ("a\n\nb", "a\nb"), ("a\nb\nc", "a\nX\nc"),
    ("one. two. three. four.", "one. two. three. five."), (LONG, LONG.replace("Line 7.3,", "Line seven,")), ("a. b", "a.\nb"),
]


def test_pairs_of_texts(spark):
    rows = spark.createDataFrame([(n, a, b) for n, (a, b) in enumerate(PAIRS)], "n int, old string, new string")
    found = with_fingerprints(rows, left="old", right="new").select(
        "n", "left", "right",
        likeness(F.col("left"), F.col("right")).alias("near"),
        edits(F.col("left"), F.col("right")).alias("edited"),
    )
    found = {r.n: r for r in found.collect()}
    assert [found[n].left == found[n].right for n in range(8)] == [True, True] + [False] * 6
    roots = [(found[n].left.split(":")[0], found[n].right.split(":")[0]) for n in range(8)]
    assert [a == b for a, b in roots] == [True, True] + [False] * 6
    assert [found[n].near for n in (0, 1, 2)] == [1.0, 1.0, 0.0]
    assert found[5].near == 0.75 and found[6].near > 0.99
    places = {n: [tuple(e) for e in found[n].edited] for n in found}
    assert [places[n] for n in (0, 4, 5, 6)] == [[], [(0, 1, 1, 1)], [(0, 0, 1, 1)], [(7, 3, 1, 1)]]


def located(spark, pairs):
    prints = with_fingerprints(spark.createDataFrame(pairs, "old string, new string"), left="old", right="new")
    found = prints.select("old", "new", edits(F.col("left"), F.col("right")).alias("edits")).collect()
    return {(r.old, r.new): [tuple(e) for e in r.edits] for r in found}


def test_deleted_moved_and_repeated_paragraphs(spark):
    expected = {
        ("a\nb\nc", "a\nc"): [(0, 1, 1, 0)],
        ("a\nb\nc", "a\nb"): [(0, 2, 1, 0)],
        ("a\nb\nc\nd", "a\nc\nb\nd"): [(0, 1, 2, 2)],
        ("a\nb", "a\nb\nb"): [(0, 2, 0, 1)],
        ("a\na\na", "a\na"): [(0, 2, 1, 0)],
        ("a\n\nb\n\nc", "a\n\nc"): [(1, 0, 1, 0)],
        ("a\n\nc", "a\n\nx\ny\n\nc"): [(1, 0, 0, 2)],
        ("a\nb\n\nc\n\nd\ne", "x\nb\n\nc\n\nd"): [(0, 0, 1, 1), (2, 1, 1, 0)],
        ("", "a\nb"): [(0, 0, 1, 2)],
        ("a\nb", "b\na"): [(0, 0, 2, 2)],
    }
    assert located(spark, list(expected)) == expected


def test_edits_rebuild_the_new_text(spark):
    random = Random(5)
    pairs = []
    for _ in range(200):
        lines = [random.choice("abcd") for _ in range(random.randint(1, 9))]
        changed = [x for x in lines for _ in range(random.choice([1, 1, 1, 0, 2]))] or ["a"]
        pairs.append(("\n".join(lines), "\n".join(changed)))
    for (old, new), places in located(spark, pairs).items():
        lines = old.split("\n")
        for _, first, removed, added in places:
            lines[first : first + removed] = new.split("\n")[first : first + added]
        assert "\n".join(lines) == new
        assert bool(places) == (old != new)


def test_many_lines_take_seconds(spark):
    lines = [f"line {n}" for n in range(100_000)]
    old, new = "\n".join(lines), "\n".join([*lines[:70_000], *lines[70_001:]])
    began = time.monotonic()
    assert located(spark, [(old, new)]) == {(old, new): [(0, 70_000, 1, 0)]}
    assert time.monotonic() - began < 30


def test_no_rows(spark):
    assert with_fingerprints(spark.createDataFrame([], "text string"), print="text").collect() == []
