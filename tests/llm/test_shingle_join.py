"""Components by shingle similarity against a comparison of all pairs."""

import random
import re

import pytest

from quotegrid.llm import shingle_join
from quotegrid.llm.shingle_join import shingle_components

SCHEMA = "doc_id long, text string, component_id string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingle_set(text):
    words = words_of(text)
    if len(words) < 3:
        return {tuple(words)} if words else set()
    return set(zip(words, words[1:], words[2:]))


def expected(rows, percent=90):
    sets = [(i, shingle_set(text)) for i, text in rows]
    component = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets}


def run(spark, rows, **options):
    frame = spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA)
    found = shingle_components(frame, **options).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def near_copies(seed, base_words, copies, most_edits):
    """Copies of one invented text with a few words replaced each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(base_words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(most_edits + 1)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


@pytest.mark.parametrize("block", [4, 256])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    texts = [
        *near_copies(1, 12, 15, 1), *near_copies(2, 40, 25, 2), *near_copies(3, 150, 40, 5), *near_copies(4, 700, 12, 20),
        None, "", " \n\t", "one", "ONE", "one two", "one\ttwo", "two one", "a b c", "A  B\nC", "a b c d", "É b c", "é b c",
    ]
    rows = list(enumerate(texts))
    random.Random(5).shuffle(rows)
    found = run(spark, rows)
    assert found == expected(rows)
    assert len({c for _, c in found.values()}) > 20


def test_late_comparisons_grow_no_faster_than_the_group(spark, monkeypatch):
    """Invented near copies, many too different to link, and texts that share a passage."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(shingle_join, "CROWD", 16)
    in_blocks, placed = shingle_join._in_blocks, []

    def counted(around):
        found = in_blocks(around)
        placed.append(found.count())
        return found

    monkeypatch.setattr(shingle_join, "_in_blocks", counted)
    passage = " ".join(f"p{i}" for i in range(90))
    for size in (100, 400):
        own = (" ".join(f"u{text}n{i}" for i in range(60)) for text in range(size))
        rows = list(enumerate([*near_copies(6, 150, size, 6), *(f"{passage} {words}" for words in own)]))
        assert run(spark, rows) == expected(rows)
    assert placed[1] <= 6 * max(placed[0], size)


def test_chain_reaches_beyond_the_hub(spark):
    words = [f"w{i}" for i in range(200)]
    texts = []
    for edits in range(8):
        texts.append(" ".join(words))
        words[20 * edits + 5] = f"edit{edits}"
        words[20 * edits + 9] = f"also{edits}"
    rows = list(enumerate(texts))
    assert set(run(spark, rows).values()) == {(198, 0)}


def test_repeated_rows_null_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(7, "a b c", "")] * 3 + [(None, "a b c", ""), (None, "z", "")], SCHEMA)
    found = sorted(shingle_components(frame).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in found] == [(7, 7)] * 3 + [(None, 7), (None, None)]
    assert shingle_components(frame.limit(0)).collect() == []


def test_signatures_of_linked_sets_meet():
    rng = random.Random(9)
    for size in (9, 10, 14, 19, 25, 38, 60, 100, 300, 1000):
        for _ in range(40):
            base = {rng.getrandbits(64) for _ in range(size)}
            other = set(base)
            while True:
                changed = set(other)
                if rng.random() < 0.5:
                    changed.remove(next(iter(changed)))
                else:
                    changed.add(rng.getrandbits(64))
                if 100 * len(base & changed) < 90 * len(base | changed):
                    break
                other = changed
            if other != base:
                left, right = (
                    set(shingle_join.signatures(shingle_join.np.array(sorted(s), "uint64"), 90).tolist())
                    for s in (base, other)
                )
                assert left & right
