"""Groups of near copies against a comparison of all pairs of fingerprints."""

import random

import pytest
import xxhash

from quotegrid.llm import simhash_groups
from quotegrid.llm.simhash_groups import fingerprint_components, near_copies


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values):
    """The smallest linked value of each value, by comparing all pairs."""
    found = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 4 and found[a] != found[b]:
                old, new = max(found[a], found[b]), min(found[a], found[b])
                found = {k: new if c == old else c for k, c in found.items()}
    return found


@pytest.mark.parametrize("block", [3, 2000])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_groups, "BLOCK", block)
    rng, values = random.Random(4), {0, 2**64 - 1, 15, 31, 1 << 63}
    for size in (1, 3, 40, 120):
        centre = rng.getrandbits(64)
        for _ in range(size):
            values.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9))))
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    distinct = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    found = dict(map(tuple, fingerprint_components(distinct).collect()))

    groups = {}
    for value, component in components(values).items():
        groups.setdefault(component, set()).add(signed[value])
    expected = {v: min(group) for group in groups.values() for v in group if v != min(group)}
    assert found == expected
    assert len(groups) < len(values) - 20


def test_every_pair_within_reach_meets(spark):
    rng, rows = random.Random(8), []
    for number in range(400):
        value = rng.getrandbits(64)
        other = value ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        rows.append((number, *(v - 2**64 if v >> 63 else v for v in (value, other))))
    pairs = spark.createDataFrame(rows, "pair long, a long, b long")
    shared = simhash_groups.F.arrays_overlap(*(simhash_groups._cells(pairs[c]) for c in "ab"))
    assert pairs.filter(shared).count() == 400


def test_documents(spark):
    rng = random.Random(2)
    words = [f"Word{rng.randrange(10**6)}" for _ in range(900)]
    edited = [*words[:450], "other", *words[451:]]
    texts = ["one", "ONE\n", "one two three", None, " \t", " ".join(words), "\n".join(edited), "É a b c d", "é a b c d", "one"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "one", ""), (None, "alone", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_copies(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint) for r in found) == sorted(
        (i is None, i or 0, f"{fingerprint(text):016x}") for i, text, _ in rows
    )
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 0}
    assert {r.component_id for r in found if r.doc_id is None} == {0, None}
    assert near_copies(docs.limit(0)).collect() == []
