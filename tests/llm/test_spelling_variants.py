"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter
from zlib import crc32

from quotegrid.llm.spelling_variants import ERROR_RATE, count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        usual = bool(near) and -near[0][0] >= 2 * n
        found[word] = (near[0][1] if usual else None, n, len(near), -near[0][0] if usual else None)
    rows = set()
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, *rest))
    return rows


def grouped(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(row) for row in group_variants(words).collect()}


def test_equals_all_pairs(spark):
    base = ["lantern", "letter", "meadow", "été", "aaaaa", "çédille"]
    counts = {}
    for k, word in enumerate(base):
        counts[word] = 200 + k
        for i in range(len(word) + 1):
            for made in (word[:i] + word[i + 1 :], word[:i] + "é" + word[i:], word[:i] + "x" + word[i + 1 :]):
                counts.setdefault(made, 3 + len(counts) % 60)
    found = grouped(spark, counts)
    assert found == expected(counts)
    assert len({root for _, _, root, *_ in found}) < len(found) / 4


def test_chains_ties_and_no_words(spark):
    chain = {"abcde": 3, "abcdf": 6, "abcgf": 12, "abhgf": 24, "aihgf": 48, "jihgf": 96, "stone": 5, "stope": 20, "store": 20}
    found = grouped(spark, chain)
    assert found == expected(chain)
    assert {root for word, _, root, *_ in found if word[0] in "aj"} == {"jihgf"}
    assert ("stone", "stope", "stope", 5, 2, 20) in found
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_counts_with_planted_errors(spark):
    texts = ["Éclair ÉCLAIR éclair naïveté", "under UNDER Over-under the thunder×under", None, "", "1234 ... "] * 2
    texts += [" ".join(f"stone{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400))] * 5
    rows = [(i if i % 7 else None, text, i) for i, text in enumerate(texts)]
    counts = Counter()
    for id_, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if id_ is None else id_}:{word}".encode())
            at = h % len(word) if h % ERROR_RATE == 0 else len(word)
            counts[word[:at] + word[at + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    found = dict(map(tuple, count_words(docs, error_rate=ERROR_RATE).collect()))
    assert found == {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    assert len(set(counts.values())) > 2
