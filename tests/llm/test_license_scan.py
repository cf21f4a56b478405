"""License notices: every plain one in the documents, and changed ones."""

import os
import random

import numpy as np

from quotegrid.llm.license_scan import NOTICES, align, band_of, find_licenses, whole_licenses

PLAIN = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "proprietary",
}


def test_every_plain_notice_in_the_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    notices = 0
    for r in find_licenses(docs, ["doc_id", "text"]).collect():
        text = r.text or ""
        expected = sorted((text.index(n), text.index(n) + len(n), name) for n, name in PLAIN.items() if n in text)
        assert [(m.start, m.end, m.license) for m in r.licenses] == expected
        notices += len(expected)
    assert notices > 30


def test_changed_notices(spark):
    rng = random.Random(4)
    rows = []
    for name, texts in NOTICES.items():
        words = max(texts, key=len).split()
        if len(words) >= 15:
            words[rng.randrange(len(words))] = "changed"
            words.insert(rng.randrange(len(words)), "é")
            rows.append((name, "é before, " * 9 + " ".join(words).upper().replace(" ", "\n # ") + " after"))
    frame = spark.createDataFrame(rows, "licenses string, text string").withColumnRenamed("licenses", "name")
    found = find_licenses(frame, ["name"]).collect()
    assert len(found) >= 5
    for r in found:
        assert [m.license for m in r.licenses] == [r.name] and 0.8 <= r.licenses[0].coverage <= 1


def test_odd_texts(spark):
    texts = [None, "", "all rights", "All rights reserved", "rights reserved all " * 3000, "licensed under the moon, version 2.0 of it"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [[m.license for m in r.licenses] for r in find_licenses(rows, ["text"]).collect()]
    assert found[:4] == [[], [], [], ["proprietary"]] and found[5] == []
    assert len(found[4]) == 2999
    assert find_licenses(rows.limit(0), ["text"]).collect() == []


def test_versions_variants_and_whole_texts(spark):
    whole = {name: max(NOTICES[name], key=len) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")}
    texts = {
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "licensed under the GNU General Public License, version 9": [],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "licensed under a Creative Commons Attribution 2.0 Generic License": [],
        "Released under the Moon License": [],
    } | {text: [name] for name, text in whole.items()}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in find_licenses(rows, ["text"]).collect():
        assert [m.license for m in r.licenses] == texts[r.text], r.text
        assert all(m.start == 0 and m.end >= len(r.text) - 1 and m.coverage == 1 for m in r.licenses)


def test_whole_licenses_are_found_as_themselves(spark):
    rng, rows = random.Random(5), []
    for name, (text,) in whole_licenses().items():
        words = text.split()
        cut = words[: len(words) * 9 // 10]  # as if without its appendix
        changed = [w if rng.random() > 0.02 else "changed" for w in words[12:]]
        rows += [(name, "é " * 50 + text + " after"), (name, " ".join(cut) + " and more words" * 300)]
        rows.append((name, " ".join(words[:12] + changed)))
    # made up for the test: a variant under a name of its own
    other = whole_licenses()["GPL-3.0"][0].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
    found = find_licenses(spark.createDataFrame([*rows, ("other", other)], "name string, text string"), ["name", "text"]).collect()
    assert len(found) == 3 * 14 + 1
    for r in found:
        if r.name == "other":
            assert "GPL-3.0" not in [m.license for m in r.licenses if m.end - m.start > 1000]
            continue
        assert [m.license for m in r.licenses] == [r.name], r.text[:80]
        (match,) = r.licenses
        assert match.coverage > 0.85 and r.text[match.start : match.end].count("é") == 0
        assert "more words and more" not in r.text[match.start : match.end]


def test_many_notices_and_copyright_lines(spark):
    text = "Copyright of somebody. All rights reserved. " + NOTICES["BSD-2-Clause"][0] + " "
    ((licenses,),) = find_licenses(spark.createDataFrame([(text * 300 + "All rights reserved",)], "text string"), []).collect()
    names = [m.license for m in licenses]
    assert names.count("BSD-2-Clause") == 300 and names[-1] == "proprietary" and len(names) == 301


def test_alignment_finds_the_longest_common_words():
    rng = np.random.default_rng(6)
    for _ in range(60):
        notice, words = (rng.integers(1, 5, size).astype(np.uint64) for size in rng.integers(3, 30, 2))
        starts = rng.integers(-5, len(words), 4)
        for start, (matched, first, last) in zip(starts, align(notice, words, starts), strict=True):
            best = {}
            for n in range(len(notice) - 1, -1, -1):
                for at in range(start + n + band_of(notice), start + n - band_of(notice) - 1, -1):
                    equal = 0 <= at < len(words) and notice[n] == words[at]
                    after = best.get((n + 1, at + 1), 0)
                    best[n, at] = max(after + equal, best.get((n + 1, at), 0), best.get((n, at + 1), 0))
            assert matched == max(v for (n, _), v in best.items() if n == 0)
            if matched:
                assert notice[notice == words[first]].size and notice[notice == words[last]].size and last - first + 1 >= matched
