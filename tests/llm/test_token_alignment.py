"""Token alignment against a comparison of all pairs of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quotegrid.llm.bpe import BytePairs, vocabulary_file
from quotegrid.llm.token_alignment import PIECE_MODEL, TokenizerPair, align_tokens, lockstep

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(lengths):
    start, found = 0, []
    for length in lengths:
        found.append((start, start + length))
        start += length
    return found


def expected(texts):
    a = Tokenizer.from_file(vocabulary_file())
    a.encode_special_tokens = True
    a_bytes = BytePairs.from_file(vocabulary_file()).tokens
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECE_MODEL))

    def b_raw(number):
        piece = b.id_to_piece(number)
        return bytes.fromhex(piece[3:5]) if b.is_byte(number) else piece.replace("▁", " ").encode()

    linked, documents = [], []
    for text in texts:
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        raw = b"".join(map(b_raw, right))
        if raw != (" " + text).encode() if text else True:
            left, right = [], []
        a_spans, b_spans = spans(len(a_bytes[n]) for n in left), spans(len(b_raw(n)) for n in right)
        links = [(m, n) for m, s in zip(left, a_spans) for n, t in zip(right, b_spans) if s[0] < t[1] and t[0] < s[1]]
        groups, start = [], 0
        for end in sorted({s[1] for s in a_spans} & {s[1] for s in b_spans}):
            sides = [[str(n) for n, s in zip(ids, own) if start < s[1] <= end] for ids, own in ((left, a_spans), (right, b_spans))]
            groups.append("|".join(map(",".join, sides)))
            start = end
        linked.append(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        documents.append((len(left), len(right), len(groups), len(links), digest))
    held = Counter(pair for links in linked for pair in set(links))
    most = Counter()
    for (m, _), n in held.items():
        most[m] = max(most[m], n)
    for (*counts, digest), links in zip(documents, linked):
        yield (*counts, sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), digest)


@pytest.mark.parametrize("lane", [1, 3, 256])
def test_lockstep_from_several_places(lane):
    rng = np.random.default_rng(lane)
    documents = [np.unique([n, *rng.integers(1, n + 1, 2 * n // 3)]) for n in (1, 40, 7, 900) for _ in "ab"]
    sides = [np.concatenate([own + 1000 * k for k, own in enumerate(documents[side::2])]) for side in (0, 1)]
    gaps = [np.diff(ends, prepend=0) for ends in sides]
    starts = np.cumsum([0, *map(len, documents[0:-2:2])])
    # Documents follow one another without gaps.
    for ends, side, gap in zip(sides, (0, 1), gaps, strict=True):
        gap[np.cumsum([0, *map(len, documents[side:-2:2])])] = [own[0] for own in documents[side::2]]
        ends[:] = np.cumsum(gap)
    a, b, cuts = lockstep(*sides, starts, lane)
    begins = [ends - gap for ends, gap in zip(sides, gaps, strict=True)]
    overlap = (begins[0][:, None] < sides[1]) & (begins[1] < sides[0][:, None])
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == list(map(tuple, np.argwhere(overlap).tolist()))
    assert cuts.tolist() == np.isin(sides[0], sides[1]).tolist()


@pytest.mark.parametrize("block", [40, 10**6])
def test_equals_all_pairs(spark, block):
    texts = [
        None, "", " ", "a", "The tokenizers disagree about tokenization.", "The tokenizers disagree", "  two  spaces\n\n\tand a tab ",
        "naïve façade, Ünïcödé 漢字 🙂🙂", "<|endoftext|> and </s> are plain text", "x" * 300, "don't won't 12345 1,000.50", "a▁b", "ﬁne ½",
        "The tokenizers disagree", " ".join(f"word{n} is here" for n in range(80)),
    ]
    rows = [(n if n else None, text, -1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a long").repartition(3)
    pair = TokenizerPair(vocabulary_file(), os.path.join(FOLDER, PIECE_MODEL))
    found = align_tokens(docs, pair, block_links=block).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in found) == [(n, *row) for n, row in enumerate(expected(texts))]
    assert align_tokens(docs.limit(0), pair).collect() == []
