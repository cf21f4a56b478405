"""Byte-level BPE against the tokenizers library on the same vocabulary."""

import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotegrid.llm.bpe import BytePairs, decode_tokens, encode_texts, vocabulary_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.from_file(vocabulary_file())


def library_ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def odd_texts():
    rng = random.Random(3)
    yield from ("", " ", "\n\n  x", "a" * 5000, "ab" * 900 + " " * 700, "don't  we'll\r\n\tgo 12345 ½Ⅷ", "<|endoftext|>x<|endoftext|>")
    yield from ("<|endoftext", "日本語のテキスト", "é‍👩‍👩‍👧", "\x00\x1c\x1d\x85 ﻿")
    letters = "ab eé\n\t'strvdlm019.,;|<>日👩 　"
    for _ in range(300):
        yield "".join(rng.choice(letters) for _ in range(rng.randrange(200)))


def test_same_ids_and_texts_as_the_library(spark, library, pairs):
    texts = [*odd_texts(), None]
    rows = spark.createDataFrame([(n, t, b"clash") for n, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    found = decode_tokens(encode_texts(rows, vocabulary_file(), ["doc_id"]), vocabulary_file()).collect()
    assert len(found) == len(texts)
    both = encode_texts(rows, vocabulary_file(), ["doc_id"], decode=True).collect()
    assert sorted(both) == sorted(found)
    for row in found:
        ids = library_ids(library, texts[row.doc_id] or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_every_code_point_is_cut_like_the_library(library, pairs):
    """Each character between a letter, a digit and a sign shows its class."""
    points = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 20000):
        texts = [f"a{c}a 1{c}1 .{c}. {c} {c}" for c in points[start : start + 20000]]
        theirs = library.encode_batch(texts, add_special_tokens=False)
        wrong = [t for t, e in zip(texts, theirs, strict=True) if np.frombuffer(pairs.encode(t), "<u4").tolist() != e.ids]
        assert not wrong, (len(wrong), [hex(ord(t[1])) for t in wrong[:20]])


def test_scan_and_heap_agree(pairs):
    rng = random.Random(4)
    for _ in range(500):
        piece = bytes(rng.choice(b"aabeinrst h\xc3\xa9") for _ in range(rng.randrange(1, 90)))
        assert pairs.merge_short(piece) == pairs.merge_long(piece)


def test_undecodable_ids_and_no_rows(spark, library, pairs):
    ids = library_ids(library, "日本")[:1]
    assert pairs.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary_file(), ["text"]).collect() == []
