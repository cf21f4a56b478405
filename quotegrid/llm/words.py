"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  In
UTF-8 those bytes never occur inside another character, so words are found on
the raw bytes of the column, without a Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Texts are hashed in slices of about this many bytes, which bounds the
# temporary arrays; a longer text makes a slice of its own.
SLICE_BYTES = 500_000

# Spark's own limits let thousands of texts travel at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]


class TextBytes(NamedTuple):
    """UTF-8 bytes of several texts and where each begins and ends."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One hash per word; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> TextBytes:
    """The bytes of a string column; a null counts as an empty text."""
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    _, offset_buffer, data_buffer = filled.buffers()
    if len(filled) == 0:
        return TextBytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    return TextBytes(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(texts: TextBytes, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``limit`` bytes each."""
    first, n = 0, len(texts.offsets) - 1
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def map_texts(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for rows with texts, in batches of about ``BATCH_BYTES``.

    This bounds what a batch takes in the executor and in its Python workers.
    The limit becomes a setting of the session, unless the session has its own.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def small_batches(batches: Iterator[pa.RecordBatch], column: int = -1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text in ``column``."""
    for batch in batches:
        for first, last in slices(text_bytes(batch.columns[column])):
            yield batch.slice(first, last - first)


def word_hashes(texts: TextBytes, first: int, last: int) -> Words:
    """64-bit hashes of the words of texts ``first`` to ``last``, A-Z lower-cased."""
    offsets = texts.offsets[first : last + 1]
    data, offsets = texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
    in_word = ~_IS_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = in_word[text_starts]
    bounds = np.searchsorted(np.flatnonzero(begins), offsets)
    at = np.flatnonzero(begins[in_word])
    if not len(at):
        return Words(np.zeros(0, np.uint64), bounds)
    values = _BYTE_VALUE[data[in_word]]
    lengths = np.diff(at, append=len(values))
    place = np.arange(len(values)) - np.repeat(at, lengths)
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    values *= np.multiply.accumulate(powers)[place]
    return Words(mix(np.add.reduceat(values, at) + lengths.astype(np.uint64)), bounds)


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two hashes, element by element."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right + _STEP)
