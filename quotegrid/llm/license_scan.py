"""Find licenses and license notices in texts, also reworded or cut ones.

Notices and whole licenses are cut into overlapping word n-grams whose hashes are winnowed to a
few fingerprints and kept in an inverted index.  Fingerprints of a text that
the index knows propose a notice and where it would begin.  A banded alignment
of the notice's words with the text's then tells how much of it is there.  The
work grows in step with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotegrid.llm.words import map_texts, mix, pair_hash, slices, small_batches, text_bytes
from quotegrid.sources.tables import read_table

_PERMITTED = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu(name: str, version: str, date: str) -> list[str]:
    """Notices of a GNU license, and the title of its text."""
    return [
        f"licensed under the GNU {name} Public License, version {version}",
        f"licensed under the GNU {name} Public License v{version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version",
        f"GNU {name} Public License Version {version}, {date}",
    ]


def _creative_commons() -> dict[str, list[str]]:
    variants = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-No",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-No",
    }
    return {
        f"CC-{short}-{version}": [
            f"Licensed under CC {short} {version}",
            f"licensed under a Creative Commons {name}{ending if short.endswith('ND') else ''} {version} {scope} License",
        ]
        for short, name in variants.items()
        for version, scope, ending in (("3.0", "Unported", "Derivs"), ("4.0", "International", "Derivatives"))
    }


# Notices by license, as projects print them, and the whole texts of short licenses.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD-2-Clause": [_PERMITTED + _AS_IS],
    "BSD-3-Clause": [_PERMITTED + _NO_ENDORSEMENT + _AS_IS],
    "BSD": [
        "Licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    **_creative_commons(),
    "proprietary": ["All rights reserved"],
}

# Whole licenses, one file each, named as the license.
LICENSE_FOLDER = Path(__file__).parent / "licenses"

# "All rights reserved" this few words before a license belongs to its copyright line.
COPYRIGHT_LINE = 12

# Words that tell licenses, variants and versions apart.  A text has to have
# the same ones as a notice; versions count only if the notice names one.
NAMES = "apache mit bsd isc mozilla lesser library affero nc sa nd noncommercial sharealike noderivatives noderivs"
VERSIONS = "0 1 2 3 4 5 v1 v2 v3 v4"

GRAM = 3
# Of every WINDOW neighbouring n-grams, the one with the smallest hash is kept.
WINDOW = 3
# Insertions or deletions that an alignment may run up, and the coverage needed.
BAND = 6
LEAST_COVERAGE = 0.8

# From this many words on, a notice is told from others by its title, may shift by
# a share of its length, and needs a share of its words among a text's fingerprints.
LONG, TITLE, LONG_BAND, LONG_HITS = 400, 10, 0.02, 0.05

# Bits for a place within a notice; an alignment packs three such numbers into one.
FIELD = 20

# Bounds the memory that alignments take in a text with many notices.
WORDS_AT_ONCE = 1_000_000

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(0x80, 256), *(b for b in range(128) if chr(b).isalnum())]] = True
_FOLDED = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]


class Notice(NamedTuple):
    license: str
    words: np.ndarray


def plain_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and byte ranges of runs of letters and digits, A-Z lower-cased."""
    inside = _WORD_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    starts, at = np.flatnonzero(begins), np.flatnonzero(begins[inside])
    if not len(at):
        return np.zeros(0, np.uint64), starts, starts
    chars = data[inside]
    length = np.diff(at, append=len(chars))
    place = (np.arange(len(chars)) - np.repeat(at, length)).astype(np.uint64)
    hashes = np.add.reduceat(_FOLDED[chars] * (2 * place + np.uint64(1)), at)
    return mix(hashes + length.astype(np.uint64)), starts, starts + length


def grams(words: np.ndarray) -> np.ndarray:
    rolled = words
    for k in range(1, GRAM):
        rolled = pair_hash(rolled[: len(words) - k], words[k:])
    return rolled


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash (the last of equals) in each window; all, if there is no full one."""
    if len(hashes) < WINDOW:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows[:, ::-1].argmin(axis=1))


def _hashes(text: str) -> np.ndarray:
    return plain_words(np.frombuffer(text.encode(), np.uint8), np.zeros(1, np.int64))[0]


def whole_licenses(folder: Path = LICENSE_FOLDER) -> dict[str, list[str]]:
    return {file.stem: [file.read_text(encoding="utf-8")] for file in sorted(folder.glob("*.txt"))}


class Index:
    """Notices and where each of their fingerprints occurs, in order of fingerprints."""

    def __init__(self, *notices: dict[str, list[str]]):
        self.names, self.versions = _hashes(NAMES), _hashes(VERSIONS)
        self.notices = [Notice(name, _hashes(text)) for group in notices for name, texts in group.items() for text in texts]
        hashes = [grams(notice.words) for notice in self.notices]
        places = [winnow(own) for own in hashes]
        found = np.concatenate([own[at] for own, at in zip(hashes, places, strict=True)])
        order = np.argsort(found, kind="stable")
        self.grams, self.places = found[order], np.concatenate(places)[order]
        self.owners = np.repeat(np.arange(len(places)), [len(at) for at in places])[order]
        sizes = np.array([len(notice.words) for notice in self.notices])
        # Beginnings this close count as one.
        self.steps = np.array([band_of(notice.words) // 2 + 1 for notice in self.notices])
        self.least_hits = np.where(sizes < LONG, 1, LONG_HITS * sizes)

    def same_terms(self, notice: np.ndarray, words: np.ndarray) -> bool:
        """Whether ``words`` name the same license, variant and version as ``notice``."""
        if len(notice) >= LONG:
            notice, words = notice[:TITLE], words[:TITLE]
        telling = self.names
        if np.isin(notice, self.versions).any():
            telling = np.concatenate([self.names, self.versions])
        return np.array_equal(notice[np.isin(notice, telling)], words[np.isin(words, telling)])

    def candidates(self, words: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Notices and words they may begin at, as many as are aligned at once."""
        hashes = grams(words)
        low = np.searchsorted(self.grams, hashes)
        known = np.flatnonzero(self.grams[np.minimum(low, len(self.grams) - 1)] == hashes)
        if not len(known):
            return []
        low, high = low[known], np.searchsorted(self.grams, hashes[known], "right")
        times = high - low
        entries = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        owners, starts = self.owners[entries], np.repeat(known, times) - self.places[entries]
        spans = np.stack([owners, starts // self.steps[owners]])
        (owners, _), first, hits = np.unique(spans, axis=1, return_index=True, return_counts=True)
        enough = hits >= self.least_hits[owners]
        owners, starts = owners[enough], starts[first[enough]]
        found = []
        for owner in np.unique(owners).tolist():
            own = starts[owners == owner]
            at_once = 1 + WORDS_AT_ONCE // len(self.notices[owner].words)
            found += [(owner, own[at : at + at_once]) for at in range(0, len(own), at_once)]
        return found


def band_of(notice: np.ndarray) -> int:
    """Short notices have a narrower band, so that one beside another is told apart."""
    return max(min(BAND, len(notice) // 3), int(LONG_BAND * len(notice)))


def align(notice: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per start, most words of ``notice`` found in order near it, and their first and last place.

    Only paths within the notice's band around the diagonal count.  All starts
    advance together, a word of the notice at a time.
    """
    width = 2 * band_of(notice) + 1
    places = starts[:, None] - width // 2 + np.arange(len(notice) + width - 1)
    near = words[np.clip(places, 0, len(words) - 1)]
    inside = (places >= 0) & (places < len(words))
    # Most matches win, then the latest first and the earliest last one.  A single
    # number holds all three, so that the greatest is the best.
    one, field = 1 << 2 * FIELD, (1 << FIELD) - 1
    best = np.zeros((len(starts), width), np.int64)
    for n, word in enumerate(notice):
        at = np.arange(n, n + width)
        longer = np.where(best == 0, at << FIELD, best & ~field) + one + field - at
        equal = (near[:, n : n + width] == word) & inside[:, n : n + width]
        row = np.where(equal, longer, best)
        row[:, :-1] = np.maximum(row[:, :-1], best[:, 1:])
        best = np.maximum.accumulate(row, axis=1)
    best = best.max(axis=1)
    begin = starts - width // 2
    return np.stack([best >> 2 * FIELD, begin + (best >> FIELD & field), begin + field - (best & field)], axis=1)


def scan_words(words: np.ndarray, index: Index) -> list[tuple[str, int, int, float]]:
    """Best matches that don't overlap: license, first and last word, coverage."""
    found = set()
    for number, starts in index.candidates(words):
        license_, notice = index.notices[number]
        for matched, first, last in np.unique(align(notice, words, starts), axis=0).tolist():
            if matched >= LEAST_COVERAGE * len(notice) and index.same_terms(notice, words[first : last + 1]):
                if len(notice) >= LONG:
                    # Common words around a license that lacks its end aren't part of it.
                    whole = np.flatnonzero(np.isin(grams(words[first : last + 1]), grams(notice)))
                    first, last = first + int(whole[0]), first + int(whole[-1]) + GRAM - 1
                found.add((-matched * matched / len(notice), first, license_, last, matched / len(notice)))
    kept, free = [], np.ones(len(words) if found else 0, bool)
    for _, first, license_, last, coverage in sorted(found):
        if free[first : last + 1].all():
            free[first : last + 1] = False
            kept.append((license_, first, last, coverage))
    kept.sort(key=lambda match: match[1])
    return [
        match
        for match, (following, begin, *_) in zip(kept, [*kept[1:], ("proprietary", 0)])
        if match[0] != "proprietary" or following == "proprietary" or begin - match[2] > COPYRIGHT_LINE
    ]


def _scan(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([
        ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64()),
    ]))
    for batch in small_batches(batches):
        texts, matches = text_bytes(batch.columns[-1]), []
        for first, last in slices(texts):
            base = texts.offsets[first]
            data, edges = texts.data[base : texts.offsets[last]], texts.offsets[first : last + 1] - base
            words, starts, ends = plain_words(data, edges)
            bounds = np.searchsorted(starts, edges)
            # Code points before each byte.
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for row in range(last - first):
                low, high = bounds[row], bounds[row + 1]
                own = []
                for license_, begin, end, coverage in scan_words(words[low:high], index) if high - low >= GRAM else ():
                    span = points[[starts[low + begin], ends[low + end]]] - points[edges[row]]
                    own.append({"license": license_, "start": span[0], "end": span[1], "coverage": coverage})
                matches.append(own)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(matches, kind)], [*batch.schema.names[:-1], "licenses"])


def find_licenses(
    docs: DataFrame, keep: list[str], text_col: str = "text", notices: dict[str, list[str]] | None = None
) -> DataFrame:
    """``keep`` plus ``licenses``: license, start, end (code points) and coverage of each notice found.

    Without ``notices`` of your own, these are ``NOTICES`` and the whole licenses
    in ``LICENSE_FOLDER``.  Notices have at least three words.  Every n-gram of a
    text is looked up, so a notice is found wherever one of its fingerprints is
    left whole; a whole license needs a twentieth of its words.  Matches of one
    text don't overlap; the one that covers most is kept.  A null text has none,
    and repeated rows get the same answer.
    """
    index = Index(notices) if notices else Index(NOTICES, whole_licenses())
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    found = T.StructType.fromDDL("licenses array<struct<license:string,start:int,end:int,coverage:double>>")
    schema = T.StructType([*rows.schema[:-1].fields, *found.fields])
    return map_texts(rows, partial(_scan, index=index), schema)


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with spans and coverage."""
    found = find_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
