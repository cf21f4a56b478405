"""Near copies by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into segments of two bits, and each segment is replaced by
its number of ones.  Changing one bit changes one of these counts by one, so the
Manhattan distance of two rows of counts never exceeds the number of differing
bits.  Fingerprints that may link are therefore neighbours on the grid of
counts.  They are found by a join on grid cells and then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.llm.components import connected_components
from quotegrid.llm.words import map_texts, slices, text_bytes
from quotegrid.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42

# The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555
# The segments of one half of a fingerprint, as the value of their lower bit.
STEPS = [1 << bit for bit in range(0, 32, 2)]

# Members of a crowded cell are compared in blocks of about this many.
BLOCK = 2000


def shingle_hashes(text: bytes) -> list[int]:
    """XXH64 of each run of four words, A-Z lower-cased; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return []
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends]
    return [hashed(joined[start : end - 1], HASH_SEED) for start, end in zip(starts, ends[SHINGLE_WORDS - 1 :] or ends[-1:], strict=False)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For texts with ``counts`` hashes each, the bits that over half of them set."""
    found = np.zeros(len(counts), np.uint64)
    some = counts > 0
    if some.any():
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        starts = (np.cumsum(counts) - counts)[some]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        found[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">u8").ravel()
    return found


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for first, last in slices(text_bytes(batch.column("text"))):
            texts = batch.column("text").slice(first, last - first).cast(pa.binary()).to_pylist()
            hashes = [shingle_hashes(text or b"") for text in texts]
            counts = np.array([len(h) for h in hashes])
            found.append(majority_bits(np.array([h for own in hashes for h in own], np.uint64), counts))
        fingerprints = pa.array(np.concatenate(found).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("id"), fingerprints], ["id", "fingerprint"])


def _cells(fingerprint: Column) -> Column:
    """Grid cells where a fingerprint meets all those it may link with.

    Of four differences, either at most two fall into the lower half or at most
    one into the upper half.  Points two steps apart have a point between them,
    so in the lower half each fingerprint takes its own point and all next to it.
    Points one step apart are even and odd, so in the upper half the even ones
    take their own point and the odd ones all next to it.
    """
    shifted = F.shiftrightunsigned(fingerprint, 1)
    twos = F.shiftleft(fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(LOW_BITS)), 1)
    counts = twos.bitwiseOR(fingerprint.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW_BITS)))
    steps = F.array(*[F.lit(step).cast("long") for step in STEPS])

    def next_to(point: Column) -> Column:
        up = F.filter(steps, lambda step: point.bitwiseAND(2 * step) == 0)
        down = F.filter(steps, lambda step: point.bitwiseAND(3 * step) != 0)
        return F.concat(F.transform(up, lambda step: point + step), F.transform(down, lambda step: point - step))

    lower, upper = counts.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(counts, 32)
    even = F.bit_count(F.shiftrightunsigned(fingerprint, 32)) % 2 == 0
    in_upper = F.when(even, F.array(upper)).otherwise(next_to(upper))
    return F.concat(F.array(lower), next_to(lower), F.transform(in_upper, lambda point: point + (1 << 32)))


def _close(left: Column | str, right: Column | str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= MOST_BITS


def fingerprint_components(distinct: DataFrame) -> DataFrame:
    """``(node, component)`` for distinct fingerprints that link with a smaller one.

    First, all members of a cell are compared with its smallest and its largest,
    which joins most copies of a text.  Then members of different components are
    compared with each other, those of a crowded cell in blocks.  Of these
    comparisons only the pairs of components that link become rows.
    """
    cells = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    hubs = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    hubs = hubs.filter("low <> high")
    near_low = (F.col("fingerprint") != F.col("low")) & _close("fingerprint", "low")
    near_high = (F.col("fingerprint") != F.col("high")) & _close("fingerprint", "high")
    links = cells.join(hubs, (cells["cell"] == hubs["cell"]) & (near_low | near_high))
    hub = F.explode(F.array(F.when(near_low, F.col("low")), F.when(near_high, F.col("high"))))
    links = links.select("fingerprint", hub.alias("hub")).filter("hub is not null").distinct()
    known = connected_components(links, "fingerprint", "hub")

    members = distinct.join(known.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    members = members.withColumn("cell", F.explode(_cells(F.col("fingerprint"))))
    crowds = members.groupBy("cell").agg(F.count("*").alias("members")).filter(F.col("members") > BLOCK)
    crowds = crowds.select("cell", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    members = members.join(crowds, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, all_blocks = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.sequence(F.lit(0), F.col("blocks") - 1)
    left = members.select("cell", own.alias("row"), F.explode(all_blocks).alias("column"), "fingerprint", "component")
    right = members.select(
        "cell", F.explode(all_blocks).alias("row"), own.alias("column"),
        F.col("fingerprint").alias("other"), F.col("component").alias("other_component"),
    )
    late = left.join(right, ["cell", "row", "column"])
    late = late.filter(F.col("component") < F.col("other_component")).filter(_close("fingerprint", "other"))
    late = late.select("component", F.col("other_component").alias("node")).distinct()
    return connected_components(known.select("component", "node").union(late), "component", "node")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits, directly or through others.

    A fingerprint bit is set if over half of the XXH64 hashes of the text's
    four-word shingles set it, repeated shingles included.  Words are runs of
    other characters than ASCII white space, with A-Z lower-cased.  A text with
    fewer words is one shingle; null and blank texts have the fingerprint zero
    and link like any other.

    Returns one row per input row: the id, ``fingerprint`` as 16 hexadecimal
    digits, and ``component_id``, the smallest id within reach, its own
    included.  Repeated rows stay.  Null ids stay and become a ``component_id``
    only where there is no other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows = map_texts(rows, _fingerprint, f"id {id_type}, fingerprint long").checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    component = fingerprint_components(distinct.select("fingerprint"))
    groups = distinct.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), digits, "component_id")


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
