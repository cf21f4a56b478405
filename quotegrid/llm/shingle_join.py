"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Candidates come from partitioning the universe of
shingles: within a band of set sizes, a link bounds how many shingles two sets
may differ in, so with more segments than that, one segment must agree.  Each
set therefore publishes one signature per segment; where it is cheaper, a
segment also publishes its neighbourhood of one deletion, and then stands for
two segments because it still agrees after one difference.  Candidates are
verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotegrid.llm.components import connected_components
from quotegrid.llm.key_filter import with_match
from quotegrid.llm.words import TextBytes, map_texts, mix, pair_hash, slices, text_bytes, word_hashes
from quotegrid.sources.tables import read_table

BAND_GROWTH = 1.5

# Cost model of a signature: one row written, plus the rows it is expected to
# meet by chance.  Chance meetings fall with every shingle in the segment, and
# with every word that a shingle has beyond three.
CHANCE_MEETINGS = 3_000
CHANCE_PER_SHINGLE = 0.3
CHANCE_PER_WORD = 0.1

# Late comparisons take two blocks of about this many sets at a time, and
# this many shingles for each step of the matrix product.
BLOCK_SETS = 256
STRIP = 4096

# Groups of more sets than this are thinned out before any late comparison.
CROWD = 64

# Sketches count shingles in this many buckets, up to 255 in each.
BUCKETS = 256

# Keys of sets that a task remembers, so as not to publish equal sets again.
HELD_KEYS = 1_000_000


class Band(NamedTuple):
    """How sets of up to ``largest`` shingles publish their segments.

    The first ``deleting`` of the ``segments`` also publish one-deletion
    neighbourhoods.  ``slack`` is how many agreements may be between empty
    segments before those have to be published as well.
    """

    number: int
    largest: int
    segments: int
    deleting: int
    slack: int


def _signature_cost(shingles: float, width: int) -> float:
    return 1 + CHANCE_MEETINGS * CHANCE_PER_WORD ** (width - 3) * CHANCE_PER_SHINGLE**shingles


@lru_cache(maxsize=None)
def band(number: int, percent: int, width: int) -> Band:
    """The cheapest allocation of exact and one-deletion segments for a band."""
    largest = band_limit(number, percent)
    needed = largest * (100 - percent) // percent + 1
    typical = largest / BAND_GROWTH**0.5
    empty = needed * math.exp(-largest / BAND_GROWTH / needed)
    slack = 0 if needed <= 2 else 1 + math.floor(4 * empty)
    budget = needed + slack

    def cost(deleting: int) -> float:
        size = typical / (budget - deleting)
        exact = (budget - 2 * deleting) * _signature_cost(size, width)
        return exact + deleting * (size + 1) * _signature_cost(size - 1, width)

    deleting = min(range(budget // 2 + 1), key=cost)
    return Band(number, largest, budget - deleting, deleting, slack)


@lru_cache(maxsize=None)
def band_limit(number: int, percent: int) -> int:
    """Largest set size of a band; sets up to band 0's limit link only when equal."""
    limit = (percent - 1) // (100 - percent) if percent < 100 else 2**62
    for _ in range(number):
        limit = max(limit + 1, int(limit * BAND_GROWTH))
    return limit


def bands_of(size: int, percent: int, width: int) -> list[Band]:
    """The bands where a set meets its partners: its own, and lower ones they may be in."""
    number = 0
    while band_limit(number, percent) < size:
        number += 1
    smallest_partner = -(-size * percent // 100)
    found = []
    while number > 0 and band_limit(number, percent) >= smallest_partner:
        found.append(band(number, percent, width))
        number -= 1
    return found


def signatures(shingles: np.ndarray, percent: int, width: int = 3) -> np.ndarray:
    """Signatures of a set; sets that link and are not equal share at least one."""
    found = [np.zeros(0, np.uint64)]
    for number, _, segments, deleting, slack in bands_of(len(shingles), percent, width):
        place = (mix(shingles + np.uint64(number)) % np.uint64(segments)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        place, values = place[order], mix(shingles[order])
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        sums, used = np.add.reduceat(values, starts), place[starts]
        salt = mix((np.arange(segments, dtype=np.uint64) << np.uint64(16)) + np.uint64(number))
        found.append(mix(sums ^ salt[used]))
        sizes = np.diff(starts, append=len(values))
        if deleting:
            near = (place < deleting) & (np.repeat(sizes, sizes) > 1)
            rest = np.repeat(sums, sizes)[near] - values[near]
            found.append(mix(rest ^ salt[place[near]]))
        budget = 1 + (np.arange(segments) < deleting)
        reach = budget.copy()
        reach[used] = np.where(sizes == 1, budget[used] - 1, 0)
        if reach.sum() > slack:
            found.append(mix(salt[reach > 0]))
    return np.unique(np.concatenate(found))


def shingle_sets(texts: TextBytes, first: int, last: int, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a short text is one shingle."""
    hashes, bounds = word_hashes(texts, first, last)
    rolled = hashes
    for k in range(1, width):
        rolled = pair_hash(rolled[: len(hashes) - k], hashes[k:])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(rolled[start : end - width + 1])
        elif end > start:
            whole = np.uint64([end - start])
            for word in hashes[start:end]:
                whole = pair_hash(whole, word)
            yield whole
        else:
            yield hashes[:0]


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """Shingles per bucket; two sketches bound how many shingles their sets can share."""
    counts = np.bincount((shingles % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    return counts.astype(np.uint8).tobytes() if counts.max() <= 255 else b""


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, key and sketch of every text's shingle set; an empty set has no key."""
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        for first, last in slices(texts):
            sizes, keys, sketches = [], [], []
            for shingles in shingle_sets(texts, first, last, width):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                sketches.append(_sketch(shingles) if len(shingles) else None)
            part = batch.slice(first, last - first)
            columns = [part.column("id"), part.column("digest"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
            names = ["id", "digest", "n_shingles", "set_key", "sketch"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sketches, pa.binary())], names)


def _publish(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """``(set_key, signature)`` for every different set."""
    held: set[int] = set()
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        for first, last in slices(texts):
            keys, found = [], [np.zeros(0, np.uint64)]
            for shingles in shingle_sets(texts, first, last, width):
                key = _set_key(shingles) if len(shingles) else None
                if key is not None and key not in held:
                    held.add(key)
                    keys.append(key)
                    found.append(signatures(shingles, percent, width))
            if len(held) > HELD_KEYS:
                held = set()
            repeated = np.repeat(np.array(keys, np.int64), [len(own) for own in found[1:]])
            columns = [pa.array(repeated), pa.array(np.concatenate(found).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["set_key", "signature"])


def _similar(shared: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (left + right - shared)


def _may_link(one: bytes, size: int, others: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches leave room for a link; no link is ruled out."""
    shared = np.minimum(size, sizes)
    known = np.array([len(other) > 0 for other in others], bool) & (len(one) > 0)
    if known.any():
        counts = np.frombuffer(b"".join(o for o, k in zip(others, known, strict=True) if k), np.uint8).reshape(-1, BUCKETS)
        shared[known] = np.minimum(np.frombuffer(one, np.uint8), counts).sum(axis=1, dtype=np.int64)
    return _similar(shared, size, sizes, percent)


def _judge(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of each candidate pair."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("sketch", "n_shingles", "hub_sketch", "hub_shingles")), strict=True)
        likely = [bool(_may_link(a, n, [b], np.array([m]), percent)[0]) for a, n, b, m in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("hub"), batch.column("set_key"), pa.array(likely, pa.bool_())], ["hub", "set_key", "likely"]
        )


def _likely_in_block(table: pa.Table, percent: int) -> pa.Table:
    """The sets of a block that may link with one in another component, each once.

    The smaller of two counts is the number of levels that both reach, so the
    bounds of all pairs are a sum of products of 0/1 matrices.
    """
    table = table.take(np.unique(table["set_key"].to_numpy(), return_index=True)[1])
    sizes, components = table["n_shingles"].to_numpy(), table["component"].to_numpy()
    sketches = table["sketch"].to_pylist()
    unknown = np.array([not sketch for sketch in sketches], bool)
    counts = np.frombuffer(b"".join(sketch or bytes(BUCKETS) for sketch in sketches), np.uint8).reshape(-1, BUCKETS)
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for level in range(1, int(counts.max(initial=0)) + 1):
        reached = (counts >= level).astype(np.float32)
        shared += reached @ reached.T
    shared = np.where(unknown | unknown[:, None], np.minimum(sizes, sizes[:, None]), shared.astype(np.int64))
    likely = _similar(shared, sizes[:, None], sizes, percent) & (components[:, None] != components)
    return table.select(["hub", "row", "column", "set_key", "component"]).filter(pa.array(likely.any(axis=1)))


def _verify(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the whole sets of each candidate pair."""
    for batch in batches:
        hubs, hub_of = np.unique(batch.column("hub").to_numpy(), return_inverse=True)
        row_of = np.zeros(len(hubs), np.int64)
        row_of[hub_of] = np.arange(len(hub_of))
        texts = text_bytes(batch.column("hub_text").take(pa.array(row_of)))
        hub_sets = [s for cut in slices(texts) for s in shingle_sets(texts, *cut, width)]
        texts = text_bytes(batch.column("text"))
        members = (s for cut in slices(texts) for s in shingle_sets(texts, *cut, width))
        linked = []
        for own, hub in zip(members, hub_of.tolist(), strict=True):
            shared = len(np.intersect1d(own, hub_sets[hub], assume_unique=True))
            linked.append(bool(_similar(shared, len(own), len(hub_sets[hub]), percent)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("hub"), batch.column("set_key"), pa.array(linked, pa.bool_())],
            ["hub", "set_key", "linked"],
        )


def _list_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """``(set_key, component, shingle)`` for every shingle of every set."""
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        for first, last in slices(texts):
            sets = list(shingle_sets(texts, first, last, width))
            owner = pa.array(np.repeat(np.arange(first, last), [len(s) for s in sets]))
            columns = [batch.column("set_key").take(owner), batch.column("component").take(owner)]
            columns.append(pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["set_key", "component", "shingle"])


def _links_in_block(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between different components within one block of candidates.

    Sizes of all intersections come from products of 0/1 matrices, a strip of
    shingles at a time.  Of the links found, a spanning forest is returned.
    """
    table = table.combine_chunks()
    keys, components = table["set_key"].to_numpy(), table["component"].to_numpy()
    texts = text_bytes(table["text"].combine_chunks())
    sets = [s for cut in slices(texts) for s in shingle_sets(texts, *cut, width)]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    owner, column = owner[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for strip in range(0, int(common.sum()), STRIP):
        low, high = np.searchsorted(column, [strip, strip + STRIP])
        has = np.zeros((len(sets), STRIP), np.float32)
        has[owner[low:high], column[low:high] - strip] = 1
        shared += has @ has.T
    linked = _similar(shared.astype(np.int64), sizes[:, None], sizes[None, :], percent)
    linked &= components[:, None] != components[None, :]
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    forest = []
    for a, b in np.argwhere(np.triu(linked)).tolist():
        left, right = root(int(components[a])), root(int(components[b]))
        if left != right:
            joined[max(left, right)] = min(left, right)
            forest.append((int(keys[a]), int(keys[b])))
    return pa.table(
        {"hub": pa.array([a for a, _ in forest], pa.int64()), "set_key": pa.array([b for _, b in forest], pa.int64())}
    )


def _texts_of_sets(rows: DataFrame, described: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_key, text)``: one text for each wanted set."""
    chosen = described.join(wanted, "set_key", "left_semi").groupBy("set_key")
    chosen = chosen.agg(F.min(F.struct("id", "digest")).alias("row")).select("set_key", "row.*")
    chosen = chosen.checkpoint()
    rows = with_match(rows, F.col("digest"), chosen, "digest", "maybe").filter("maybe")
    same_row = rows["id"].eqNullSafe(chosen["id"]) & (rows["digest"] == chosen["digest"])
    found = rows.join(chosen, same_row).select("set_key", "text")
    return found.groupBy("set_key").agg(F.first("text").alias("text")).checkpoint()


def _links_to_hubs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(hub, set_key)`` whose sets link."""
    hub_texts = texts.select(F.col("set_key").alias("hub"), F.col("text").alias("hub_text"))
    compared = (
        pairs.join(texts, "set_key")
        .join(hub_texts, "hub")
        .mapInArrow(lambda batches: _verify(batches, width, percent), "hub long, set_key long, linked boolean")
        .checkpoint()
    )
    return compared.filter("linked").select("hub", "set_key")


def _open_groups(around: DataFrame) -> DataFrame:
    """Hubs whose sets lie in several components: their largest one, its sets and all sets."""
    sizes = around.groupBy("hub", "component").count().groupBy("hub")
    groups = sizes.agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("members"))
    groups = groups.filter(F.col("members") > F.col("main.count"))
    return groups.select("hub", F.col("main.component").alias("main"), F.col("main.count").alias("linked"), "members")


def _thin_out(crowds: DataFrame, texts: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Leave out the sets of large groups that can't link with another component.

    Takes ``(hub, set_key, component, n_shingles)`` and returns the sets that
    are left, and links that were found on the way.  The work grows with the
    groups' sets and shingles, not with their pairs.

    A set shares with a set elsewhere at most the shingles that occur in other
    components.  That bounds how large a partner may be; a group without one so
    small has no link for the set.  Before that, each group is compared with
    its most typical set, whose shingles occur in the most sets: the text that
    many near copies were made from links with copies that differ too much from
    each other.
    """
    sets = crowds.select("set_key", "component").distinct()
    shingles = map_texts(
        texts.join(sets, "set_key"),
        lambda batches: _list_shingles(batches, width),
        "set_key long, component long, shingle long",
    )
    same = Window.partitionBy("shingle")
    elsewhere = F.min("component").over(same) < F.max("component").over(same)
    shared = shingles.select("set_key", F.count("*").over(same).alias("owners"), elsewhere.alias("elsewhere"))
    shared = shared.filter("elsewhere").groupBy("set_key")
    shared = shared.agg(F.count("*").alias("shared"), F.sum("owners").alias("owners"))
    crowds = crowds.join(shared, "set_key").filter(100 * F.col("shared") >= percent * F.col("n_shingles")).checkpoint()

    typical = F.max(F.struct(F.col("owners") / F.col("n_shingles"), "set_key", "component"))
    centres = crowds.groupBy("hub").agg(typical.alias("centre"))
    pairs = crowds.join(centres, "hub").filter("component <> centre.component")
    links = _links_to_hubs(pairs.select(F.col("centre.set_key").alias("hub"), "set_key").distinct(), texts, width, percent)

    known = crowds.select(F.col("component").alias("hub"), "set_key").distinct()
    component = connected_components(known.union(links), "hub", "set_key").withColumnRenamed("node", "set_key")
    smallest = crowds.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    has_partner = (100 + percent) * F.col("shared") >= percent * (F.col("n_shingles") + F.col("smallest"))
    left = crowds.drop("component").join(smallest, "hub").filter(has_partner)
    left = left.join(component, "set_key", "left")
    return left.select("hub", "set_key", F.coalesce("component", "set_key").alias("component")), links


def _in_blocks(around: DataFrame) -> DataFrame:
    """Place the sets of every open group in blocks where all that may link meet."""
    outside = F.col("members") - F.col("linked")
    groups = _open_groups(around).select(
        "hub",
        "main",
        F.ceil(outside / BLOCK_SETS).alias("rows"),
        F.ceil(F.col("members") / BLOCK_SETS).alias("columns"),
    )
    members, number = around.join(groups, "hub"), F.xxhash64("set_key")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    # Sets outside the hub's largest component meet all its sets; the others needn't meet.
    outside = members.filter("component <> main").select(
        "hub", F.pmod(number, F.col("rows")).alias("row"), every("columns").alias("column"), "set_key", "component"
    )
    return members.select(
        "hub", every("rows").alias("row"), F.pmod(number, F.col("columns")).alias("column"), "set_key", "component"
    ).union(outside)


def shingle_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents link when their sets of distinct ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100.  Words are runs of
    other characters than ASCII white space, with A-Z lower-cased.  A text with
    fewer words is one shingle; a null or blank text has none and links with
    nothing.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links reach from the row, its own included.  Other
    columns of ``docs`` are ignored.  Rows that repeat are in one component.
    Null ids are kept and never become a ``component_id`` unless nothing else
    is in reach.

    Equal sets count as one set from the start.  Each signature's smallest set
    is a hub that its other sets are compared with.  Only where sets around a
    hub still lie in different components are they compared with each other,
    in blocks of bounded size, so no pair of documents is ever a row.  Large
    groups first lose the sets whose shared shingles are too few for a link.
    Texts travel only for those groups and for sets whose sketches leave room
    for a link.  Sets are compared as 64-bit shingle hashes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    described = map_texts(
        rows,
        lambda batches: _describe(batches, width),
        f"id {id_type}, digest long, n_shingles long, set_key long, sketch binary",
    ).checkpoint()

    # One shuffle finds the hubs and the sets around them.  A signature's rows are
    # two numbers each; however many there are, they pass through a buffer that spills.
    published = map_texts(rows, lambda batches: _publish(batches, width, percent), "set_key long, signature long")
    smallest = F.min("set_key").over(Window.partitionBy("signature").orderBy("set_key"))
    candidates = published.select("set_key", smallest.alias("hub")).filter("set_key <> hub")
    candidates = candidates.select("hub", "set_key").distinct().checkpoint()

    sketches = described.filter("set_key is not null").groupBy("set_key")
    sketches = sketches.agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    hub_sketches = sketches.toDF("hub", "hub_shingles", "hub_sketch")
    judged = (
        candidates.join(sketches, "set_key")
        .join(hub_sketches, "hub")
        .mapInArrow(lambda batches: _judge(batches, percent), "hub long, set_key long, likely boolean")
        .checkpoint()
    )

    likely = judged.filter("likely").select("hub", "set_key")
    texts = _texts_of_sets(rows, described, likely.select("set_key").union(likely.select("hub")).distinct())
    first_links = _links_to_hubs(likely, texts, width, percent)
    component = connected_components(first_links, "hub", "set_key")

    around = judged.join(component.withColumnRenamed("node", "set_key"), "set_key", "left")
    around = around.select("hub", "set_key", F.coalesce("component", "set_key").alias("component"))
    around = around.join(_open_groups(around).select("hub", "members"), "hub").checkpoint()
    crowds = around.filter(F.col("members") > CROWD).join(sketches.select("set_key", "n_shingles"), "set_key")
    crowds = crowds.drop("members").checkpoint()
    around = around.filter(F.col("members") <= CROWD).drop("members")
    known = component.select(F.col("component").alias("hub"), F.col("node").alias("set_key"))
    if not crowds.isEmpty():
        texts = _texts_of_sets(rows, described, crowds.select("set_key").distinct())
        left, links = _thin_out(crowds, texts, width, percent)
        around, known = around.union(left), known.union(links)

    place = "hub long, row long, column long, set_key long, component long"
    members = _in_blocks(around.checkpoint()).join(sketches, "set_key").groupBy("hub", "row", "column")
    members = members.applyInArrow(lambda table: _likely_in_block(table, percent), place).checkpoint()
    late_links = (
        members.join(_texts_of_sets(rows, described, members.select("set_key").distinct()), "set_key")
        .groupBy("hub", "row", "column")
        .applyInArrow(lambda table: _links_in_block(table, width, percent), "hub long, set_key long")
    )
    component = connected_components(known.union(late_links), "hub", "set_key")

    sets = described.filter("set_key is not null").groupBy("set_key").agg(F.min("id").alias("least"))
    sets = sets.join(component.withColumnRenamed("node", "set_key"), "set_key", "left")
    sets = sets.select("set_key", "least", F.coalesce("component", "set_key").alias("component"))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    sets = sets.join(least, "component").select("set_key", "component_id")
    with_words = described.filter("set_key is not null").join(sets, "set_key")
    without = described.filter("set_key is null").withColumn("component_id", F.col("id"))
    result = [F.col("id").alias(id_col), "n_shingles", "component_id"]
    return with_words.select(*result).union(without.select(*result))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the corpus by three-word shingles at a similarity of 0.9."""
    return shingle_components(read_table(spark, data_dir, "documents"))
