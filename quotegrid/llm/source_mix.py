"""Mix sources to target weights by thresholds on a hash.

Each document has a fixed pseudo-random place between 0 and 1.  A source that
should give a share of its words takes the documents below a threshold, so a
larger budget takes everything a smaller one does.  The threshold is read off
a histogram of words by place; only the bucket it falls into is refined, and
documents are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotegrid.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# A place has 60 bits; each histogram splits a bucket by the next 10.
PLACE_BITS = 60
BUCKET_BITS = 10
HISTOGRAMS = 4

# Up to so many sources, their thresholds are sent to all tasks.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Add ``target``: the words each source should give.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources by them.  None gives more than ``most_repeats``
    times its own; what it can't give goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    # Sources reach their limits in order of limit per weight: one is at its
    # limit if an even share of what is left by those before it exceeds it.
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sizes = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", left / F.sum("weight").over(rest))
    full = F.col("level") * F.col("weight") >= F.col("limit")
    # Past the first source with room, ``level`` only falls.
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("limit")).otherwise(level * F.col("weight"))
    return sizes.withColumn("target", target).drop("weight", "limit", "level")


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def _thresholds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``repeats`` and ``threshold``: whole passes, and where the last one ends."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = targets.withColumn("repeats", repeats.cast("long"))
    bounds = bounds.withColumn("open", F.col("target") - F.col("repeats") * F.col("source_size"))
    bounds = bounds.withColumn("bucket", F.lit(0).cast("long")).checkpoint()
    for level in range(1, HISTOGRAMS + 1):
        shift = PLACE_BITS - level * BUCKET_BITS
        known = bounds.select("source", F.col("bucket").alias("parent"))
        in_parent = F.shiftright(placed["place"], shift + BUCKET_BITS) == known["parent"]
        inside = placed.join(known, _same_source(placed, known) & in_parent).select(
            placed["source"], F.shiftright("place", shift).alias("bucket"), "size"
        )
        words = inside.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        up_to = Window.partitionBy("source").orderBy("bucket")
        words = words.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        # The first bucket always begins within the budget; the last that does is split next.
        words = words.withColumnRenamed("source", "in_source")
        reached = words.join(bounds.select("source", "open"), F.col("in_source").eqNullSafe(F.col("source")))
        reached = reached.filter("before <= open").groupBy("in_source").agg(
            F.max(F.struct("bucket", "before", "words")).alias("edge")
        )
        bounds = bounds.join(reached, bounds["source"].eqNullSafe(reached["in_source"])).select(
            "source", "source_size", "target", "repeats",
            (F.col("open") - F.col("edge.before")).alias("open"), "edge.bucket", "edge.words",
        ).checkpoint()
    nearer_with = (F.col("open") * 2 >= F.col("words")).cast("long")
    last_shift = PLACE_BITS - HISTOGRAMS * BUCKET_BITS
    return bounds.withColumn("threshold", F.shiftleft(F.col("bucket") + nearer_with, last_shift))


def _place(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - PLACE_BITS)


def _copies(most_repeats: int) -> Column:
    taken = F.col("repeats") + (F.col("place") < F.col("threshold")).cast("long")
    return F.least(taken, F.lit(most_repeats)).cast("int")


def _plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[int], most_repeats: int):
    """Narrow rows with size and place, and what each source gives."""
    placed = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(id_col, text_col).alias("place"),
    ).checkpoint()
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    bounds = _thresholds(placed, source_targets(sizes, weights, most_repeats))
    return placed, bounds.withColumnRenamed("source", "of")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    most_repeats: int = 3,
) -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    Returns the id, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target``, ``copies`` (times the document is taken) and
    ``taken`` (``size * copies``) for every row.  A null source is a source of
    its own.  The place depends on id and text alone, so reruns agree and
    rows that repeat are taken alike.  Other columns are ignored.
    """
    placed, bounds = _plan(docs, id_col, text_col, source_col, weights, most_repeats)
    mixed = placed.join(bounds, placed["source"].eqNullSafe(bounds["of"]))
    return mixed.withColumn("copies", _copies(most_repeats)).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def take_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    most_repeats: int = 3,
) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, with their columns.

    Rows only meet what their source gives, so texts aren't shuffled unless
    there are very many sources.
    """
    _, bounds = _plan(docs, id_col, text_col, source_col, weights, most_repeats)
    bounds = bounds.select(F.struct("of", "repeats", "threshold").alias("mix"))
    if bounds.count() <= BROADCAST_SOURCES:
        bounds = F.broadcast(bounds)
    rows = docs.select(F.struct("*").alias("doc"), _place(id_col, text_col).alias("place"))
    mixed = rows.join(bounds, F.col("doc").getField(source_col).eqNullSafe(F.col("mix.of")))
    mixed = mixed.select("doc", "place", "mix.repeats", "mix.threshold")
    again = F.explode(F.array_repeat(F.lit(0), _copies(most_repeats)))
    return mixed.select("doc", again.alias("copy")).select("doc.*")


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
