"""Distributed ``RANK``: ties share a rank and leave a gap.

``F.rank().over(Window.orderBy(...))`` without a partition key moves every
row into one task.  That is fine for a few thousand assets and fatal for a
table that grows with the data.  :func:`with_rank` computes the same value,
``1 + number of rows (in the same partition group) with a strictly better
value``, with work spread over the cluster:

1. Count rows per distinct value (map-side combined, so a value that a third
   of all rows share collapses to one row per map task).
2. Cut the distinct values into ``buckets`` value ranges (by default one
   per shuffle partition, at most 64) on approximate quantiles, which one
   small global aggregate computes.  Its result is a single row (the
   boundary array), attached to every distinct value by a one-row broadcast
   join.  A value's bucket is found by binary search, written as a tree of
   ``CASE`` expressions, so it stays in codegen.
3. Within each (group, bucket) a window over the distinct values sums the
   counts of better values; each window task holds about
   ``distinct values / buckets`` rows.
4. Bucket totals (at most ``buckets`` rows per group) give each bucket's
   offset: the number of rows in better buckets.
5. The rank table (one row per distinct value) is joined back on the value;
   adaptive execution broadcasts it when small and splits skewed keys
   otherwise.

The boundaries only decide *where* work runs, never the result, so the
approximation of the quantiles cannot change a rank.  NULL values rank after
all non-NULL values of their group, as in ``ORDER BY ... NULLS LAST``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotegrid.operators.joins import null_safe_join

# Bucket count: the session's shuffle parallelism, within these bounds.  The
# bucket search costs some tens of comparisons per distinct value.
MIN_BUCKETS = 2
MAX_BUCKETS = 4096
TREE_LEAVES = 64
_QUANTILE_ACCURACY = 10000


def default_buckets(df: DataFrame) -> int:
    """Buckets for a distributed rank: one per shuffle partition, bounded."""
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        parts = 200
    return max(MIN_BUCKETS, min(MAX_BUCKETS, parts))


def _bucket_of(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Number of boundaries strictly below ``value``.

    ``bounds`` is an ascending array of ``n_bounds`` elements.  A CASE tree
    searches every ``step``-th boundary by bisection, at most ``TREE_LEAVES`` of
    them so that it stays small enough to compile; the few boundaries after the
    one it finds are counted.
    """
    step = -(-n_bounds // TREE_LEAVES)

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(
            F.element_at(bounds, (mid + 1) * step) < value, search(mid + 1, hi)
        ).otherwise(search(lo, mid))

    if step == 1:
        return search(0, n_bounds)
    passed = search(0, n_bounds // step) * step
    return passed + F.size(F.filter(F.slice(bounds, passed + 1, F.lit(step)), lambda b: b < value))


def rank_table(
    df: DataFrame,
    value: str,
    rank_col: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """One row per distinct (``partition_by``, ``value``) with its rank."""
    groups = list(partition_by)
    if buckets is None:
        buckets = default_buckets(df)
    v = F.col(value)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))

    n_bounds = max(int(buckets) - 1, 0)
    if n_bounds:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = counts.agg(
            F.array_sort(
                F.percentile_approx(value, fractions, _QUANTILE_ACCURACY)
            ).alias("__bounds")
        )
        null_bucket = F.lit(0 if descending else n_bounds)
        keyed = counts.crossJoin(F.broadcast(bounds)).withColumn(
            "__bucket",
            F.when(v.isNull(), null_bucket).otherwise(
                F.coalesce(_bucket_of(v, F.col("__bounds"), n_bounds), F.lit(0))
            ),
        ).drop("__bounds")
    else:
        keyed = counts.withColumn("__bucket", F.lit(0))

    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    ahead_w = (
        Window.partitionBy(*groups, "__bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = keyed.withColumn(
        "__ahead", F.coalesce(F.sum("__n").over(ahead_w), F.lit(0))
    )

    totals = keyed.groupBy(*groups, "__bucket").agg(F.sum("__n").alias("__bn"))
    bucket_order = F.col("__bucket").desc() if descending else F.col("__bucket").asc()
    offset_w = (
        Window.partitionBy(*groups)
        .orderBy(bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        "__off", F.coalesce(F.sum("__bn").over(offset_w), F.lit(0))
    ).drop("__bn")

    ranked = null_safe_join(keyed, offsets, groups + ["__bucket"])
    return ranked.select(
        *groups,
        value,
        (F.lit(1) + F.col("__off") + F.col("__ahead")).cast("int").alias(rank_col),
    )


def with_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """``df`` plus ``rank_col`` = 1 + rows of its group with a better ``value``.

    Equivalent to ``F.rank().over(Window.partitionBy(*partition_by)
    .orderBy(value DESC NULLS LAST))`` (``ASC NULLS LAST`` when
    ``descending`` is false), computed without a single-task window.
    """
    ranks = rank_table(df, value, rank_col, partition_by, descending, buckets)
    return null_safe_join(df, ranks, list(partition_by) + [value])
