"""Distinct coins over any period, from one stored sketch per date.

Daily counts can't be added up, since a coin seen on several dates counts once.
Sketches can be merged: the history is read once, and every longer period is
then answered from a table with one small row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotegrid.schema import PARTITION_COLUMN

# 2^14 registers: a standard error below 1% in at most 16 KB a date.
SKETCH_BITS = 14


def daily_coin_sketches(history: DataFrame) -> DataFrame:
    """``updated_date, coins``: a sketch of the coin ids seen on each date."""
    dated = history.filter(F.col(PARTITION_COLUMN).isNotNull())
    # Sketches skip empty texts, so that each id gets a first character.
    seen = F.hll_sketch_agg(F.concat(F.lit("="), "id"), SKETCH_BITS)
    return dated.groupBy(PARTITION_COLUMN).agg(seen.alias("coins"))


def distinct_coins(sketches: DataFrame, first, last) -> DataFrame:
    """One row with the estimated number of coins seen from ``first`` to ``last``."""
    period = sketches.filter(F.col(PARTITION_COLUMN).between(first, last))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("coins")), F.lit(0)).alias("coins"))


def trailing_distinct_coins(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Per date, the coins of the ``days`` calendar days that end on it, and of all dates so far."""
    # One row per date, so one task can hold them all.
    calendar = Window.orderBy(F.unix_date(PARTITION_COLUMN))
    merged = F.hll_union_agg("coins")
    return sketches.select(
        PARTITION_COLUMN,
        F.hll_sketch_estimate(merged.over(calendar.rangeBetween(1 - days, 0))).alias(f"coins_{days}d"),
        F.hll_sketch_estimate(merged.over(calendar)).alias("coins_to_date"),
    )
