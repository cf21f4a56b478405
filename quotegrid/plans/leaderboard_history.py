"""The leaderboard as it stood after each date.

A naive plan replicates every row once per later date (rows x dates).
Instead, each asset's metrics are first reduced to one partial per
(asset, date) (sums, counts and the day's peak), then accumulated over
dates with a running window per asset, which holds at most one row per
calendar day.  The (asset, as-of date) grid is the output itself: each
asset from its first date to the last date of the history.  Ranks are
distributed within each as-of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotegrid.functions.numeric import exact_mean_half_up, exact_sum, volume_cap_ratio
from quotegrid.operators.metrics import RATIO_PLACES, PRICE_PLACES, leaderboard_from_metrics
from quotegrid.operators.trends import INDEX_START, daily_values
from quotegrid.schema import PARTITION_COLUMN


def leaderboard_history(history: DataFrame, key: str = "name") -> DataFrame:
    """One leaderboard per distinct date d over rows dated on or before d."""
    dated = history.filter(F.col(PARTITION_COLUMN).isNotNull())
    ratio = volume_cap_ratio("total_volume", "market_cap", RATIO_PLACES)
    qualifies = (F.col("total_volume") != 0) & (F.col("market_cap") != 0)
    daily = dated.groupBy(key, PARTITION_COLUMN).agg(
        F.sum(F.col("market_cap").cast("decimal(38,0)")).alias("cap_sum"),
        F.count("market_cap").alias("cap_n"),
        exact_sum("current_price").alias("price_sum"),
        F.count("current_price").alias("price_n"),
        F.max(F.when(qualifies, F.struct(ratio.alias("r"), F.col("total_volume").alias("v")))).alias("peak"),
    )
    # Calendar-bounded: one row per distinct date.
    dates = F.broadcast(
        dated.select(F.col(PARTITION_COLUMN).alias("as_of_date")).distinct()
    )
    first_seen = daily.groupBy(key).agg(F.min(PARTITION_COLUMN).alias("__first"))
    grid = first_seen.join(dates, F.col("as_of_date") >= F.col("__first")).drop("__first")
    joined = grid.alias("g").join(
        daily.alias("d"),
        F.col(f"g.{key}").eqNullSafe(F.col(f"d.{key}"))
        & (F.col("g.as_of_date") == F.col(f"d.{PARTITION_COLUMN}")),
        "left",
    ).select(
        F.col(f"g.{key}").alias(key),
        F.col("g.as_of_date").alias("as_of_date"),
        "d.cap_sum",
        "d.cap_n",
        "d.price_sum",
        "d.price_n",
        "d.peak",
    )
    running = (
        Window.partitionBy(key)
        .orderBy("as_of_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    acc = joined.select(
        key,
        "as_of_date",
        F.sum("cap_sum").over(running).alias("cap_sum"),
        F.sum("cap_n").over(running).alias("cap_n"),
        F.sum("price_sum").over(running).alias("price_sum"),
        F.sum("price_n").over(running).alias("price_n"),
        F.max("peak").over(running).alias("peak"),
    )
    metrics = acc.select(
        key,
        "as_of_date",
        F.try_divide(F.col("cap_sum").cast("double"), F.col("cap_n").cast("double")).alias(
            "avg_market_cap"
        ),
        exact_mean_half_up("price_sum", "price_n", PRICE_PLACES).alias("average_price"),
        F.col("peak.r").alias("vol_market_ratio"),
        F.col("peak.v").alias("total_volume"),
    )
    return leaderboard_from_metrics(metrics, key, partition_by=["as_of_date"])


def leaderboard_backtest(history: DataFrame, top: int = 5) -> DataFrame:
    """Per date, how coins did since the date before: the then best ``top``, and all ranked ones.

    A coin's price at a date is that of its newest row so far.  Growth is the mean
    of the coins' price ratios, null where no coin had a price other than 0; the
    two values chain it from 100.  Nothing in a row depends on later dates.
    """
    by_coin = Window.partitionBy("id").orderBy(PARTITION_COLUMN)
    dates = history.select(PARTITION_COLUMN).dropna().distinct()
    # One row per date, so one task can hold them all.
    calendar = Window.orderBy(PARTITION_COLUMN)
    steps = dates.withColumn("next_date", F.lead(PARTITION_COLUMN).over(calendar))
    closes = daily_values(history, "current_price").withColumn("close", F.struct("value")).drop("value")
    first_seen = closes.groupBy("id").agg(F.min(PARTITION_COLUMN).alias("first"))
    grid = first_seen.join(F.broadcast(steps), F.col(PARTITION_COLUMN) >= F.col("first")).drop("first")
    known = grid.join(closes, ["id", PARTITION_COLUMN], "left").withColumn(
        "value", F.last("close", ignorenulls=True).over(by_coin)["value"]
    )
    moves = known.withColumn("next_value", F.lead("value").over(by_coin)).filter("next_date is not null and value <> 0")
    board = leaderboard_history(history, "id").select(
        "id", F.col("as_of_date").alias(PARTITION_COLUMN), (F.col("top_performing_rank") <= top).alias("is_top")
    )
    growth = F.col("next_value") / F.col("value")
    grown = moves.join(board, ["id", PARTITION_COLUMN]).groupBy(F.col("next_date").alias(PARTITION_COLUMN)).agg(
        F.count_if("is_top").alias("top_coins"),
        F.avg(F.when(F.col("is_top"), growth)).alias("top_growth"),
        F.avg(growth).alias("all_growth"),
    )

    def chained(growth_column: str):
        return F.lit(INDEX_START) * F.product(F.coalesce(growth_column, F.lit(1.0))).over(calendar)

    return dates.join(grown, PARTITION_COLUMN, "left").select(
        PARTITION_COLUMN,
        F.coalesce("top_coins", F.lit(0)).alias("top_coins"),
        "top_growth",
        "all_growth",
        chained("top_growth").alias("top_value"),
        chained("all_growth").alias("all_value"),
    )
