"""How coins develop over time: hourly prices, risk, a market index, and names.

Everything is first reduced to one row per coin and moment, combined map-side.
The windows that follow hold one row per date or change of a coin, however many
records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotegrid.functions.timestamps import parse_timestamp
from quotegrid.schema import PARTITION_COLUMN, SERIES_COLUMN

HOUR_SECONDS = 3600
DAY_HOURS = 24
INDEX_START = 100.0


def hourly_prices(raw: DataFrame) -> DataFrame:
    """Each coin's hourly prices, put together from the series of its records.

    The last price of a series belongs to the UTC hour of ``last_updated``, each
    earlier one to the hour before.  Where records overlap, the newest one
    decides (the greatest price if several are equally new); ``low_price`` and
    ``high_price`` span all of them, and ``sources`` counts their update times.

    Series are shuffled in pieces of a day, which take far less room than a row
    for every price.
    """
    series = raw.select("id", parse_timestamp("last_updated").alias("at"), F.col(f"{SERIES_COLUMN}.price").alias("prices"))
    series = series.filter("id is not null and at is not null and size(prices) > 0")
    last = F.floor(F.unix_seconds("at") / HOUR_SECONDS)
    series = series.withColumn("first", last - F.size("prices") + 1)
    days = F.sequence(F.floor(F.col("first") / DAY_HOURS), F.floor(last / DAY_HOURS))
    # Places in the series where the day begins, or the series itself, and where the next day does.
    start = F.greatest(F.col("day") * DAY_HOURS - F.col("first"), F.lit(0)).cast("int")
    end = F.least((F.col("day") + 1) * DAY_HOURS - F.col("first"), F.size("prices")).cast("int")
    pieces = series.select("*", F.explode(days).alias("day")).select(
        "id", "day", "at", (F.col("first") + start).alias("start"), F.slice("prices", start + 1, end - start).alias("prices")
    )
    prices = pieces.repartition("id", "day").select("id", "day", "at", "start", F.posexplode("prices").alias("place", "price"))
    prices = prices.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    # With the day among the keys, neither aggregate shuffles again.
    per_time = prices.groupBy("id", "day", (F.col("start") + F.col("place")).alias("hour"), "at")
    per_time = per_time.agg(F.min("price").alias("low"), F.max("price").alias("high"))
    per_hour = per_time.groupBy("id", "day", "hour").agg(
        F.max_by("high", "at").alias("price"),
        F.min("low").alias("low_price"),
        F.max("high").alias("high_price"),
        F.count("*").alias("sources"),
    )
    return per_hour.drop("day").withColumn("hour", F.timestamp_seconds(F.col("hour") * HOUR_SECONDS))


def daily_values(history: DataFrame, column: str) -> DataFrame:
    """``id, updated_date, value``: ``column`` of each coin's newest row of each date.

    Of equally new rows the greatest value counts.
    """
    dated = history.filter(F.col("id").isNotNull() & F.col(PARTITION_COLUMN).isNotNull())
    newest = F.max(F.struct("last_updated", column)).alias("newest")
    return dated.groupBy("id", PARTITION_COLUMN).agg(newest).select("id", PARTITION_COLUMN, F.col(f"newest.{column}").alias("value"))


def asset_risk(history: DataFrame) -> DataFrame:
    """Total return, volatility and deepest fall of each coin's daily closes.

    Volatility is the sample standard deviation of the returns between
    successive closes, null with fewer than two.  Closes of 0 are left out.
    """
    by_date = Window.partitionBy("id").orderBy(PARTITION_COLUMN)
    closes = daily_values(history, "current_price").filter("value <> 0").withColumns(
        {"previous": F.lag("value").over(by_date), "peak": F.max("value").over(by_date)}
    )
    return closes.groupBy("id").agg(
        F.count("*").alias("days"),
        (F.max_by("value", PARTITION_COLUMN) / F.min_by("value", PARTITION_COLUMN) - 1).alias("total_return"),
        F.stddev_samp(F.col("value") / F.col("previous") - 1).alias("volatility"),
        F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"),
    )


def market_index(history: DataFrame) -> DataFrame:
    """A capitalisation index that coins joining or missing a date don't move.

    A coin keeps its last known cap until its next row.  ``growth`` compares
    the caps of coins known at the previous date, and chains the index from 100.
    Only changes of caps are summed per date, so coins aren't multiplied by dates.
    """
    by_date = Window.partitionBy("id").orderBy(PARTITION_COLUMN)
    changes = daily_values(history, "market_cap").withColumn("before", F.lag("value").over(by_date))
    joined = F.when(F.col("before").isNull(), F.col("value")).otherwise(0)
    days = changes.groupBy(PARTITION_COLUMN).agg(
        F.count_if(F.col("before").isNull()).alias("new_coins"),
        F.sum(joined).alias("new_cap"),
        F.sum(F.col("value") - F.coalesce("before", F.lit(0))).alias("change"),
    )
    # One row per date from here on.
    calendar = Window.orderBy(PARTITION_COLUMN)
    days = days.withColumns(
        {"coins": F.sum("new_coins").over(calendar), "known_market_cap": F.sum("change").over(calendar)}
    )
    previous = F.lag("known_market_cap").over(calendar)
    growth = F.try_divide(F.col("known_market_cap") - F.col("new_cap"), previous)
    days = days.withColumns({"growth": growth, "first": previous.isNull()})
    step = F.when(F.col("first"), INDEX_START).otherwise(F.coalesce("growth", F.lit(1.0)))
    return days.withColumn("index_value", F.product(step).over(calendar)).select(
        PARTITION_COLUMN, "coins", "known_market_cap", "growth", "index_value"
    )


def _merge_runs(states: DataFrame, *within: str) -> DataFrame:
    """Join successive states with the same name and symbol, without leaving ``within``."""
    in_order = Window.partitionBy(*within).orderBy("valid_from")
    same = F.lag("name").over(in_order).eqNullSafe(F.col("name")) & F.lag("symbol").over(in_order).eqNullSafe(F.col("symbol"))
    runs = states.withColumn("starts", (~same).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy(*within, "run").agg(
        F.min("valid_from").alias("valid_from"),
        F.min("name").alias("name"),
        F.min("symbol").alias("symbol"),
        F.max("logo").alias("logo"),
    )


def asset_periods(raw: DataFrame) -> DataFrame:
    """Names and symbols of each coin with the time they were valid, and the latest logo.

    A period lasts until the coin's next one begins; the last is open.  If
    records of one instant differ, the smallest name counts, then the smallest
    symbol.  Runs are joined within each day first, so that a coin's whole past
    is only looked at as days and changes.
    """
    at = parse_timestamp("last_updated").alias("valid_from")
    known = raw.select("id", at, "name", "symbol", "image").dropna(subset=["id", "valid_from", "name"])
    logos = known.groupBy("id", "valid_from", "name", "symbol").agg(F.min("image").alias("image"))
    # A missing symbol comes after all others.
    first = F.min(F.struct("name", F.col("symbol").isNull().alias("no_symbol"), "symbol", "image")).alias("state")
    states = logos.groupBy("id", "valid_from").agg(first).select(
        "id",
        "valid_from",
        F.floor(F.unix_seconds("valid_from") / (24 * HOUR_SECONDS)).alias("day"),
        "state.name",
        "state.symbol",
        F.when(F.col("state.image").isNotNull(), F.struct("valid_from", "state.image")).alias("logo"),
    )
    periods = _merge_runs(_merge_runs(states, "id", "day"), "id")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select("id", "valid_from", following.alias("valid_to"), "name", "symbol", F.col("logo.image").alias("image"))
