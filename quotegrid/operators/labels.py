"""Names, symbols and logos for stored observations, as they were at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 30 * 24 * 3600


def _slot(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / SLOT_SECONDS)


def label_history(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Each history row with its coin's symbol and logo at ``last_updated`` and its latest name.

    ``periods`` are those of :func:`quotegrid.operators.trends.asset_periods`.
    A row older than its coin's first period takes the first one.  Rows without
    a time only get the latest name, rows of unknown coins nothing.

    Periods are cut into slots of 30 days, as far as the history has rows there,
    so that rows meet them by coin and slot.  A coin with very many rows is so
    spread by time, and a coin renamed very often isn't compared with all its
    periods.
    """
    by_coin = Window.partitionBy("id")
    in_order = by_coin.orderBy("valid_from")
    slots = history.select(F.collect_set(_slot(F.col("last_updated")))).scalar()
    known = periods.withColumns(
        {
            "latest_name": F.max_by("name", "valid_from").over(by_coin),
            "begins": F.when(F.row_number().over(in_order) > 1, F.col("valid_from")),
            "slots": slots,
        }
    )
    from_slot, to_slot = _slot(F.col("begins")), _slot(F.col("valid_to"))
    covered = F.filter(
        "slots",
        lambda slot: F.coalesce(slot >= from_slot, F.lit(True)) & F.coalesce(slot <= to_slot, F.lit(True)),
    )
    labels = ["id", "begins", "valid_to", "latest_name", "symbol", "image"]
    timed = known.select(*labels, F.explode(covered).alias("slot"))
    # For rows without a time: one label per coin, with its latest name alone.
    nothing = F.lit(None)
    untimed = known.filter("valid_to is null").select(
        "id",
        nothing.cast("timestamp").alias("begins"),
        nothing.cast("timestamp").alias("valid_to"),
        "latest_name",
        nothing.cast("string").alias("symbol"),
        nothing.cast("string").alias("image"),
        nothing.cast("bigint").alias("slot"),
    )
    rows, label = history.alias("h"), timed.union(untimed).alias("p")
    time = F.col("h.last_updated")
    in_force = F.coalesce(time >= F.col("p.begins"), F.lit(True)) & F.coalesce(time < F.col("p.valid_to"), F.lit(True))
    same_slot = _slot(time).eqNullSafe(F.col("p.slot"))
    return rows.join(label, (F.col("h.id") == F.col("p.id")) & same_slot & in_force, "left").select(
        "h.id",
        "h.name",
        "p.latest_name",
        "p.symbol",
        "p.image",
        "h.updated_date",
        "h.last_updated",
        "h.current_price",
        "h.market_cap",
    )
