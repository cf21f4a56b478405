"""Reports over the processed history.

"Current" means the greatest non-NULL ``updated_date`` of the table.  It is
applied as a scalar-subquery filter, so Spark prunes the history's date
partitions at scan time instead of reading every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotegrid.functions.numeric import guarded_ratio as guarded_ratio_col
from quotegrid.operators.rank import with_rank
from quotegrid.schema import CURRENT_COLUMNS, PARTITION_COLUMN

LATEST_ORDER = ("updated_date", "last_updated", "current_price", "market_cap")


def latest_date(history: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL ``updated_date`` (NULL when empty)."""
    return history.agg(F.max(PARTITION_COLUMN).alias(PARTITION_COLUMN))


def on_latest_date(history: DataFrame) -> DataFrame:
    """Rows dated on the table's latest date.

    The date is a scalar subquery; on a date-partitioned history Spark
    evaluates it first and uses it as a partition filter, so only the
    latest date's files are read (finding the date itself reads no data
    columns).
    """
    latest = history.select(F.max(PARTITION_COLUMN)).scalar()
    return history.filter(F.col(PARTITION_COLUMN) == latest)


def current_rows(history: DataFrame) -> DataFrame:
    """The latest date's rows, in the six columns of the current tables."""
    return on_latest_date(history).select(*CURRENT_COLUMNS)


def current_price_ranking(history: DataFrame) -> DataFrame:
    """Latest date's rows ranked by price, highest first; ties share a rank."""
    return with_rank(
        current_rows(history), "current_price", "current_price_rank", [PARTITION_COLUMN]
    ).select(*CURRENT_COLUMNS, "current_price_rank")


def current_market_cap_order(history: DataFrame) -> DataFrame:
    """Latest date's rows ordered by cap, largest first.

    ``market_cap_rank`` is the provider's stored rank, not recomputed.
    """
    return current_rows(history).orderBy(F.col("market_cap").desc_nulls_last())


def current_market_cap_ranking(history: DataFrame) -> DataFrame:
    """Latest date's rows ranked by cap, largest first (computed rank)."""
    return with_rank(
        current_rows(history), "market_cap", "current_market_cap_rank", [PARTITION_COLUMN]
    ).select(*CURRENT_COLUMNS, "current_market_cap_rank")


def daily_rankings(history: DataFrame, value: str, rank_col: str) -> DataFrame:
    """Every dated row ranked by ``value`` (highest first) within its date.

    The rank is distributed within each date, so a date holding a large
    share of the rows is still split over many tasks.
    """
    dated = history.filter(F.col(PARTITION_COLUMN).isNotNull()).select(*CURRENT_COLUMNS)
    return with_rank(dated, value, rank_col, [PARTITION_COLUMN]).select(
        *CURRENT_COLUMNS, rank_col
    )


def top_n(ranked: DataFrame, n: int, *order) -> DataFrame:
    """First ``n`` rows in ``order``: a top-k, planned as ``TakeOrderedAndProject``."""
    return ranked.orderBy(*order).limit(n)


def daily_coverage(history: DataFrame) -> DataFrame:
    """Rows with a known name per date (NULL date included); a row count."""
    return history.groupBy(PARTITION_COLUMN).agg(
        F.count("name").alias("coin_count")
    )


def daily_total_market_cap(history: DataFrame) -> DataFrame:
    """Sum of caps per date, newest first, the NULL date last."""
    return (
        history.groupBy(PARTITION_COLUMN)
        .agg(F.sum("market_cap").alias("total_market_cap"))
        .orderBy(F.col(PARTITION_COLUMN).desc_nulls_last())
    )


def approx_daily_distinct_ids(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids per date.

    With ``rsd=0.01`` the standard error is 1%, so a 10% error band holds
    with a wide margin; the sketch is fixed-size per date, whatever the
    number of rows.
    """
    return history.groupBy(PARTITION_COLUMN).agg(
        F.approx_count_distinct("id", rsd).alias("approx_coins")
    )


def latest_row_per_asset(history: DataFrame, key: str = "id") -> DataFrame:
    """Each ``key``'s newest row (NULL is one key), all columns kept.

    Newest means the greatest date, then update time, price and cap; NULLs
    lose.  ``max`` over a struct led by those fields, with the whole row
    after them, picks the row in one aggregate with map-side combining, so a
    hot coin never gathers into one task.
    """
    cols = history.columns
    rest = [c for c in cols if c not in LATEST_ORDER]
    packed = F.struct(*[F.col(c) for c in LATEST_ORDER], *[F.col(c) for c in rest])
    newest = history.groupBy(F.col(key).alias("__key")).agg(F.max(packed).alias("__row"))
    return newest.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def latest_per_asset_price_ranking(history: DataFrame) -> DataFrame:
    """Every coin's own newest row, ranked by price, highest first."""
    latest = latest_row_per_asset(history).select(
        "id", "name", "current_price", "market_cap", "updated_date", "total_volume"
    )
    return with_rank(latest, "current_price", "current_price_rank")


def stale_assets(history: DataFrame) -> DataFrame:
    """Coins whose newest dated row is older than the table's latest date.

    The name comes from the coin's row with the greatest date, then the
    greatest update time, then the smallest name (NULL last).  Two
    aggregates, both combined map-side, pick it without a join back to the
    history: the smallest name per (coin, date, update time), then the
    greatest of those per coin.
    """
    dated = history.filter(F.col("id").isNotNull() & F.col(PARTITION_COLUMN).isNotNull())
    per_time = dated.groupBy("id", PARTITION_COLUMN, "last_updated").agg(
        F.min("name").alias("name")
    )
    newest = per_time.groupBy("id").agg(
        F.max(F.struct(PARTITION_COLUMN, "last_updated", "name")).alias("__top")
    )
    latest = history.select(F.max(PARTITION_COLUMN)).scalar()
    return (
        newest.select(
            "id",
            F.col("__top.name").alias("name"),
            F.col(f"__top.{PARTITION_COLUMN}").alias("last_seen_date"),
            latest.alias("__latest"),
        )
        .filter(F.col("last_seen_date") < F.col("__latest"))
        .select(
            "id",
            "name",
            "last_seen_date",
            F.datediff(F.col("__latest"), F.col("last_seen_date")).alias("days_stale"),
        )
    )


def asset_day_coverage(history: DataFrame) -> DataFrame:
    """Per coin: distinct dates seen, rows, first and last date, and span.

    Distinct dates are counted exactly; the number of dates per coin is
    bounded by the calendar, so the distinct set stays small.
    """
    per = history.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_distinct(PARTITION_COLUMN).alias("days_seen"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(PARTITION_COLUMN).alias("first_date"),
        F.max(PARTITION_COLUMN).alias("last_date"),
    )
    return per.withColumn(
        "span_days",
        (F.datediff("last_date", "first_date") + F.lit(1)).cast("int"),
    )


def shared_names(history: DataFrame) -> DataFrame:
    """Names carried by two or more distinct ids, with those ids sorted.

    Distinct (name, id) pairs first (map-side combined), then one row per
    name; the id list per name is bounded by the number of coins sharing a
    display name.
    """
    pairs = history.filter(F.col("name").isNotNull() & F.col("id").isNotNull()).select(
        "name", "id"
    ).distinct()
    per_name = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return per_name.filter(F.col("id_count") >= 2)


def guarded_ratio(history: DataFrame) -> DataFrame:
    """Every row with its volume-to-cap ratio, 0.0 where the cap is not positive."""
    return history.select(
        "id",
        "name",
        "updated_date",
        "last_updated",
        "total_volume",
        "market_cap",
        guarded_ratio_col("total_volume", "market_cap").alias("vol_market_ratio"),
    )



def daily_price_changes(history: DataFrame) -> DataFrame:
    """Each coin's closing price per date and its change since the previous date.

    The close is the coin's newest row of the date (greatest update time, then
    greatest price).  One aggregate reduces the history to one row per
    (coin, date), so the per-coin window that finds the previous date holds
    at most one row per calendar day, however many rows a coin has.
    ``price_change`` and ``price_change_pct`` are NULL on a coin's first date
    (and the percentage where the previous close is zero).
    """
    dated = history.filter(F.col("id").isNotNull() & F.col(PARTITION_COLUMN).isNotNull())
    closes = dated.groupBy("id", PARTITION_COLUMN).agg(
        F.max(F.struct("last_updated", "current_price")).alias("__close"),
        F.count(F.lit(1)).alias("observations"),
    )
    by_coin = Window.partitionBy("id").orderBy(PARTITION_COLUMN)
    out = closes.select(
        "id",
        PARTITION_COLUMN,
        F.col("__close.current_price").alias("close_price"),
        "observations",
    ).withColumns(
        {
            "previous_date": F.lag(PARTITION_COLUMN).over(by_coin),
            "previous_close": F.lag("close_price").over(by_coin),
        }
    )
    return out.select(
        "id",
        PARTITION_COLUMN,
        "close_price",
        "observations",
        "previous_date",
        "previous_close",
        (F.col("close_price") - F.col("previous_close")).alias("price_change"),
        F.try_divide(
            (F.col("close_price") - F.col("previous_close")) * F.lit(100.0),
            F.when(F.col("previous_close") != 0, F.col("previous_close")),
        ).alias("price_change_pct"),
    )


def reconcile(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Per date, the coins seen by either table and how many both have.

    A coin counts once per date.  Each side is reduced to its distinct
    (coin, date) pairs map-side before the two meet in one aggregate.
    """

    def days(rows: DataFrame, side: str) -> DataFrame:
        known = rows.select("id", PARTITION_COLUMN).dropna().distinct()
        return known.select("*", *(F.lit(side == s).alias(s) for s in ("archived", "stored")))

    both = days(archived, "archived").union(days(stored, "stored"))
    both = both.groupBy("id", PARTITION_COLUMN).agg(F.max("archived").alias("archived"), F.max("stored").alias("stored"))
    return both.groupBy(PARTITION_COLUMN).agg(
        F.count_if("archived").alias("archived_coins"),
        F.count_if("stored").alias("stored_coins"),
        F.count_if(F.col("archived") & F.col("stored")).alias("matched_coins"),
        F.count_if(~F.col("stored")).alias("missing_coins"),
        F.count_if(~F.col("archived")).alias("unarchived_coins"),
    )
