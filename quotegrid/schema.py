"""Record, processed and report schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a raw coin record as the market API delivers them, in
# alphabetical order.  Money is quoted in USD.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("ath", T.DoubleType()),
        T.StructField("ath_change_percentage", T.DoubleType()),
        T.StructField("ath_date", T.StringType()),
        T.StructField("atl", T.DoubleType()),
        T.StructField("atl_change_percentage", T.DoubleType()),
        T.StructField("atl_date", T.StringType()),
        T.StructField("circulating_supply", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("fully_diluted_valuation", T.LongType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("market_cap_change_24h", T.DoubleType()),
        T.StructField("market_cap_change_percentage_24h", T.DoubleType()),
        T.StructField("market_cap_rank", T.LongType()),
        T.StructField("max_supply", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_change_24h", T.DoubleType()),
        T.StructField("price_change_percentage_24h", T.DoubleType()),
        T.StructField(
            "roi",
            T.StructType(
                [
                    T.StructField("currency", T.StringType()),
                    T.StructField("percentage", T.DoubleType()),
                    T.StructField("times", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "sparkline_in_7d",
            T.StructType([T.StructField("price", T.ArrayType(T.DoubleType()))]),
        ),
        T.StructField("symbol", T.StringType()),
        T.StructField("total_supply", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Name of the column that carries the snapshot file a raw record came from.
SNAPSHOT_FILE = "snapshot_file"

# Record fields that do not survive processing: the raw series is summarised,
# the presentation fields are dropped.
SERIES_COLUMN = "sparkline_in_7d"
DROPPED_COLUMNS = ["image", "symbol", "roi"]

# Text timestamps that become TimestampType in the processed history.
TIMESTAMP_COLUMNS = ["last_updated", "ath_date", "atl_date"]

# Summary statistics of the seven-day price series.
SERIES_STATS = ["avg_7d", "max_7d", "low_7d"]

PARTITION_COLUMN = "updated_date"

# Processed history columns, in stored order.
PROCESSED_COLUMNS = [
    c for c in RECORD_COLUMNS if c not in DROPPED_COLUMNS and c != SERIES_COLUMN
] + SERIES_STATS + [PARTITION_COLUMN]

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.TimestampType()
            if c in TIMESTAMP_COLUMNS
            else (
                T.DateType()
                if c == PARTITION_COLUMN
                else (
                    T.DoubleType()
                    if c in SERIES_STATS
                    else RECORD_SCHEMA[c].dataType
                )
            ),
        )
        for c in PROCESSED_COLUMNS
    ]
)

# Columns every valid observation must carry as a non-negative number.
CRITICAL_COLUMNS = [
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "total_supply",
]

# Columns of the two current-date tables.
CURRENT_COLUMNS = [
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "updated_date",
    "total_volume",
]

LEADERBOARD_COLUMNS = [
    "avg_market_cap",
    "avg_market_cap_rank",
    "average_price",
    "avg_price_rank",
    "total_volume",
    "vol_market_ratio",
    "vol_market_rank",
    "top_performing_score",
    "top_performing_rank",
]


def measure_columns(schema: T.StructType) -> list[tuple[str, str, int]]:
    """Numeric measure columns of a record schema.

    A measure is a top-level double or bigint column whose name mentions
    neither ``change`` nor ``percentage``.  Struct columns never qualify,
    whatever their fields hold.  Returns ``(name, type, 1-based position)``.
    """
    out = []
    for pos, field in enumerate(schema.fields, start=1):
        if isinstance(field.dataType, (T.DoubleType, T.LongType)) and not (
            "change" in field.name or "percentage" in field.name
        ):
            out.append((field.name, field.dataType.simpleString(), pos))
    return out
