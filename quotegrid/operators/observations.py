"""From raw coin records to processed observations.

A raw record becomes an observation in three lazy steps:

* :func:`with_series_stats` reduces the embedded seven-day price series to
  ``avg_7d``, ``max_7d`` and ``low_7d`` and drops the series;
* :func:`dedup_observations` derives ``updated_date`` from the text of
  ``last_updated`` and collapses records that repeat one observation, keeping
  the latest parsed update time;
* the timestamp texts are parsed and the presentation fields dropped.

Deduplication is a ``groupBy`` over the observation key with ``max`` of the
parsed update time.  The time is parsed *before* the aggregate so the buffer
is a fixed-width timestamp and Spark keeps a hash aggregate with map-side
partial aggregation: repeated copies collapse before the shuffle, however
many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotegrid.functions.series import series_high, series_low, series_mean
from quotegrid.functions.timestamps import date_from_text, parse_timestamp
from quotegrid.schema import (
    DROPPED_COLUMNS,
    PARTITION_COLUMN,
    PROCESSED_COLUMNS,
    RECORD_COLUMNS,
    SERIES_COLUMN,
    SERIES_STATS,
    SNAPSHOT_FILE,
)

TEXT_PRESENT = "__last_updated_text_present"


def with_series_stats(df: DataFrame) -> DataFrame:
    """Replace ``sparkline_in_7d`` with its mean, maximum and minimum.

    Every other column is kept unchanged and in place; the three statistics
    are appended.  A NULL struct, NULL array or empty array gives NULL
    statistics; a NULL element makes only the mean NULL.
    """
    prices = F.col(f"{SERIES_COLUMN}.price")
    out = df.withColumns(
        {
            "avg_7d": series_mean(prices),
            "max_7d": series_high(prices),
            "low_7d": series_low(prices),
        }
    )
    return out.drop(SERIES_COLUMN)


def observation_key(extra: Sequence[str] = ()) -> list[str]:
    """Columns that identify one observation.

    All record fields except ``last_updated`` and the raw series, plus the
    series statistics and the written date.  ``image``, ``symbol``, ``roi``
    and the texts of ``ath_date`` and ``atl_date`` are part of the key, so two
    records that differ only there stay two observations.
    """
    base = [
        c for c in RECORD_COLUMNS if c not in ("last_updated", SERIES_COLUMN)
    ]
    return list(extra) + base + SERIES_STATS + [PARTITION_COLUMN]


def dedup_observations(
    raw: DataFrame,
    per_file: bool = False,
    keep_text_flag: bool = False,
) -> DataFrame:
    """Deduplicated observations in processed form.

    ``raw`` carries the record columns (``snapshot_file`` may be present and
    is ignored unless ``per_file``).  With ``per_file`` the key also holds
    ``snapshot_file``, so each file is deduplicated on its own, as a daily run
    that processes one file would.  NULL matches NULL and NaN matches NaN in
    the key (Spark's grouping semantics).  The surviving ``last_updated`` is
    the greatest parsed one of the group, NULL if none parses.

    With ``keep_text_flag`` a boolean column records whether any record of
    the group carried ``last_updated`` text, for the validation report.
    """
    enriched = with_series_stats(raw).withColumns(
        {
            PARTITION_COLUMN: date_from_text("last_updated"),
            "__parsed_last_updated": parse_timestamp("last_updated"),
        }
    )
    extra = [SNAPSHOT_FILE] if per_file else []
    aggs = [F.max("__parsed_last_updated").alias("last_updated")]
    if keep_text_flag:
        aggs.append(F.max(F.col("last_updated").isNotNull()).alias(TEXT_PRESENT))
    grouped = enriched.groupBy(*observation_key(extra)).agg(*aggs)
    processed = grouped.withColumns(
        {
            "ath_date": parse_timestamp("ath_date"),
            "atl_date": parse_timestamp("atl_date"),
        }
    ).drop(*DROPPED_COLUMNS)
    keep = extra + PROCESSED_COLUMNS + ([TEXT_PRESENT] if keep_text_flag else [])
    return processed.select(*keep)
