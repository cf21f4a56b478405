"""Alerts for coins that stay away from new snapshots.

A record carries a series of hourly prices for the past seven days.  A coin that
is away for longer leaves a hole in its prices that no later record can fill, so
the alert must come while the coin is still missing.

The stream keeps one time per coin: when it was last seen.  A timer goes off once
the newest snapshot, of whatever coin, is more than seven days past it.  Timers,
times and the alerts written so far are part of the stream's checkpoint, so a
restart goes on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotegrid.functions.timestamps import fetch_time_from_name
from quotegrid.schema import SNAPSHOT_FILE

SILENCE_SECONDS = 7 * 24 * 3600
ALERT_SCHEMA = "id string, last_seen timestamp, seen_again timestamp"
_EVENT_SCHEMA = "id string, last_seen long, seen_again long"


def _follow_coin(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one coin: silences that began (no ``seen_again``) or ended."""
    coin = key[0]
    if state.hasTimedOut:
        (last_seen,) = state.get
        # Without a new timer the coin rests until it is seen again.
        state.update((last_seen,))
        yield pd.DataFrame({"id": [coin], "last_seen": [last_seen], "seen_again": pd.array([None], "Int64")})
        return
    times = {int(time) for batch in batches for time in batch["second"].unique()}
    if coin is None:
        return
    if state.exists:
        times.add(state.get[0])
    ordered = sorted(times)
    gaps = [(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > SILENCE_SECONDS]
    state.update((ordered[-1],))
    # The watermark is a second behind the newest snapshot, and the timer goes off past its time.
    state.setTimeoutTimestamp((ordered[-1] + SILENCE_SECONDS) * 1000 - 1)
    if gaps:
        began, ended = zip(*gaps)
        yield pd.DataFrame({"id": coin, "last_seen": began, "seen_again": pd.array(ended, "Int64")})


def follow_silences(records: DataFrame, alerts_path: str, checkpoint: str) -> None:
    """Write the alerts due after the records that have arrived so far.

    ``records`` is a stream with ``id`` and ``snapshot_file``, whose name gives the
    time; snapshots arrive in the order of their names.  Call it again with the
    same paths after new ones have landed.
    """
    seen = records.select("id", fetch_time_from_name(SNAPSHOT_FILE).alias("seen_at"))
    # Rows without an id still tell how late it is, so they stay in.
    seen = seen.filter("seen_at is not null").withWatermark("seen_at", "1 second")
    events = (
        seen.withColumn("second", F.unix_seconds("seen_at"))
        .groupBy("id")
        .applyInPandasWithState(
            _follow_coin, _EVENT_SCHEMA, "last_seen long", "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    alerts = events.select(
        "id", F.timestamp_seconds("last_seen").alias("last_seen"), F.timestamp_seconds("seen_again").alias("seen_again")
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silences(spark: SparkSession, alerts_path: str) -> DataFrame:
    """One row per coin and silence; ``seen_again`` is null while it lasts."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    return alerts.groupBy("id", "last_seen").agg(F.max("seen_again").alias("seen_again"))
