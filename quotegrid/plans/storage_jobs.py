"""Jobs over a dataset folder that work on stored files.

The dataset ships the stored history and the landing folder as tables.  The
pipeline steps need them as storage: a date-partitioned history they can
append to or rewrite, and a folder of snapshot files to stream from.  The
staging helpers build those copies under a fresh folder of the session's
shared job folder; the library then does all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotegrid.operators.history import current_price_ranking, daily_rankings
from quotegrid.plans import pipeline
from quotegrid.plans.corrections import republish_changed_dates as republish
from quotegrid.schema import CURRENT_COLUMNS, PROCESSED_COLUMNS
from quotegrid.sources.history import append_partitioned, read_history, replace_partitions
from quotegrid.sources import snapshots
from quotegrid.sources.snapshots import parse_snapshot_bodies
from quotegrid.sources.tables import (
    LANDING_FILES,
    MARKET_SNAPSHOTS,
    PRICE_HISTORY,
    read_table,
    work_dir,
)
from quotegrid.streaming.ingest import IngestPaths, ingest_incremental as ingest, streamed_coverage
from quotegrid.streaming.silences import follow_silences, silences


# Reference SQL for compact_history (DuckDB, over the price_history view):
# one row per group of rows equal on every column but last_updated.
COMPACTED_HISTORY = """
SELECT ath, ath_change_percentage, ath_date, atl, atl_change_percentage, atl_date,
       circulating_supply, current_price, fully_diluted_valuation, high_24h, id,
       max(last_updated) AS last_updated, low_24h, market_cap, market_cap_change_24h,
       market_cap_change_percentage_24h, market_cap_rank, max_supply, name, price_change_24h,
       price_change_percentage_24h, total_supply, total_volume, avg_7d, max_7d, low_7d,
       updated_date
FROM price_history
GROUP BY ALL
"""


def stage_history(spark: SparkSession, data_dir: str) -> str:
    """A writable, date-partitioned copy of the stored history."""
    path = work_dir(spark, "history")
    append_partitioned(read_table(spark, data_dir, PRICE_HISTORY).select(*PROCESSED_COLUMNS), path)
    return path


def stage_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """The landing table written out as one file per row, named as listed."""
    folder = work_dir(spark, "landing")
    files = read_table(spark, data_dir, LANDING_FILES).repartition("file_name").sortWithinPartitions("file_name")
    snapshots.write_named_files(files, "file_name", "body", folder)
    return folder


def process_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    history = stage_history(spark, data_dir)
    return pipeline.process_latest(spark, read_table(spark, data_dir, LANDING_FILES), history)


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = stage_history(spark, data_dir)
    records = parse_snapshot_bodies(read_table(spark, data_dir, LANDING_FILES))
    return pipeline.merge_into_history(spark, records, history)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = stage_history(spark, data_dir)
    return pipeline.compact_history(spark, history)


def republish_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw archive to the stored history and correct its published price rankings."""
    history, rankings = stage_history(spark, data_dir), work_dir(spark, "price-rankings")
    replace_partitions(daily_rankings(read_history(spark, history), "current_price", "current_price_rank"), rankings)
    return republish(spark, read_table(spark, data_dir, MARKET_SNAPSHOTS), history, rankings)


def silent_coin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records and list the silences of each coin."""
    work = work_dir(spark, "silences")
    # A stream reads a folder, which a table in one file isn't.
    records = pipeline.stage(read_table(spark, data_dir, MARKET_SNAPSHOTS).select("snapshot_file", "id"), f"{work}/records")
    records = spark.readStream.schema(records.schema).parquet(f"{work}/records")
    follow_silences(records, f"{work}/alerts", f"{work}/checkpoint")
    return silences(spark, f"{work}/alerts")


def run_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = stage_history(spark, data_dir)
    return pipeline.run_daily_job(
        spark,
        read_table(spark, data_dir, LANDING_FILES),
        history,
        work_dir(spark, "analytics"),
    )


def _ingest_paths(spark: SparkSession, data_dir: str, coverage: bool) -> IngestPaths:
    work = work_dir(spark, "ingest")
    return IngestPaths(
        landing=stage_landing_folder(spark, data_dir),
        history=stage_history(spark, data_dir),
        checkpoint=f"{work}/checkpoint",
        work=f"{work}/state",
        coverage=f"{work}/coverage" if coverage else None,
    )


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, _ingest_paths(spark, data_dir, coverage=False))


def streaming_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _ingest_paths(spark, data_dir, coverage=True)
    ingest(spark, paths)
    return streamed_coverage(spark, paths)


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.scan_latest_snapshot(spark, stage_landing_folder(spark, data_dir))


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    history = stage_history(spark, data_dir)
    records = read_table(spark, data_dir, MARKET_SNAPSHOTS)
    return pipeline.run_pipeline(
        spark,
        records,
        work_dir(spark, "landed"),
        history,
        work_dir(spark, "analytics"),
    )


def catch_up_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work off all landing files, one daily run each; returns the current-price table."""
    history, analytics = stage_history(spark, data_dir), work_dir(spark, "analytics")
    files = read_table(spark, data_dir, LANDING_FILES)
    published, _ = pipeline.catch_up_daily_runs(spark, files, history, analytics)
    columns = [*CURRENT_COLUMNS, "current_price_rank"]
    if published is None:
        return current_price_ranking(pipeline.read_history(spark, history)).limit(0)
    return published.select(columns)
