"""Replay-safe incremental ingestion of snapshot files into the history.

New files in the landing folder are read as a file stream (whole files, the
fixed record schema applied when parsing) and each micro-batch is processed
by ``foreachBatch``:

1. every file is deduplicated and validated on its own, with its own gate; a
   failing file adds nothing and is recorded in the ingest report;
2. among the batch's valid rows, an observation (every processed column but
   ``last_updated``) is taken from the earliest file that has it;
3. rows already stored are dropped by a NULL-safe anti join against the
   stored history, restricted to the dates the batch touches (a calendar-
   bounded list, used as a partition filter);
4. the remaining rows are appended to their ``updated_date`` partitions.
   There is no watermark: late rows join their old dates, and nothing stored
   is rewritten.

The stream's checkpoint skips files already processed, and step 3 makes a
re-executed batch add nothing, so stopping and restarting, replaying a
batch, or landing the same content under a new name all leave the history
as a single run would.  One writer per history is assumed.

Optionally the per-date row coverage of the history is kept current: after
each append, the dates that the batch's files touch are counted again from the
stored history.  A batch that was interrupted half-way through its append is
run again by the stream, and so are its counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.operators.history import daily_coverage
from quotegrid.operators.joins import null_safe_join
from quotegrid.operators.observations import dedup_observations
from quotegrid.operators.validation import (
    DEFAULT_MIN_SURVIVAL,
    VALID,
    gate_passes,
    with_rule_flags,
)
from quotegrid.plans.pipeline import MATCH_COLUMNS, dates_filter, touched_dates
from quotegrid.schema import PARTITION_COLUMN, PROCESSED_COLUMNS, SNAPSHOT_FILE
from quotegrid.sources.history import append_partitioned, read_history, replace_partitions
from quotegrid.sources.snapshots import SNAPSHOT_GLOB, parse_snapshot_bodies


@dataclass
class IngestPaths:
    """Where an incremental ingest keeps its state and outputs."""

    landing: str
    history: str
    checkpoint: str
    work: str
    coverage: str | None = None

    @property
    def report(self) -> str:
        return f"{self.work.rstrip('/')}/ingest_report"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def batch_candidates(
    files: DataFrame, min_survival: float = DEFAULT_MIN_SURVIVAL
) -> tuple[DataFrame, DataFrame]:
    """Valid rows a batch of files offers, and the per-file gate report.

    ``files`` holds ``(file_name, body)``.  Each file is deduplicated and
    gated alone.  An observation offered by several files is kept from the
    earliest file only (all its rows there); identical rows of one file are
    carried as a count, so a group of copies is one row in the joins.
    """
    records = parse_snapshot_bodies(files, source_col=SNAPSHOT_FILE)
    flagged = with_rule_flags(dedup_observations(records, per_file=True))
    report = flagged.groupBy(SNAPSHOT_FILE).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col(VALID)).alias("rows_after"),
    )
    # A file without records has no observations, and is reported all the same.
    names = files.select(F.col("file_name").alias(SNAPSHOT_FILE)).distinct()
    report = names.join(report, SNAPSHOT_FILE, "left").fillna(0, ["rows_before", "rows_after"])
    report = report.withColumn(
        "passed", gate_passes(F.col("rows_after"), F.col("rows_before"), min_survival)
    )
    passing = report.filter("passed").select(SNAPSHOT_FILE)
    valid = flagged.filter(F.col(VALID)).join(passing, SNAPSHOT_FILE, "left_semi")
    counted = valid.groupBy(SNAPSHOT_FILE, *PROCESSED_COLUMNS).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    earliest = counted.groupBy(*MATCH_COLUMNS).agg(F.min(SNAPSHOT_FILE).alias("__first"))
    winners = (
        null_safe_join(counted, earliest, MATCH_COLUMNS)
        .filter(F.col(SNAPSHOT_FILE) == F.col("__first"))
        .drop("__first")
    )
    return winners, report


def drop_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates matching no stored row, expanded back to their copies."""
    fresh = null_safe_join(
        candidates, stored.select(*MATCH_COLUMNS), MATCH_COLUMNS, "left_anti"
    )
    return fresh.withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int")))
    ).select(*PROCESSED_COLUMNS)


def _process_batch(spark: SparkSession, paths: IngestPaths, min_survival: float):
    def run(batch: DataFrame, batch_id: int) -> None:
        staging = f"{paths.work.rstrip('/')}/batch={batch_id}"
        candidates, report = batch_candidates(batch, min_survival)
        candidates.write.mode("overwrite").parquet(f"{staging}/candidates")
        candidates = spark.read.parquet(f"{staging}/candidates")
        replace_partitions(
            report.withColumn("batch_id", F.lit(batch_id)), paths.report, "batch_id"
        )
        # Only dates the batch touches can hold a match: a calendar-bounded
        # list, applied as a partition filter on the stored history.
        dates = touched_dates(candidates)
        stored = read_history(spark, paths.history).filter(dates_filter(dates))
        drop_stored(candidates, stored).write.mode("overwrite").parquet(f"{staging}/added")
        added = spark.read.parquet(f"{staging}/added")
        append_partitioned(added, paths.history)
        if paths.coverage is not None and dates:
            now = read_history(spark, paths.history).filter(dates_filter(dates))
            replace_partitions(daily_coverage(now), paths.coverage)

    return run


def ingest_incremental(
    spark: SparkSession,
    paths: IngestPaths,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Ingest every file landed so far, then return the history read back.

    All files that a run finds make one batch, so that among them the name
    decides, not the time they were written, which of two equal observations
    is kept.
    """
    if paths.coverage is not None and not _exists(spark, paths.coverage):
        replace_partitions(daily_coverage(read_history(spark, paths.history)), paths.coverage)
    stream = spark.readStream.text(
        f"{paths.landing.rstrip('/')}/{SNAPSHOT_GLOB}", wholetext=True
    ).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    query = (
        stream.writeStream.foreachBatch(_process_batch(spark, paths, min_survival))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_history(spark, paths.history)


def ingest_report(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-file gate outcomes of every processed batch."""
    return spark.read.parquet(paths.report)


def streamed_coverage(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per-date row coverage of the history, as the ingest keeps it."""
    if paths.coverage is None:
        raise ValueError("the ingest was not asked to keep coverage")
    schema = f"coin_count bigint, {PARTITION_COLUMN} date"
    return spark.read.schema(schema).parquet(paths.coverage).select(PARTITION_COLUMN, "coin_count")
