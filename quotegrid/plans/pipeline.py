"""Pipeline steps that write: ingest, backfill, merge, compaction, publishing.

Each step validates before it writes.  Where a result is both checked and
written, the checked frame is first written to a staging folder under the
shared job folder: the quality report then reads a few columns of the staged
Parquet, the final write copies from it, and the lineage to the raw input is
cut, so a lost executor re-reads staged files instead of redoing the dedup
shuffle, and a table can be rewritten in place from its own contents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotegrid.operators.history import current_price_ranking, current_rows, daily_rankings
from quotegrid.operators.joins import null_safe_join
from quotegrid.operators.metrics import (
    asset_metrics,
    leaderboard_from_ranked,
    ranked_metrics,
)
from quotegrid.operators.observations import dedup_observations
from quotegrid.operators.validation import (
    DEFAULT_MIN_SURVIVAL,
    GATE_ERROR,
    QualityGateError,
    VALID,
    check_gate,
    quarantine,
    rejected_ids,
    validation_report,
    with_rule_flags,
)
from quotegrid.schema import CURRENT_COLUMNS, PARTITION_COLUMN, PROCESSED_COLUMNS, SNAPSHOT_FILE
from quotegrid.sources.history import (
    append_partitioned,
    overwrite_partitioned,
    overwrite_table,
    read_history,
    replace_partitions,
)
from quotegrid.sources.releases import Release, read_release
from quotegrid.sources.snapshots import (
    EmptySnapshotFolder,
    land_snapshots,
    newest_snapshot_file,
    parse_snapshot_bodies,
)
from quotegrid.sources.tables import work_dir

# Every processed column but the update time identifies a stored observation.
MATCH_COLUMNS = [c for c in PROCESSED_COLUMNS if c != "last_updated"]


@dataclass
class ValidationOutcome:
    """Valid rows (staged), the quality report and the ids without a valid row."""

    valid: DataFrame
    report: dict
    rejected_ids: DataFrame


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def validate_and_stage(
    records: DataFrame,
    staging: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> ValidationOutcome:
    """Dedup, flag and stage ``records``, then apply the survival gate.

    Raises :class:`QualityGateError` before anything outside ``staging`` is
    written.  The report and the rejected ids are kept beside the staged rows,
    as ``<staging>_report`` and ``<staging>_rejected_ids``, also when the gate
    fails.
    """
    flagged = with_rule_flags(dedup_observations(records, keep_text_flag=True))
    staged = stage(flagged, staging)
    report = stage(validation_report(staged, min_survival), f"{staging}_report").first()
    rejected = stage(rejected_ids(staged), f"{staging}_rejected_ids")
    check_gate(report, min_survival)
    valid = staged.filter(F.col(VALID)).select(*PROCESSED_COLUMNS)
    return ValidationOutcome(valid, report.asDict(), rejected)


def touched_dates(rows: DataFrame) -> list:
    """Distinct ``updated_date`` values of ``rows`` (NULL included).

    The list is bounded by the calendar, not by the data volume, which is
    what makes it safe to bring to the driver and use as a partition filter.
    """
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


def dates_filter(dates: Sequence):
    """Partition filter for a list of dates that may include NULL."""
    present = [d for d in dates if d is not None]
    cond = F.col(PARTITION_COLUMN).isin(present) if present else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def process_latest(
    spark: SparkSession,
    snapshot_files: DataFrame,
    history_path: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Append the newest snapshot file's valid observations to the history.

    ``snapshot_files`` holds ``(file_name, body)`` rows, e.g. from
    :func:`quotegrid.sources.snapshots.newest_snapshot_file`.  Only the file
    whose name sorts last is processed, deduplicated on its own and gated on
    its own.  Nothing stored is changed or deduplicated: a re-run appends
    again.  Returns the history as read back.
    """
    newest = snapshot_files.agg(F.max("file_name")).first()[0]
    if newest is None:
        raise EmptySnapshotFolder("no snapshot file to process")
    records = parse_snapshot_bodies(
        snapshot_files.filter(F.col("file_name") == F.lit(newest))
    )
    outcome = validate_and_stage(records, work_dir(spark, "latest-staging"), min_survival)
    append_partitioned(outcome.valid, history_path)
    return read_history(spark, history_path)


def process_backfill(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Rebuild the whole history from an archive of raw records.

    All records are deduplicated together and gated once; on success every
    partition of ``history_path`` is replaced, so dates the archive lacks
    disappear.  Running it twice gives the same history.
    """
    outcome = validate_and_stage(records, work_dir(spark, "backfill-staging"), min_survival)
    overwrite_partitioned(outcome.valid, history_path)
    return read_history(spark, history_path)


def merge_into_history(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Upsert validated observations into the history without duplicates.

    New rows are processed together (dedup across files, one gate).  A new
    row matching stored rows on every column but ``last_updated`` (NULL
    matching NULL) raises those rows' ``last_updated`` to the greater of the
    two; other new rows are inserted once.  Only dates that new rows touch
    are read and rewritten (dynamic overwrite of those partitions); stored
    rows of those dates without a match are written back unchanged.
    Merging the same input again changes nothing.
    """
    outcome = validate_and_stage(records, work_dir(spark, "merge-staging"), min_survival)
    incoming = outcome.valid.groupBy(*MATCH_COLUMNS).agg(
        F.max("last_updated").alias("last_updated")
    )
    dates = touched_dates(incoming)
    if not dates:
        return read_history(spark, history_path)
    stored = read_history(spark, history_path).filter(dates_filter(dates))
    new_lu = incoming.withColumnRenamed("last_updated", "__new_lu")
    updated = null_safe_join(stored, new_lu, MATCH_COLUMNS, "left").withColumn(
        "last_updated", F.greatest("last_updated", "__new_lu")
    )
    inserted = null_safe_join(
        incoming, stored.select(*MATCH_COLUMNS), MATCH_COLUMNS, "left_anti"
    )
    merged = updated.select(*PROCESSED_COLUMNS).unionByName(
        inserted.select(*PROCESSED_COLUMNS)
    )
    staged = stage(merged, work_dir(spark, "merge-result"))
    replace_partitions(staged, history_path)
    return read_history(spark, history_path)


def compact_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Collapse repeated observations of the history in place.

    Rows equal on every column but ``last_updated`` (NULL matching NULL, NaN
    matching NaN) become one row with the greatest ``last_updated``.  Only
    dates holding a repeat are rewritten; clean dates are not touched.
    Idempotent.
    """
    history = read_history(spark, history_path)
    grouped = history.groupBy(*MATCH_COLUMNS).agg(
        F.max("last_updated").alias("last_updated"),
        F.count(F.lit(1)).alias("__copies"),
    )
    dirty = grouped.filter(F.col("__copies") > 1).select(PARTITION_COLUMN).distinct()
    compacted = grouped.join(
        F.broadcast(dirty.withColumnRenamed(PARTITION_COLUMN, "__d")),
        F.col(PARTITION_COLUMN).eqNullSafe(F.col("__d")),
        "left_semi",
    ).select(*PROCESSED_COLUMNS)
    staged = stage(compacted, work_dir(spark, "compact-staging"))
    replace_partitions(staged, history_path)
    return read_history(spark, history_path)


ANALYTICS_TABLES = (
    "current_price_ranking",
    "current_market_cap_order",
    "avg_market_cap_ranking",
    "avg_price_ranking",
    "volume_ratio_ranking",
    "top_performing_assets",
)


def publish_analytics(
    spark: SparkSession, history: DataFrame, analytics_root: str
) -> DataFrame:
    """Publish the six analytics tables as one release and return the leaderboard.

    The two current-date tables replace only their date's rows, so a re-run on
    the same day does not duplicate them.  The four per-asset tables are
    replaced.  :func:`quotegrid.sources.releases.read_release` reads them.
    """
    release = Release(spark, analytics_root)
    add_current(release, history)
    board = add_per_asset(spark, release, history)
    release.finish()
    return board


def add_current(release: Release, history: DataFrame) -> None:
    """Add the latest date's price ranking and cap order."""
    release.write_dates("current_price_ranking", current_price_ranking(history))
    release.write_dates("current_market_cap_order", current_rows(history))


def add_per_asset(spark: SparkSession, release: Release, history: DataFrame) -> DataFrame:
    """Add the four per-asset tables and return the leaderboard.

    Metrics and their ranks are computed in one pass over the history and
    staged once; the four tables are projections of that small staged table.
    """
    staged = stage(ranked_metrics(asset_metrics(history)), work_dir(spark, "metrics"))
    release.write("avg_market_cap_ranking", staged.select("name", "avg_market_cap", "avg_market_cap_rank"))
    release.write("avg_price_ranking", staged.select("name", "average_price", "avg_price_rank"))
    release.write(
        "volume_ratio_ranking",
        staged.filter(F.col("vol_market_rank").isNotNull()).select(
            "name", "vol_market_ratio", "total_volume", "vol_market_rank"
        ),
    )
    board = leaderboard_from_ranked(staged, "name", cut_lineage=False).orderBy("top_performing_rank", "name")
    return release.write("top_performing_assets", board).orderBy("top_performing_rank", "name")


def run_daily_job(
    spark: SparkSession,
    snapshot_files: DataFrame,
    history_path: str,
    analytics_root: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Ingest the newest snapshot, then publish all analytics.

    A failing gate stops the run before anything is appended or published.
    """
    history = process_latest(spark, snapshot_files, history_path, min_survival)
    return publish_analytics(spark, history, analytics_root)


def run_pipeline(
    spark: SparkSession,
    records: DataFrame,
    landing_root: str,
    history_path: str,
    analytics_root: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Land raw records, ingest the newest landed snapshot, publish analytics.

    ``records`` carries ``snapshot_file`` and the record columns, as fetched.
    Landing stores every snapshot (see
    :func:`quotegrid.sources.snapshots.land_snapshots`); only the snapshot
    whose name sorts last is then processed and gated, as the daily run does.
    """
    land_snapshots(records, landing_root)
    newest = newest_snapshot_file(spark, landing_root)
    return run_daily_job(spark, newest, history_path, analytics_root, min_survival)


def catch_up_daily_runs(
    spark: SparkSession,
    snapshot_files: DataFrame,
    history_path: str,
    analytics_root: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> tuple[DataFrame | None, dict[str, str]]:
    """One daily run per snapshot file, in name order, published as one release.

    Every file is deduplicated and gated on its own.  A file that fails its gate
    adds nothing.  All files go through each step together, so a long backlog
    takes no more steps than a short one; what the runs would have left behind
    one after the other follows from the order of the names.
    ``<analytics_root>/run_report`` holds one row per file: its counts, whether it
    passed, and the ids left without a valid row.

    Returns the published current-price table (None if no run succeeded) and
    what failed, by file name.  The names of failed files are the only thing
    that comes to the driver.
    """
    root, release = analytics_root.rstrip("/"), Release(spark, analytics_root)
    valid, report = _validate_each_file(snapshot_files, work_dir(spark, "catch-up-staging"), min_survival)
    replace_partitions(report, f"{root}/run_report", "file_name")
    failed = {r["file_name"]: r["error"] for r in report.filter("not passed").orderBy("file_name").collect()}
    first_run = report.filter("passed").agg(F.min("file_name")).first()[0]
    if first_run is None:
        return None, failed
    added = valid.join(report.filter("passed").select("file_name"), "file_name", "left_semi")
    current = _current_after_runs(read_history(spark, history_path), added, first_run)
    current = stage(current, work_dir(spark, "catch-up-current"))
    release.write_dates("current_price_ranking", daily_rankings(current, "current_price", "current_price_rank"))
    release.write_dates("current_market_cap_order", current)
    append_partitioned(added.select(*PROCESSED_COLUMNS), history_path)
    add_per_asset(spark, release, read_history(spark, history_path))
    release.finish()
    return read_release(spark, root).get("current_price_ranking"), failed


def _validate_each_file(snapshot_files: DataFrame, staging: str, min_survival: float) -> tuple[DataFrame, DataFrame]:
    """Valid rows with their ``file_name``, and a report with one row per file; both staged."""
    by = [SNAPSHOT_FILE]
    records = parse_snapshot_bodies(snapshot_files.filter("file_name is not null"), source_col=SNAPSHOT_FILE)
    staged = stage(with_rule_flags(dedup_observations(records, per_file=True, keep_text_flag=True)), staging)
    lost = rejected_ids(staged, by).groupBy(*by).agg(F.sort_array(F.collect_list("id")).alias("rejected_ids"))
    counts = validation_report(staged, min_survival, by).join(lost, by, "left").withColumnRenamed(SNAPSHOT_FILE, "file_name")
    # A file without a record has no counts yet.
    report = snapshot_files.select("file_name").distinct().join(counts, "file_name", "left")
    report = report.fillna(0, ["rows_before", "rows_after"]).fillna(False, ["passed"])
    error = F.format_string(GATE_ERROR, "rows_after", "rows_before", F.lit(f"{min_survival:.0%}"))
    report = report.select(
        "rows_before",
        "rows_after",
        F.coalesce("rejected_ids", F.array().cast("array<string>")).alias("rejected_ids"),
        "passed",
        F.when(~F.col("passed"), error).alias("error"),
        "file_name",
    )
    valid = staged.filter(F.col(VALID)).select(F.col(SNAPSHOT_FILE).alias("file_name"), *PROCESSED_COLUMNS)
    return valid, stage(report, f"{staging}_report")


def _current_after_runs(stored: DataFrame, added: DataFrame, first_run: str) -> DataFrame:
    """Rows of every date that was the latest after some run, as its last such run saw them.

    ``added`` has the rows of successful runs with their ``file_name``, the
    smallest being ``first_run``.  A date is the latest from the run that brings
    it until a run brings a later one; rows that come for it afterwards are left
    out.
    """
    columns = [*CURRENT_COLUMNS, "file_name"]
    # Stored rows come before every run.
    rows = stored.withColumn("file_name", F.lit("")).select(columns).union(added.select(columns))
    dates = rows.filter(F.col(PARTITION_COLUMN).isNotNull()).groupBy(PARTITION_COLUMN).agg(F.min("file_name").alias("since"))
    # One row per date, so this window stays small.
    later = Window.orderBy(F.desc(PARTITION_COLUMN)).rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.withColumn("until", F.min("since").over(later))
    dates = dates.filter(F.col("until").isNull() | (F.greatest("since", F.lit(first_run)) < F.col("until")))
    seen = rows.join(dates.select(PARTITION_COLUMN, "until"), PARTITION_COLUMN)
    return seen.filter("until is null or file_name < until").select(*CURRENT_COLUMNS)


def quarantine_rejected(spark: SparkSession, records: DataFrame, history_path: str) -> DataFrame:
    """Write observations that fail validation to ``<history_path>_quarantine``."""
    target = f"{history_path.rstrip('/')}_quarantine"
    overwrite_table(quarantine(with_rule_flags(dedup_observations(records, keep_text_flag=True))), target)
    return spark.read.parquet(target)


__all__ = [
    "QualityGateError",
    "compact_history",
    "merge_into_history",
    "process_backfill",
    "process_latest",
    "publish_analytics",
    "run_daily_job",
    "run_pipeline",
    "validate_and_stage",
]
