"""Late records: add them to the history and correct what was published from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotegrid.operators.history import daily_rankings
from quotegrid.operators.joins import null_safe_join
from quotegrid.operators.rank import rank_table
from quotegrid.operators.validation import DEFAULT_MIN_SURVIVAL
from quotegrid.plans.pipeline import MATCH_COLUMNS, dates_filter, stage, touched_dates, validate_and_stage
from quotegrid.schema import PARTITION_COLUMN, PROCESSED_COLUMNS
from quotegrid.sources.history import append_partitioned, read_history, replace_partitions
from quotegrid.sources.tables import work_dir

PRICE, RANK = "current_price", "current_price_rank"


def _changes(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Per date that gained rows: rows before, rows added, and stored rows whose rank changes.

    Rows of one date and price share their rank, so ranks are compared by price.
    """
    keys = [PARTITION_COLUMN, PRICE]
    both = stored.select(*keys, F.lit(1).alias("stored"), F.lit(0).alias("added")).unionByName(
        added.select(*keys, F.lit(0).alias("stored"), F.lit(1).alias("added"))
    )
    counts = both.groupBy(*keys).agg(F.sum("stored").alias("stored"), F.sum("added").alias("added"))
    old = rank_table(stored.select(keys), PRICE, "old_rank", [PARTITION_COLUMN])
    new = rank_table(both.select(keys), PRICE, "new_rank", [PARTITION_COLUMN])
    ranked = null_safe_join(null_safe_join(counts, new, keys), old, keys, "left")
    return ranked.groupBy(PARTITION_COLUMN).agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("added").alias("added_rows"),
        # Prices that are new on a date have no stored rows to count.
        F.sum(F.when(F.col("old_rank") != F.col("new_rank"), F.col("stored")).otherwise(0)).alias("reranked_rows"),
    )


def republish_changed_dates(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    rankings_path: str,
    min_survival: float = DEFAULT_MIN_SURVIVAL,
) -> DataFrame:
    """Append late observations and replace the price rankings of the dates they change.

    ``rankings_path`` holds the daily price rankings published from the history.
    Observations that the history has already, whatever their update time, are
    left out, so that a second run adds nothing.  A failing survival gate changes
    nothing.

    The rankings are replaced before the history grows.  A run that dies in
    between is simply repeated: it finds the same rows missing from the history.

    Returns one row per changed date, see :func:`_changes`.
    """
    valid = validate_and_stage(records, work_dir(spark, "late-staging"), min_survival).valid
    history = read_history(spark, history_path)
    in_question = history.filter(dates_filter(touched_dates(valid)))
    missing = null_safe_join(valid, in_question.select(*MATCH_COLUMNS), MATCH_COLUMNS, "left_anti")
    added = stage(missing.select(*PROCESSED_COLUMNS), work_dir(spark, "late-rows"))
    dated = added.filter(F.col(PARTITION_COLUMN).isNotNull())
    stored = history.filter(dates_filter(touched_dates(dated)))
    changes = stage(_changes(stored, dated), work_dir(spark, "changed-dates"))
    replace_partitions(daily_rankings(stored.unionByName(dated), PRICE, RANK), rankings_path)
    append_partitioned(added, history_path)
    return changes
