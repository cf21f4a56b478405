"""Validation rules, the survival gate and the audit outputs.

Every rule is a boolean column computed once over the deduplicated
observations; the valid rows, the quarantine, the per-rule counts, the report
and the rejected ids are all derived from that one flagged frame, so they
agree with each other by construction.

A value is *bad* when it is NULL, NaN or negative (zero is fine).  A row is
valid when none of the five critical columns is bad and ``total_volume`` is
strictly below ``market_cap``.  NaN needs its own test because ``NaN >= 0``
is true in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotegrid.operators.observations import TEXT_PRESENT
from quotegrid.schema import CRITICAL_COLUMNS, PARTITION_COLUMN, PROCESSED_COLUMNS

DEFAULT_MIN_SURVIVAL = 0.1

RULE_FLAGS = {c: f"bad_{c}" for c in CRITICAL_COLUMNS}
VOLUME_RULE = "volume_below_cap"
VOLUME_FLAG = "volume_not_below_cap"
FLAG_COLUMNS = list(RULE_FLAGS.values()) + [VOLUME_FLAG]
VALID = "__valid"

GATE_ERROR = "not enough valid observations to publish: %s of %s survived validation (more than %s required)"


class QualityGateError(RuntimeError):
    """Raised when too few observations survive validation to publish."""


def bad_value(c: str | Column) -> Column:
    """NULL, NaN or negative; never NULL itself."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col) | (col < 0)


def volume_not_below_cap(
    volume: str = "total_volume", cap: str = "market_cap"
) -> Column:
    """Both present numbers and the volume reaches the cap."""
    v, c = F.col(volume), F.col(cap)
    return (
        v.isNotNull()
        & c.isNotNull()
        & ~F.isnan(v)
        & ~F.isnan(c)
        & (v >= c)
    )


def with_rule_flags(obs: DataFrame, critical: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Add one flag per broken rule and the overall ``__valid`` column."""
    flags = {f"bad_{c}": bad_value(c) for c in critical}
    flags[VOLUME_FLAG] = volume_not_below_cap()
    out = obs.withColumns(flags)
    any_bad = None
    for name in flags:
        any_bad = F.col(name) if any_bad is None else any_bad | F.col(name)
    return out.withColumn(VALID, ~any_bad)


def valid_rows(flagged: DataFrame) -> DataFrame:
    """Valid observations, processed columns only."""
    return flagged.filter(F.col(VALID)).select(*PROCESSED_COLUMNS)


def quarantine(flagged: DataFrame) -> DataFrame:
    """Observations that fail validation, with the six rule flags."""
    return flagged.filter(~F.col(VALID)).select(*PROCESSED_COLUMNS, *FLAG_COLUMNS)


def rejection_reason_counts(flagged: DataFrame) -> DataFrame:
    """Six rows, one per rule, counting observations that fail it."""
    counts = flagged.agg(
        *[
            F.count_if(F.col(f"bad_{c}")).alias(c)
            for c in CRITICAL_COLUMNS
        ],
        F.count_if(F.col(VOLUME_FLAG)).alias(VOLUME_RULE),
    )
    rules = CRITICAL_COLUMNS + [VOLUME_RULE]
    return counts.unpivot([], rules, "rule", "failed_rows").select(
        "rule", F.col("failed_rows").cast("bigint")
    )


def gate_passes(rows_after: Column, rows_before: Column, min_survival: float) -> Column:
    """True when more than ``min_survival`` of the observations survive.

    Losing exactly 90% (with the default 0.1) fails, as does an empty input.
    """
    return (rows_before > 0) & (rows_after > F.lit(min_survival) * rows_before)


def validation_report(
    flagged: DataFrame, min_survival: float = DEFAULT_MIN_SURVIVAL, by: Sequence[str] = ()
) -> DataFrame:
    """One row: counts before and after validation and the gate outcome.

    With ``by`` there is one such row for each value of these columns.

    ``unparsed_timestamps`` counts observations whose ``last_updated`` text is
    present but unparsable; such observations have a NULL written date, and
    the flag column from :func:`dedup_observations` says whether text was
    present.
    """
    unparsed = F.col(PARTITION_COLUMN).isNull()
    if TEXT_PRESENT in flagged.columns:
        unparsed = unparsed & F.coalesce(F.col(TEXT_PRESENT), F.lit(False))
    else:
        unparsed = F.lit(False)
    report = flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col(VALID)).alias("rows_after"),
        F.count_if(unparsed).alias("unparsed_timestamps"),
    )
    return report.select(
        *by,
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_rejected"),
        "unparsed_timestamps",
        gate_passes(F.col("rows_after"), F.col("rows_before"), min_survival).alias(
            "passed"
        ),
    )


def rejected_ids(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ids (NULL is one id) none of whose observations is valid.

    With ``by`` this is decided apart for each value of these columns.

    One aggregate per id: ``max`` of the valid flag.  Map-side partial
    aggregation keeps a hot id to one row per map task.
    """
    per_id = flagged.groupBy(*by, "id").agg(F.max(F.col(VALID)).alias("__any_valid"))
    return per_id.filter(~F.col("__any_valid")).select(*by, "id")


def check_gate(report_row, min_survival: float = DEFAULT_MIN_SURVIVAL) -> None:
    """Raise :class:`QualityGateError` unless the report row passed."""
    if report_row is None or not report_row["passed"]:
        before = None if report_row is None else report_row["rows_before"]
        after = None if report_row is None else report_row["rows_after"]
        raise QualityGateError(GATE_ERROR % (after, before, f"{min_survival:.0%}"))
