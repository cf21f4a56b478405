"""Per-asset metrics over the history and the weighted leaderboard.

All per-asset metrics come from **one** ``groupBy`` of the history (partial
aggregation on the map side, so a coin with a third of all rows sends one
row per map task through the shuffle):

* ``avg_market_cap``: mean cap, every row counting once (exact decimal sum);
* ``average_price``: exact mean price, rounded half up to 3 places;
* ``vol_market_ratio`` / ``total_volume``: the peak of
  ``round(total_volume / market_cap, 5)`` over rows with both non-zero, and
  the greatest volume reaching it, as ``max(struct(ratio, volume))``.

Ranks are computed with the distributed :func:`with_rank`, in the order the
leaderboard needs: cap and price over all assets, the ratio over assets that
have one, then the score over named assets having all three.  Assets
dropped between steps leave gaps in the earlier ranks, which is intended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotegrid.functions.numeric import (
    DEFAULT_SCORE_WEIGHTS,
    SCORE_WEIGHT_DENOMINATOR,
    exact_mean_half_up,
    exact_sum,
    volume_cap_ratio,
    weighted_rank_score,
)
from quotegrid.operators.joins import null_safe_join
from quotegrid.operators.rank import rank_table, with_rank
from quotegrid.schema import LEADERBOARD_COLUMNS

PRICE_PLACES = 3
RATIO_PLACES = 5


def asset_metrics(history: DataFrame, key: str = "name") -> DataFrame:
    """One row per ``key`` value (NULL is one value) with the three metrics.

    ``vol_market_ratio`` and ``total_volume`` are NULL for an asset without a
    row where both volume and cap are non-zero.
    """
    ratio = volume_cap_ratio("total_volume", "market_cap", RATIO_PLACES)
    qualifies = (F.col("total_volume") != 0) & (F.col("market_cap") != 0)
    peak_candidate = F.when(
        qualifies, F.struct(ratio.alias("r"), F.col("total_volume").alias("v"))
    )
    agg = history.groupBy(key).agg(
        F.sum(F.col("market_cap").cast("decimal(38,0)")).alias("__cap_sum"),
        F.count("market_cap").alias("__cap_n"),
        exact_sum("current_price").alias("__price_sum"),
        F.count("current_price").alias("__price_n"),
        F.max(peak_candidate).alias("__peak"),
    )
    return agg.select(
        key,
        F.try_divide(
            F.col("__cap_sum").cast("double"), F.col("__cap_n").cast("double")
        ).alias("avg_market_cap"),
        exact_mean_half_up("__price_sum", "__price_n", PRICE_PLACES).alias(
            "average_price"
        ),
        F.col("__peak.r").alias("vol_market_ratio"),
        F.col("__peak.v").alias("total_volume"),
    )


def rank_avg_market_cap(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``metrics`` plus ``avg_market_cap_rank`` (highest mean cap first)."""
    return with_rank(metrics, "avg_market_cap", "avg_market_cap_rank", partition_by)


def rank_avg_price(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``metrics`` plus ``avg_price_rank`` (highest rounded mean price first)."""
    return with_rank(metrics, "average_price", "avg_price_rank", partition_by)


def rank_peak_ratio(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank assets that have a peak ratio, highest first; others are dropped."""
    having = metrics.filter(F.col("vol_market_ratio").isNotNull())
    return with_rank(having, "vol_market_ratio", "vol_market_rank", partition_by)


METRIC_RANKS = {
    "avg_market_cap": "avg_market_cap_rank",
    "average_price": "avg_price_rank",
    "vol_market_ratio": "vol_market_rank",
}


def ranked_metrics(metrics: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``metrics`` with all three metric ranks.

    Cap and price are ranked over every asset; the ratio over assets that
    have one (``vol_market_rank`` is NULL elsewhere).  The three metrics are
    stacked into (metric, value) rows and ranked in one pass with the metric
    as a group, then each metric's ranks are joined back on its value.
    """
    groups = list(partition_by)
    stacked = metrics.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("__metric"),
                        F.col(m).cast("double").alias("__value"),
                    )
                    for m in METRIC_RANKS
                ]
            )
        ).alias("__m"),
    ).select(*groups, "__m.__metric", "__m.__value")
    stacked = stacked.filter(
        ~((F.col("__metric") == "vol_market_ratio") & F.col("__value").isNull())
    )
    ranks = rank_table(stacked, "__value", "__rank", groups + ["__metric"])
    out = metrics
    for metric, rank_col in METRIC_RANKS.items():
        one = ranks.filter(F.col("__metric") == metric).select(
            *groups, F.col("__value").alias(metric), F.col("__rank").alias(rank_col)
        )
        how = "left" if metric == "vol_market_ratio" else "inner"
        out = null_safe_join(out, one, groups + [metric], how)
    return out


def leaderboard_from_ranked(
    ranked: DataFrame,
    key: str = "name",
    partition_by: Sequence[str] = (),
    weights: Sequence[int] = DEFAULT_SCORE_WEIGHTS,
    denominator: int = SCORE_WEIGHT_DENOMINATOR,
    cut_lineage: bool = True,
) -> DataFrame:
    """Score and rank named assets having all three metric ranks.

    With ``cut_lineage`` the scored table (one row per asset) is written to
    the session's checkpoint folder first (when the session has one), so the
    final rank plans over a stored table rather than re-deriving the metric
    ranks several times.
    """
    groups = list(partition_by)
    scored = ranked.filter(
        F.col(key).isNotNull() & F.col("vol_market_rank").isNotNull()
    ).withColumn(
        "top_performing_score",
        weighted_rank_score(
            ["avg_market_cap_rank", "avg_price_rank", "vol_market_rank"],
            weights,
            denominator,
        ),
    )
    if cut_lineage and scored.sparkSession.sparkContext.getCheckpointDir():
        scored = scored.checkpoint(eager=True)
    by_score = rank_table(
        scored, "top_performing_score", "top_performing_rank", groups, descending=False
    )
    board = null_safe_join(scored, by_score, groups + ["top_performing_score"])
    return board.select(*groups, key, *LEADERBOARD_COLUMNS)


def leaderboard_from_metrics(
    metrics: DataFrame,
    key: str = "name",
    partition_by: Sequence[str] = (),
    weights: Sequence[int] = DEFAULT_SCORE_WEIGHTS,
    denominator: int = SCORE_WEIGHT_DENOMINATOR,
    cut_lineage: bool = True,
) -> DataFrame:
    """Weighted leaderboard from per-asset metrics.

    ``partition_by`` ranks within groups (e.g. an as-of date) instead of
    globally.  Lower score is better; ``top_performing_rank`` ties share a
    rank and leave a gap.
    """
    return leaderboard_from_ranked(
        ranked_metrics(metrics, partition_by),
        key,
        partition_by,
        weights,
        denominator,
        cut_lineage,
    )


def leaderboard(history: DataFrame, key: str = "name") -> DataFrame:
    """Weighted leaderboard of ``key`` over the whole history, best first."""
    board = leaderboard_from_metrics(asset_metrics(history, key), key)
    return board.orderBy("top_performing_rank", F.col(key).asc())


def peak_ratio_rows(history: DataFrame, key: str = "name") -> DataFrame:
    """Each asset's peak ratio row with its price, cap and date, ranked.

    The peak row has the greatest ratio, then the greatest volume, then the
    latest date (NULL last), then the greatest price, then the greatest cap.
    """
    ratio = volume_cap_ratio("total_volume", "market_cap", RATIO_PLACES)
    qualifies = (F.col("total_volume") != 0) & (F.col("market_cap") != 0)
    rows = history.filter(qualifies).select(
        key,
        F.struct(
            ratio.alias("vol_market_ratio"),
            F.col("total_volume"),
            F.col("updated_date"),
            F.col("current_price"),
            F.col("market_cap"),
        ).alias("__row"),
    )
    peak = rows.groupBy(key).agg(F.max("__row").alias("__peak")).select(
        key,
        "__peak.vol_market_ratio",
        "__peak.total_volume",
        "__peak.current_price",
        "__peak.market_cap",
        "__peak.updated_date",
    )
    return with_rank(peak, "vol_market_ratio", "vol_market_rank")


def avg_market_cap_table(history: DataFrame, key: str = "name") -> DataFrame:
    """``(key, avg_market_cap, avg_market_cap_rank)`` over every asset."""
    metrics = asset_metrics(history, key).select(key, "avg_market_cap")
    return rank_avg_market_cap(metrics).select(key, "avg_market_cap", "avg_market_cap_rank")


def avg_price_table(history: DataFrame, key: str = "name") -> DataFrame:
    """``(key, average_price, avg_price_rank)`` over every asset."""
    metrics = asset_metrics(history, key).select(key, "average_price")
    return rank_avg_price(metrics).select(key, "average_price", "avg_price_rank")


def volume_ratio_table(history: DataFrame, key: str = "name") -> DataFrame:
    """``(key, vol_market_ratio, total_volume, vol_market_rank)`` for assets with a ratio."""
    metrics = asset_metrics(history, key).select(key, "vol_market_ratio", "total_volume")
    return rank_peak_ratio(metrics).select(
        key, "vol_market_ratio", "total_volume", "vol_market_rank"
    )


def join_metric_tables(
    avg_market_cap: DataFrame,
    avg_price: DataFrame,
    volume_ratio: DataFrame,
    key: str = "name",
) -> DataFrame:
    """Leaderboard from the three published metric tables.

    Inner joins on ``key``: an asset missing from any table drops out, and a
    NULL key never matches, so it drops out too.  Each side has one row per
    asset, so the joins are one-to-one; Spark broadcasts a side that is
    small enough and sort-merges otherwise.  Equal to :func:`leaderboard`.
    """
    joined = avg_market_cap.join(avg_price, key, "inner").join(
        volume_ratio.select(key, "total_volume", "vol_market_ratio", "vol_market_rank"),
        key,
        "inner",
    )
    return leaderboard_from_ranked(joined, key)
