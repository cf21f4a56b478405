"""Exact rounding of means and ratios, and the weighted leaderboard score.

Rounding is half away from zero on the *exact* decimal value, which a
double computation gets wrong on some halves (``round(0.5005, 3)`` after a
floating sum).  Means are summed as ``decimal(38, 18)`` (each double taken
as its shortest decimal text, which is how Spark casts doubles to decimals)
and divided in decimal arithmetic.  Ratios take a double fast path and fall
back to decimal arithmetic only where the double quotient lies near a
rounding half, so exactness costs nothing on almost every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,18)"

# Distance from a rounding half, in units of the last kept place, below
# which a double quotient is re-derived in decimal arithmetic.
_NEAR_HALF = 1e-4

# Weights of the leaderboard score over the capitalisation, price and
# volume-ratio ranks: 0.4, 0.4 and 0.2, written as fifths.
DEFAULT_SCORE_WEIGHTS = (2, 2, 1)
SCORE_WEIGHT_DENOMINATOR = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(values: str | Column) -> Column:
    """Aggregate: exact decimal sum of doubles (shortest decimal text each)."""
    return F.sum(_col(values).cast(EXACT_DECIMAL))


def exact_mean_half_up(total: str | Column, count: str | Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places``, as double.

    ``total`` is an exact decimal sum (see :func:`exact_sum`), ``count`` a row
    count.  NULL when ``count`` is zero or NULL.
    """
    n = F.when(_col(count) > 0, _col(count)).cast("decimal(20,0)")
    return F.round(_col(total) / n, places).cast("double")


def volume_cap_ratio(volume: str | Column, cap: str | Column, places: int = 5) -> Column:
    """``volume / cap`` rounded half away from zero to ``places``, exactly.

    NULL when either side is NULL or ``cap`` is zero.  The double quotient is
    used unless it lies within ``1e-4`` of a rounding half at ``places``;
    there the quotient of the exact decimals decides.
    """
    v = _col(volume)
    c = _col(cap)
    safe_cap = F.when(c != 0, c)
    quick = v / safe_cap.cast("double")
    scaled = quick * F.lit(10.0**places)
    frac = scaled - F.floor(scaled)
    near_half = F.abs(frac - F.lit(0.5)) < F.lit(_NEAR_HALF)
    exact = F.round(
        v.try_cast(EXACT_DECIMAL) / safe_cap.cast("decimal(20,0)"), places
    ).cast("double")
    fast = F.round(quick, places)
    return F.when(near_half, F.coalesce(exact, fast)).otherwise(fast)


def guarded_ratio(volume: str | Column, cap: str | Column, places: int = 5) -> Column:
    """:func:`volume_cap_ratio` where the cap is positive; 0.0 where it is not.

    A NULL or non-positive cap gives 0.0; a NULL volume with a positive cap
    stays NULL.
    """
    c = _col(cap)
    return F.when(c > 0, volume_cap_ratio(volume, cap, places)).otherwise(F.lit(0.0))


def weighted_rank_score(
    ranks: Sequence[str | Column],
    weights: Sequence[int] = DEFAULT_SCORE_WEIGHTS,
    denominator: int = SCORE_WEIGHT_DENOMINATOR,
) -> Column:
    """Weighted sum of ranks rounded half up to a whole number, as double.

    Weights are integers over a common ``denominator`` (0.4, 0.4, 0.2 are
    2/5, 2/5, 1/5), so the sum is computed in exact integer arithmetic:
    ``floor((2 * sum(w_i * r_i) + d) / (2 * d))``.
    """
    if len(ranks) != len(weights):
        raise ValueError("one weight per rank is required")
    num = None
    for r, w in zip(ranks, weights):
        term = _col(r).cast("bigint") * F.lit(int(w))
        num = term if num is None else num + term
    d = int(denominator)
    return F.floor((num * 2 + F.lit(d)) / F.lit(2 * d)).cast("double")
