"""Column builders: pure Spark expressions, evaluated inside whole-stage codegen."""

from quotegrid.functions.timestamps import (
    date_from_text,
    fetch_time_from_name,
    parse_timestamp,
    unparsable_text,
)
from quotegrid.functions.series import series_high, series_low, series_mean
from quotegrid.functions.numeric import (
    exact_mean_half_up,
    guarded_ratio,
    volume_cap_ratio,
    weighted_rank_score,
)

__all__ = [
    "date_from_text",
    "fetch_time_from_name",
    "parse_timestamp",
    "unparsable_text",
    "series_high",
    "series_low",
    "series_mean",
    "exact_mean_half_up",
    "guarded_ratio",
    "volume_cap_ratio",
    "weighted_rank_score",
]
