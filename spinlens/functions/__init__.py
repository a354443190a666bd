"""Reusable column expressions, bins and statistics."""

from spinlens.functions.bins import (GAP_BINS, PLAY_DAY_BINS, RTP_BINS, SPIN_BINS,
                                     STUDY_PLAY_DAY_BINS, STUDY_SPIN_BINS, Bins)
from spinlens.functions.columns import (count_where, day_of, nan_to_null, pct, ratio,
                                        round_half_up)
from spinlens.functions.stats import (bracketed_quantiles, exact_percentile, exact_percentiles,
                                      median, value_above_share)

__all__ = [
    "Bins", "GAP_BINS", "PLAY_DAY_BINS", "RTP_BINS", "SPIN_BINS", "STUDY_PLAY_DAY_BINS",
    "STUDY_SPIN_BINS", "count_where", "day_of", "nan_to_null", "pct", "ratio",
    "round_half_up", "bracketed_quantiles", "exact_percentile", "exact_percentiles", "median",
    "value_above_share",
]
