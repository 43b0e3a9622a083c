"""Ratios, binning and error metrics. Undefined results are null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_WIDTH = 5
CHART_BINS = 30

# Prevents floating-point error from assigning a value exactly on a bin edge to the lower bin.
_EDGE_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def null_if_zero(count: Column) -> Column:
    return F.when(count != 0, count)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(100.0 * numerator, denominator)


def sparsity_percent(n_entries: Column, n_users: Column, n_games: Column) -> Column:
    """Return the percentage of empty user-game matrix cells. The size is a double because it can exceed 64 bits."""
    return 100.0 * (1.0 - F.try_divide(n_entries, n_users.cast("double") * n_games))


def floor_to_band(count: Column, width: int = BAND_WIDTH) -> Column:
    """Round the count down to the nearest multiple of `width`."""
    return count - count % width


def bin_number(
    value: Column, low: Column, high: Column, n_bins: int = CHART_BINS
) -> Column:
    """Return the value's index among `n_bins` equal-width bins from `low` to `high`. The last bin includes `high`."""
    bin_index = F.floor(
        F.try_divide(n_bins * (value - low), high - low) + _EDGE_TOLERANCE
    )
    return F.least(F.coalesce(bin_index, F.lit(0)), F.lit(n_bins - 1)).cast("int")


def quantise_score(score: Column, decimals: int) -> Column:
    """Convert a small score to a fixed-point integer sort key. This is much cheaper than Spark's rounding."""
    return F.floor(score * 10.0**decimals + 0.5)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows that have both values. Unlike `corr`, a constant column gives null.

    Constant columns are detected with min and max, because the standard deviation accumulates rounding error as
    partitions are merged.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def mean_absolute(value: Column) -> Column:
    return F.avg(F.abs(value))
