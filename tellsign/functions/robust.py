"""The modified z-score of Iglewicz and Hoaglin, which is robust to outliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column

# The median absolute deviation (MAD) of a standard normal distribution.
MAD_SCALE_FACTOR = 0.6745
# Replaces a MAD of zero, so a user with a constant transfer size is only flagged for a deviation
# of gigabytes.
FALLBACK_MAD = 1e9


def abs_deviation(value: ColumnOrName, median: ColumnOrName) -> Column:
    """Return the absolute deviation of a value from its group's median."""
    return F.abs(as_column(value) - as_column(median))


def guard_mad(mad: ColumnOrName, fallback: float = FALLBACK_MAD) -> Column:
    """Replace a zero or null MAD with the fallback, so that it is safe to divide by."""
    return F.when(as_column(mad) != 0, as_column(mad)).otherwise(fallback)


def robust_z_score(
    value: ColumnOrName, median: ColumnOrName, mad: ColumnOrName
) -> Column:
    """Return the signed distance from the median, in standard deviations estimated from the MAD."""
    return F.try_divide(
        MAD_SCALE_FACTOR * (as_column(value) - as_column(median)), as_column(mad)
    )
