"""Numeric expressions whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,2)"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_money(amount: ColumnOrName) -> Column:
    """Round an amount to cents as a decimal that sums exactly. Null and non-finite become 0."""
    return F.when(is_finite(amount), as_column(amount)).otherwise(0.0).cast(MONEY_TYPE)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum the value over the rows that match the condition; 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def log1p_clipped(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)`` for right-skewed metrics, treating null and negative values as 0."""
    return F.log1p(F.greatest(as_column(value).cast("double"), F.lit(0.0)))
