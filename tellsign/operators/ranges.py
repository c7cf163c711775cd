"""Match numbers to ranges with a bucketed equi-join, avoiding a range join's all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import record
from tellsign.sources.scratch import materialize

# The domain is divided into at most 2 ** _BUCKET_BITS buckets, which caps the index's row count.
_BUCKET_BITS = 18


def with_narrowest_range(
    df: DataFrame,
    value_col: str,
    ranges: DataFrame,
    *,
    bounds: tuple[str, str],
    tiebreak: str,
    highest: int,
    name: str,
) -> DataFrame:
    """Add a struct column with the narrowest range that contains ``value_col``, or null if none does.

    Ranges may be nested, overlapping or duplicated. They are indexed by bucket, so each row joins to
    at most one index row and no aggregation is needed afterwards. When several ranges cover the same
    segment of a bucket, only the highest-priority one is indexed.

    Args:
        bounds: The columns with each range's inclusive lower and upper bounds.
        tiebreak: The column that breaks ties between ranges of equal width, lowest value first.
        highest: The maximum value of the domain, which starts at 0.
    """
    shift = max(highest.bit_length() - _BUCKET_BITS, 0)
    index = materialize(_build_bucket_index(ranges, bounds, tiebreak, highest, shift))
    matching_segments = F.filter(
        "_ranges",
        lambda segment: F.col(value_col).between(segment["first"], segment["last"]),
    )
    return (
        lookup_join(
            df.withColumn("_bucket", F.shiftright(value_col, shift)), index, ["_bucket"]
        )
        .withColumn(name, F.get(matching_segments, 0)["best"]["row"])
        .drop("_bucket", "_ranges")
    )


def _build_bucket_index(
    ranges: DataFrame, bounds: tuple[str, str], tiebreak: str, highest: int, shift: int
) -> DataFrame:
    """Return the distinct segments that ranges cover in each bucket, sorted by range priority."""
    low, high = map(F.col, bounds)
    clamped_low = F.greatest(low, F.lit(0))
    clamped_high = F.least(high, F.lit(highest))
    buckets = F.sequence(
        F.shiftright(clamped_low, shift), F.shiftright(clamped_high, shift)
    )
    bucket_start = F.shiftleft("_bucket", shift)
    priority = record(
        width=high.cast("decimal(20,0)") - low,
        tiebreak=F.col(tiebreak),
        row=F.struct(*ranges.columns),
    )
    return (
        ranges.filter(clamped_low <= clamped_high)
        .withColumn("_bucket", F.explode(buckets))
        .groupBy(
            "_bucket",
            F.greatest(clamped_low, bucket_start).alias("first"),
            F.least(clamped_high, bucket_start + (2**shift - 1)).alias("last"),
        )
        .agg(F.min(priority).alias("best"))
        .groupBy("_bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("best", "first", "last"))).alias(
                "_ranges"
            )
        )
    )
