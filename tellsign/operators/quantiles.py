"""Exact quantiles, medians and median absolute deviations (MAD) for groups of any size.

Spark's ``percentile`` holds all of a group's values in the memory of one task. Here, small groups
are ranked with a window function, which can spill to disk. Large groups are split into value ranges
and never shuffled in full: each range's count, minimum and maximum identify the few ranges that can
contain the target rank, and only their rows are sorted.

Values are cast to double, and nulls are ignored.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.functions.robust import abs_deviation
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.slices import PIECE, SLICE, as_struct, compute_group_boundaries
from tellsign.operators.tables import filter_not_null
from tellsign.sources.scratch import materialize

_VALUE = "_value"


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    fractions: Sequence[float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Return the keys, ``fraction``, ``quantile`` and ``count`` for each group and fraction.

    If ``keys`` is empty, the whole table is treated as one group.

    Args:
        interpolate: If true, interpolate linearly at zero-based index ``(count - 1) * fraction``.
            Otherwise use the nearest-rank method: the lowest value that is greater than or equal to
            at least this fraction of the group.
    """
    if not all(0 <= q <= 1 for q in fractions):
        raise ValueError(f"quantiles lie between 0 and 1, unlike {fractions}")
    small_groups, large_groups = _split_by_group_size(
        df.select(*keys, as_column(value).alias(_VALUE)), keys
    )
    exploded_fractions = F.explode(
        F.array(*[F.lit(Decimal(str(q))) for q in set(fractions)])
    )
    fraction = F.col("fraction")
    count = F.col("count")
    rank = (count - 1) * fraction + 1 if interpolate else F.ceil(count * fraction)
    group_cols = [*keys, "fraction"]
    ranked = _rank_values(
        small_groups.withColumn("fraction", exploded_fractions), group_cols
    )
    result = _value_at_rank(ranked, group_cols, rank, "quantile")
    if large_groups is not None:
        ranges = _ranges(large_groups, keys).withColumn("fraction", exploded_fractions)
        result = result.unionByName(
            _select_order_statistic(
                large_groups.drop(*keys), ranges, group_cols, rank, "quantile"
            )
        )
    return result.select(*keys, fraction.cast("double"), "quantile", "count")


def compute_robust_baselines(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return the keys, ``count``, ``median`` and unscaled ``mad`` of each group.

    The median of an even number of values is the mean of the middle two.
    """
    small_groups, large_groups = _split_by_group_size(
        df.select(*keys, as_column(value).alias(_VALUE)), keys
    )
    baselines = _small_group_baselines(small_groups, keys)
    if large_groups is None:
        return baselines
    return baselines.unionByName(
        _large_group_baselines(
            large_groups.drop(*keys), _ranges(large_groups, keys), keys
        )
    )


def compute_trailing_baselines(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    day: Column,
    needs_baseline: Column,
    lookback_days: int,
) -> DataFrame:
    """Compute robust baselines over the ``lookback_days`` days before each ``as_of`` date.

    A key's ``as_of`` dates are those with a row that satisfies ``needs_baseline``. Keys and dates
    must not be null. In small groups, each row is replicated for every ``as_of`` date whose lookback
    window includes it. In large groups, only the daily summaries of the value ranges are replicated.
    """
    dated_df = df.withColumn("_day", day)
    # The collected set is bounded: each key has at most one entry per calendar date.
    as_of_dates = materialize(
        dated_df.filter(needs_baseline)
        .groupBy(*keys)
        .agg(F.collect_set("_day").alias("_dates"))
    )
    in_lookback = F.datediff("as_of", "_day").between(1, lookback_days)

    def explode_as_of_dates(rows: DataFrame) -> DataFrame:
        matching_dates = F.filter(
            "_dates", lambda as_of: F.datediff(as_of, "_day").between(1, lookback_days)
        )
        with_dates = lookup_join(rows, as_of_dates, keys, "inner")
        return with_dates.withColumn("as_of", F.explode(matching_dates)).drop("_dates")

    history = dated_df.select(*keys, "_day", as_column(value).alias(_VALUE))
    small_groups, large_groups = _split_by_group_size(
        history, keys, fan_out=lookback_days
    )
    group_cols = [*keys, "as_of"]
    baselines = _small_group_baselines(explode_as_of_dates(small_groups), group_cols)
    if large_groups is None:
        return baselines
    daily_ranges = with_size_stats(_ranges(large_groups, [*keys, "_day"]))
    ranges = materialize(
        explode_as_of_dates(daily_ranges)
        .groupBy(*group_cols, PIECE)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )
    return baselines.unionByName(
        _large_group_baselines(
            large_groups.drop(*keys), ranges, group_cols, in_lookback
        )
    )


def _split_by_group_size(
    values: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split the non-null values into those of small groups and those of large groups.

    The large groups are materialized and labelled by piece, or None if there are none.
    """
    non_null_df = filter_not_null(values, _VALUE).withColumn(
        _VALUE, F.col(_VALUE).cast("double")
    )
    boundaries = compute_group_boundaries(non_null_df, keys, [_VALUE], fan_out=fan_out)
    if not boundaries.count:
        return non_null_df, None
    large_groups = materialize(
        boundaries.place(non_null_df.filter(boundaries.is_cut)).drop(SLICE)
    )
    return non_null_df.filter(~boundaries.is_cut), large_groups.withColumn(
        PIECE, as_struct([*keys, PIECE])
    )


def _median_rank() -> Column:
    return (F.col("count") + 1) / 2


def _rank_values(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy(_VALUE)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values.withColumns(
        {
            "_rank": F.row_number().over(ordered_window),
            "count": F.count("*").over(unbounded_window),
        }
    )


def _value_at_rank(
    ranked: DataFrame, group_cols: Sequence[str], rank: Column, output_col: str
) -> DataFrame:
    """Return each group's value at ``rank``, interpolating linearly if the rank is fractional."""
    lower = F.min(_VALUE)
    upper = F.min(F.when(F.col("_rank") >= F.ceil(rank), F.col(_VALUE)))
    weight = (rank - F.floor(rank)).cast("double")
    return (
        ranked.filter(F.col("_rank") >= F.floor(rank))
        .groupBy(*group_cols, "count")
        .agg((lower + (upper - lower) * weight).alias(output_col))
    )


def _small_group_baselines(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the median and MAD in a single shuffle, for groups that fit in one task."""
    group_window = Window.partitionBy(*group_cols)
    is_median_row = F.abs(F.col("_rank") - _median_rank()) < 1
    deviation = abs_deviation(_VALUE, "median")
    return (
        _rank_values(values, group_cols)
        .withColumn(
            "median", F.avg(F.when(is_median_row, F.col(_VALUE))).over(group_window)
        )
        .withColumn("_rank", F.row_number().over(group_window.orderBy(deviation)))
        .filter(is_median_row)
        .groupBy(*group_cols, "count", "median")
        .agg(F.avg(deviation).alias("mad"))
    )


def _ranges(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return values.groupBy(*group_cols, PIECE).agg(
        F.count("*").alias("_rows"),
        F.min(_VALUE).alias("_low"),
        F.max(_VALUE).alias("_high"),
    )


def _large_group_baselines(
    values: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    member: Column | None = None,
) -> DataFrame:
    """Compute the median and MAD of large groups, reusing the value ranges to bound deviations."""
    medians = materialize(
        _select_order_statistic(
            values, ranges, group_cols, _median_rank(), "median", member=member
        )
    )
    medians_by_group = medians.select(F.struct(*group_cols).alias("_group"), "median")
    low = F.col("_low")
    high = F.col("_high")
    median = F.col("median")
    deviation_ranges = ranges.join(
        medians_by_group, F.struct(*group_cols) == F.col("_group")
    ).withColumns(
        {
            "_low": F.greatest(low - median, median - high, F.lit(0.0)),
            "_high": F.greatest(high - median, median - low),
        }
    )
    deviation = abs_deviation(_VALUE, median)
    return _select_order_statistic(
        values,
        deviation_ranges,
        [*group_cols, "median"],
        _median_rank(),
        "mad",
        deviation,
        member,
    )


def _select_order_statistic(
    values: DataFrame,
    ranges: DataFrame,
    group_cols: Sequence[str],
    rank: Column,
    output_col: str,
    measure: ColumnOrName = _VALUE,
    member: Column | None = None,
) -> DataFrame:
    """Return each group's ``measure`` at ``rank``, sorting only the pieces that can contain it.

    Args:
        ranges: The row count and the bounds of ``measure`` for each group and piece.
        member: A predicate for the rows of a piece that belong to the group. Defaults to all rows.
    """
    candidates = lookup_join(
        values,
        with_size_stats(_find_candidate_ranges(ranges, group_cols, rank)),
        [PIECE],
        "inner",
    )
    value_counts = (
        (candidates if member is None else candidates.filter(member))
        .groupBy(*group_cols, "count", "_skipped", as_column(measure).alias(_VALUE))
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_count = F.col("_skipped") + F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(_VALUE)
    )
    return _value_at_rank(
        value_counts.withColumn("_rank", cumulative_count), group_cols, rank, output_col
    )


def _find_candidate_ranges(
    ranges: DataFrame, group_cols: Sequence[str], rank: Column
) -> DataFrame:
    """Return the pieces that can contain ``rank`` and the number of rows known to precede it.

    The value at that rank is bounded below by assuming every row equals its range's minimum, and
    above by assuming every row equals its range's maximum.
    """
    group_window = Window.partitionBy(*group_cols)
    low, high = F.col("_low"), F.col("_high")
    lower_bound = F.min(F.when(F.col("_rank_if_low") >= F.floor(rank), low)).over(
        group_window
    )
    upper_bound = F.min(F.when(F.col("_rank_if_high") >= F.ceil(rank), high)).over(
        group_window
    )
    is_before = F.col("_before")
    return (
        ranges.withColumns(
            {
                "count": F.sum("_rows").over(group_window),
                "_rank_if_low": F.sum("_rows").over(group_window.orderBy(low)),
                "_rank_if_high": F.sum("_rows").over(group_window.orderBy(high)),
            }
        )
        .withColumns({"_before": high < lower_bound, "_after": low > upper_bound})
        .withColumn(
            "_skipped",
            F.sum(F.when(is_before, F.col("_rows")).otherwise(0)).over(group_window),
        )
        .filter(~is_before & ~F.col("_after"))
        .select(*group_cols, PIECE, "count", "_skipped")
    )
