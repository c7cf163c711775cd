"""Skew-tolerant window operators: lags, running totals and row numbers for groups of any size.

Each operator shuffles the rows once, by group and slice (see :mod:`tellsign.operators.slices`).
A slice needs only one summary row from each preceding slice, and the number of slices is bounded.
Sorting is ascending with nulls first. The input is scanned several times, so materialize it if it
is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.operators.slices import (
    PIECE,
    SLICE,
    RangeBoundaries,
    as_struct,
    compute_group_boundaries,
    compute_table_boundaries,
    repartition_by_size,
    literal_array,
)
from tellsign.operators.tables import filter_not_null, record, union_all


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in the same group, or null for a group's first row.

    Args:
        order_by: Sort keys that uniquely order the rows of each group.
        columns: Maps each output column to the orderable source column to lag.
    """
    # A slice's last row is its boundary. With the source columns as trailing sort keys, the
    # boundary holds the next slice's first lag values, which avoids a pass to find the last rows.
    boundaries = compute_group_boundaries(df, keys, [*order_by, *columns.values()])
    lag_defaults = (
        boundaries.opening_point()[len(order_by) :]
        if boundaries.count
        else [F.lit(None)] * len(columns)
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    # Only the SQL form of lag accepts a column as its default.
    lag_exprs = {
        name: F.call_function("lag", source, F.lit(1), default).over(slice_window)
        for (name, source), default in zip(columns.items(), lag_defaults)
    }
    return (
        _repartition_for_window(df, boundaries, SLICE)
        .withColumns(lag_exprs)
        .drop(SLICE, PIECE)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    value: Column,
    *,
    sorts: int = 1,
) -> DataFrame:
    """Add the cumulative sum of a non-null value within each group, including the current row.

    Args:
        sorts: The number of times each row is sorted before the next shuffle. The target partition
            size is divided by this factor.
    """
    boundaries = compute_group_boundaries(df, keys, order_by)
    piece_window = Window.partitionBy(*keys, PIECE).orderBy(*order_by)
    result = _repartition_for_window(df, boundaries, PIECE, sorts).withColumn(
        output_col, F.sum(value).over(_cumulative_frame(piece_window))
    )
    return _combine_with_preceding_slices(
        result, df, boundaries, output_col, value
    ).drop(SLICE, PIECE)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the cumulative maximum within each group, including the current row and ignoring nulls."""
    boundaries = compute_group_boundaries(df, keys, order_by)
    piece_window = Window.partitionBy(*keys, PIECE).orderBy(*order_by)
    result = _repartition_for_window(df, boundaries, PIECE).withColumn(
        output_col, F.max(value).over(_cumulative_frame(piece_window))
    )
    return _combine_with_preceding_slices(
        result, df, boundaries, output_col, value, F.max, F.greatest
    ).drop(SLICE, PIECE)


def sort_with_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
    *,
    keys: Sequence[str] = (),
    group_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sort globally by ``keys`` and ``order_by``, and add running totals such as row numbers.

    The output partitions are also in order, so writing the result needs no second sort.

    Args:
        totals: Maps each output column to a non-null value to sum cumulatively over the table.
        group_totals: Like ``totals``, but the sums reset for each group of ``keys``.
    """
    # Named sort keys let Spark reuse one sort for the windows and the final ordering.
    sort_keys = {f"_order{index}": as_column(key) for index, key in enumerate(order_by)}
    df = df.withColumns(sort_keys)
    boundaries = compute_table_boundaries(df, keys, list(sort_keys))
    sliced_df = boundaries.place(df, every_row=True)
    group_cols = [*keys, PIECE] if group_totals else list(keys)
    slice_window = _cumulative_frame(
        Window.partitionBy(SLICE).orderBy(*group_cols, *sort_keys)
    )
    piece_window = _cumulative_frame(
        Window.partitionBy(SLICE, *group_cols).orderBy(*sort_keys)
    )
    offsets = _compute_slice_offsets(sliced_df, boundaries, totals)
    result = sliced_df.repartitionById(boundaries.count + 1, SLICE).withColumns(
        {
            name: F.sum(value).over(slice_window) + offsets[name]
            for name, value in totals.items()
        }
    )
    for name, value in (group_totals or {}).items():
        result = result.withColumn(name, F.sum(value).over(piece_window))
        result = _combine_with_preceding_slices(result, df, boundaries, name, value)
    return result.sortWithinPartitions(SLICE, *group_cols, *sort_keys).drop(
        SLICE, PIECE, *sort_keys
    )


def count_active_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    output_col: str,
    spread: str = "row_id",
) -> DataFrame:
    """Add to each probe row the count of same-key intervals with ``opens <= timestamp < closes``.

    This sweep-line algorithm answers "how many events in the last five minutes" without a range
    join: each interval emits +1 at its start and -1 at its end, and probes read the running total.

    Args:
        intervals: The keys, ``opens`` and ``closes``, which is null for an open-ended interval.
        spread: A tiebreaker column in both DataFrames that lets rows with the same timestamp be
            split across tasks.
    """
    endpoints = F.array(
        record(timestamp=F.col("opens"), _change=1),
        record(timestamp=F.col("closes"), _change=-1),
    )
    deltas = filter_not_null(
        intervals.select(*keys, spread, F.inline(endpoints)), "timestamp"
    )
    timeline = union_all([probes.withColumn("_change", F.lit(0)), deltas])
    is_probe = F.col("_change") == 0
    deltas_first_order = ["timestamp", is_probe, spread]
    counted = with_running_total(
        timeline, keys, deltas_first_order, output_col, F.col("_change")
    )
    return counted.filter(is_probe).select(*probes.columns, output_col)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the limit below the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def _repartition_for_window(
    df: DataFrame, boundaries: RangeBoundaries, split_col: str, sorts: int = 1
) -> DataFrame:
    """Assign slices and bound partition sizes for a window over the keys and ``split_col``."""
    partition_cols = (
        [*boundaries.keys, split_col] if boundaries.count else boundaries.keys
    )
    return repartition_by_size(
        boundaries.place(df), partition_cols, boundaries.rows * sorts
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_offset(total: Column, earlier: Column) -> Column:
    return total + F.coalesce(earlier, F.lit(0))


def _combine_with_preceding_slices(
    result: DataFrame,
    df: DataFrame,
    boundaries: RangeBoundaries,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = _add_offset,
) -> DataFrame:
    """Combine each piece's running aggregate with the aggregate of the group's preceding pieces."""
    if not boundaries.count:
        return result
    piece_key = as_struct([*boundaries.keys, PIECE])
    sliced_df = boundaries.place(df.filter(boundaries.is_cut))
    piece_aggregates = sliced_df.groupBy(*boundaries.keys, PIECE).agg(
        aggregate(value).alias("_own")
    )
    group_window = Window.partitionBy(*boundaries.keys).orderBy(PIECE)
    preceding_aggregate = aggregate(F.col("_own")).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: there are at most three pieces per boundary, and boundaries are capped.
    offsets = F.broadcast(
        piece_aggregates.select(
            piece_key.alias("_of"), preceding_aggregate.alias("_earlier")
        )
    )
    return (
        result.join(
            offsets, F.when(boundaries.is_cut, piece_key) == F.col("_of"), "left"
        )
        .withColumn(output_col, combine(F.col(output_col), F.col("_earlier")))
        .drop("_of", "_earlier")
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, boundaries: RangeBoundaries, totals: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each total's sum over the preceding slices. Collects one row per slice to the driver."""
    sums = sliced_df.groupBy(SLICE).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    sums_by_slice = {row[SLICE]: row for row in sums.collect()}
    offsets = {}
    for name in totals:
        slice_sums = (
            sums_by_slice[index][name] if index in sums_by_slice else 0
            for index in range(boundaries.count)
        )
        prefix_sums = literal_array(
            map(str, accumulate(slice_sums, initial=0)), sums.schema[name].dataType
        )
        offsets[name] = F.get(prefix_sums, F.col(SLICE))
    return offsets
