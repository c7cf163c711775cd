"""Mitigate skew by splitting groups that are too large for one task into consecutive slices.

A window partitioned by a key sends all rows of that key to one task, and one probe account or
attacking address can account for a third of a log. The functions here choose *boundaries* in the
sort order, as a range partitioner does. A window partitioned by the key and the slice ID is then
balanced for any data distribution, and groups of ordinary size are not split.

Boundaries come from a small sample. They only determine which task receives a row: every row is
processed, and results are the same for any choice of boundaries.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.functions.text import LOSSLESS_JSON_OPTIONS

SLICE = "_slice"
PIECE = "_piece"

# Session config: groups with fewer rows than this are not worth splitting.
MIN_ROWS_SETTING = "spark.tellsign.minSliceRows"
MIN_ROWS = 20_000
# Session config: target number of rows per task, summed over all of its sorts.
TASK_ROWS_SETTING = "spark.tellsign.taskRows"
TASK_ROWS = 500_000
# Caps the subsample size and boundary count, and thus all per-slice data collected or broadcast.
MAX_SLICES = 32_768

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Log rows are far smaller than this, so file size divided by it is a lower bound on the row count.
_WIDE_ROW_BYTES = 512
# The size Spark reports for a source that it cannot estimate.
_UNKNOWN_SIZE = 2**63 - 1


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted range boundaries, used to assign rows to slices.

    Attributes:
        keys: The grouping columns.
        order: The sort keys within a group.
        points: The keys and sort keys of each boundary, taken from an actual row, as JSON.
        point_type: The schema of that JSON.
        group_hashes: The hash of each boundary's grouping keys.
        rows: The estimated row count, if :func:`compute_group_boundaries` sampled the table.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    points: Sequence[str] = ()
    point_type: StructType | None = None
    group_hashes: Sequence[int] = ()
    rows: int = 0

    @property
    def count(self) -> int:
        """The number of boundaries. 0 means that every group fits in a task."""
        return len(self.points)

    @cached_property
    def is_cut(self) -> Column:
        """Whether the row's group is split into slices."""
        if not self.count or not self.keys:
            return F.lit(self.count > 0)
        return F.xxhash64(*self.keys).isin(*set(self.group_hashes))

    def place(self, df: DataFrame, *, every_row: bool = False) -> DataFrame:
        """Add ``SLICE`` and ``PIECE`` IDs, both increasing in sort order. Unsplit groups get 0.

        The slice ID is the number of boundaries before the row. A piece is a slice, except that
        rows equal to its upper boundary form a separate piece. A heavily repeated value
        therefore never shares a piece with other values.

        The binary search uses one projection per step, which Spark compiles. Filter on
        :attr:`is_cut` and not on these columns: a filter would have all steps inlined into it.

        Args:
            every_row: Also assign IDs to the rows of unsplit groups.
        """
        sliced_df = df.withColumns({SLICE: F.lit(0), PIECE: F.lit(0)})
        if not self.count:
            return sliced_df
        sort_key = as_struct([*self.keys, *self.order]).cast(self.point_type)
        sliced_df = sliced_df.withColumn(
            "_point", sort_key if every_row else F.when(self.is_cut, sort_key)
        )
        point, slice_id = F.col("_point"), F.col(SLICE)
        for power in reversed(range(self.count.bit_length())):
            # Each step embeds only the boundaries it can probe, so the search embeds each one once.
            pivots = literal_array(
                self.points[2**power - 1 :: 2 ** (power + 1)], self.point_type
            )
            is_above_pivot = F.when(point > F.get(pivots, slice_id), 1).otherwise(0)
            sliced_df = sliced_df.withColumn(SLICE, 2 * slice_id + is_above_pivot)
        upper_bound = F.get(literal_array(self.points, self.point_type), slice_id)
        is_on_boundary = F.when(point == upper_bound, 1).otherwise(0)
        return sliced_df.withColumn(PIECE, 2 * slice_id + is_on_boundary).drop("_point")

    def opening_point(self) -> list[Column]:
        """Return the sort keys of the lower boundary of a row's slice, if it is in the same group.

        Requires the ``SLICE`` column added by :meth:`place`.
        """
        points = literal_array(self.points, self.point_type)
        fields = [
            F.get(points[name], F.col(SLICE) - 1) for name in self.point_type.names
        ]
        keys = fields[: len(self.keys)]
        order = fields[len(self.keys) :]
        in_same_group = (F.col(SLICE) > 0) & (as_struct(keys) == as_struct(self.keys))
        return [F.when(in_same_group, field) for field in order]


@dataclass(frozen=True)
class Sample:
    """A random sample of a DataFrame and its sampling rate."""

    rows: DataFrame
    rate: float

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Sample":
        """Apply a transformation to the sample. ``step`` must process each row independently."""
        return replace(self, rows=step(self.rows))


@contextmanager
def shared_sample(df: DataFrame) -> Iterator[Sample]:
    """Cache one sample for all :func:`compute_group_boundaries` calls inside the block."""
    rate = _initial_sampling_rate(df, 1)
    sample_df = df.sample(rate, seed=0).persist()
    try:
        yield Sample(sample_df, rate)
    finally:
        sample_df.unpersist()


def compute_group_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    fan_out: int = 1,
    drawn: Sample | None = None,
) -> RangeBoundaries:
    """Compute range boundaries within oversized groups. Without keys, the table is one group.

    ``df`` is evaluated once, reading only the key and order columns. The sampling rate is derived
    from its file size, so the sample does not grow with the table. The sample is used to estimate
    the row count and is then downsampled accordingly. ``df`` is resampled at a higher rate only if
    a filter has left far fewer rows than the file size suggests.

    Args:
        fan_out: How many times the caller replicates each row; slices shrink by this factor.
        drawn: An existing sample of ``df``. Unless its rate is too low, ``df`` is not read.
    """
    spark = df.sparkSession
    rate = drawn.rate if drawn else _initial_sampling_rate(df, fan_out)
    while True:
        if drawn and rate == drawn.rate:
            sample = _sample_points(drawn.rows, keys, order, 1.0)
        else:
            sample = _sample_points(df, keys, order, rate).persist()
        try:
            total = round(sample.count() / rate)
            rows_per_slice = _compute_rows_per_slice(spark, total, fan_out)
            if (required_rate := _sampling_rate(rows_per_slice)) > rate:
                rate = min(2 * required_rate, 1.0)
            elif total <= rows_per_slice:
                return RangeBoundaries(keys, order, rows=total)
            else:
                subsample = sample.sample(required_rate / rate, seed=1)
                boundaries = _choose_boundaries(
                    subsample, keys, order, rows_per_slice, across_groups=not keys
                )
                return replace(boundaries, rows=total)
        finally:
            sample.unpersist()


def compute_table_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    slices: int | None = None,
) -> RangeBoundaries:
    """Compute boundaries that split the table, sorted by keys and then order, into even slices.

    Args:
        slices: The approximate minimum number of slices. Defaults to one per core.
    """
    spark, total = df.sparkSession, df.count()
    even_split_rows = math.ceil(
        total / (slices or spark.sparkContext.defaultParallelism)
    )
    rows_per_slice = max(
        min(_compute_rows_per_slice(spark, total, 1), even_split_rows),
        total // MAX_SLICES + 1,
    )
    sample = _sample_points(df, keys, order, _sampling_rate(rows_per_slice))
    return _choose_boundaries(sample, keys, order, rows_per_slice, across_groups=True)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], buffered_rows: int
) -> DataFrame:
    """Repartition a large DataFrame by keys into enough partitions to bound per-task memory.

    Spark sizes tasks by compressed bytes, regardless of how many sorts follow, and never exceeds
    the session's shuffle partition count. A DataFrame that needs at most one task per core is
    returned unchanged.

    Args:
        buffered_rows: The total number of rows buffered by all sorts up to the next shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(
        buffered_rows / (_get_rows_per_task(df.sparkSession) * cores)
    )
    return df.repartition(task_waves * cores, *keys) if keys and task_waves > 1 else df


def as_struct(columns: Sequence[ColumnOrName]) -> Column:
    """Pack columns into a struct that preserves their sort order and has null-safe equality."""
    fields = [as_column(column) for column in columns] or [F.lit(0)]
    return F.struct(*[field.alias(f"_{index}") for index, field in enumerate(fields)])


def literal_array(elements: Iterable[str], element_type: DataType) -> Column:
    """Build an array literal from JSON elements. Unlike ``lit``, this is fast for thousands."""
    return F.from_json(
        F.lit(f"[{','.join(elements)}]"), ArrayType(element_type), LOSSLESS_JSON_OPTIONS
    )


def _largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest file-based relation that ``df`` reads, or 0 if none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    sizes = [
        int(str(node.computeStats().sizeInBytes()))
        for node in leaf_nodes
        if node.nodeName() == "LogicalRelation"
    ]
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def _compute_rows_per_slice(spark: SparkSession, total: int, fan_out: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(MIN_ROWS)))
    target_rows = min(
        total / (shuffle_partitions * _SLICES_PER_PARTITION), _get_rows_per_task(spark)
    )
    return math.ceil(max(max(target_rows, min_rows) / fan_out, total / MAX_SLICES, 1))


def _sampling_rate(rows_per_slice: int) -> float:
    return min(_SAMPLES_PER_SLICE / rows_per_slice, 1.0)


def _initial_sampling_rate(df: DataFrame, fan_out: int) -> float:
    return _sampling_rate(
        _compute_rows_per_slice(
            df.sparkSession, _largest_input_bytes(df) // _WIDE_ROW_BYTES, fan_out
        )
    )


def _sample_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rate: float
) -> DataFrame:
    return df.sample(rate, seed=0).select(
        as_struct([*keys, *order]).alias("point"),
        F.xxhash64(as_struct(keys)).alias("group"),
    )


def _choose_boundaries(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    rows_per_slice: int,
    *,
    across_groups: bool,
) -> RangeBoundaries:
    """Sort a sample with a few rows per slice and pick boundaries from it at a fixed stride."""
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    if across_groups:
        sorted_df = sample.repartition(1).sortWithinPartitions("point")
        ranked_df = sorted_df.withColumn("rank", F.monotonically_increasing_id() + 1)
    else:
        group_window = Window.partitionBy("group").orderBy("point")
        has_enough_remaining = (
            F.lead(F.col("group"), max(stride // 2, 1)).over(group_window).isNotNull()
        )
        ranked_df = sample.withColumns(
            {"rank": F.row_number().over(group_window), "worth": has_enough_remaining}
        )
        ranked_df = ranked_df.filter("worth")
    boundary = F.struct(
        "point", F.to_json("point", LOSSLESS_JSON_OPTIONS).alias("text"), "group"
    )
    boundaries = F.sort_array(F.collect_list(boundary))
    points, group_hashes = (
        ranked_df.filter(F.pmod("rank", stride) == 0)
        .agg(boundaries["text"], boundaries["group"])
        .first()
    )
    return RangeBoundaries(
        keys, order, points, sample.schema["point"].dataType.toNullable(), group_hashes
    )
