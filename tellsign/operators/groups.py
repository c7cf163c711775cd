"""Add totals for several groupings to each row, using one shuffle per parent key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.operators.joins import SkewAwareJoiner, fits_broadcast, lookup_join
from tellsign.operators.slices import (
    as_struct,
    compute_group_boundaries,
    repartition_by_size,
)
from tellsign.operators.tables import apply_to_subset, record
from tellsign.sources.scratch import materialize

# Salt buckets are much smaller than a task, so it is harmless if a few share a partition.
_SALT_BUCKETS_PER_SLICE = 32


def with_group_totals(
    df: DataFrame,
    hierarchies: Sequence[Sequence[str]],
    values: Mapping[str, Column],
    salt_col: str,
) -> DataFrame:
    """Add ``<group>_<name>`` columns with the sum of each value for each group column.

    Rows are partitioned by parent key and summed with window functions. For hot keys, totals are
    instead pre-aggregated per distinct combination of groups and joined back, and the rows are
    salted in the shuffle. All hot-key totals are computed from the materialized input, so the rows
    need no intermediate checkpoint. Each group column costs a sort, so a hierarchy with more columns
    uses more partitions.

    Args:
        df: A materialized table.
        hierarchies: Lists of group columns, each a parent key (such as a user) followed by columns
            that each subdivide its rows.
        salt_col: A column that distinguishes the rows of a hot key, hashed to derive the salt.
    """
    all_boundaries = [
        compute_group_boundaries(df, group_cols[:1], order=[])
        for group_cols in hierarchies
    ]
    result = df
    for group_cols, boundaries in zip(hierarchies, all_boundaries):
        if boundaries.count:
            result = _with_hot_key_totals(
                result, df, boundaries.is_cut, group_cols, values
            )
    for (parent_key, *subgroup_cols), boundaries in zip(hierarchies, all_boundaries):
        num_salt_buckets = (boundaries.count + 1) * _SALT_BUCKETS_PER_SLICE
        salt = F.when(
            boundaries.is_cut, F.pmod(F.xxhash64(salt_col), num_salt_buckets)
        ).otherwise(0)
        partition_cols = [parent_key, "_way"] if boundaries.count else [parent_key]
        totals = {}
        for group in (parent_key, *subgroup_cols):
            group_window = Window.partitionBy(*dict.fromkeys([*partition_cols, group]))
            for name, value in values.items():
                hot_key_total = (
                    F.col(f"{group}_{name}") if boundaries.count else F.lit(None)
                )
                totals[f"{group}_{name}"] = F.coalesce(
                    hot_key_total, F.sum(value).over(group_window)
                )
        partitioned = result.withColumn("_way", salt).repartition(*partition_cols)
        result = repartition_by_size(
            partitioned, partition_cols, boundaries.rows * (1 + len(subgroup_cols))
        ).withColumns(totals)
    return result.drop("_way")


def _with_hot_key_totals(
    df: DataFrame,
    source_df: DataFrame,
    is_hot: Column,
    group_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add totals to rows with a hot parent key. Other rows get nulls and are not shuffled."""
    hot_rows = source_df.filter(is_hot)
    cell_key = as_struct(group_cols).alias("_cell")
    totals = _aggregate_cell_totals(hot_rows, group_cols, values)

    def join_totals(subset: DataFrame) -> DataFrame:
        joiner = SkewAwareJoiner(
            subset.select("*", cell_key), ["_cell"], keys_from=hot_rows.select(cell_key)
        )
        return joiner.join(totals).drop("_cell")

    return (
        join_totals(df)
        if fits_broadcast(totals)
        else apply_to_subset(df, is_hot, join_totals)
    )


def _aggregate_cell_totals(
    df: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Compute all totals for each ``_cell`` (a combination of groups) in one shared aggregation."""
    sums = [F.sum(value).alias(name) for name, value in values.items()]
    cells = materialize(df.groupBy(*group_cols).agg(*sums))
    grouping_sets = [
        record(
            kind=kind,
            **{
                g: F.when(F.lit(g in (group_cols[0], kind)), F.col(g))
                for g in group_cols
            },
        )
        for kind in group_cols
    ]
    exploded = cells.select(
        as_struct(group_cols).alias("_cell"),
        *values,
        F.explode(F.array(*grouping_sets)).alias("_group"),
    )
    totals = exploded.groupBy("_group").agg(
        *[F.sum(name).alias(name) for name in values]
    )
    pivot_exprs = [
        F.max(F.when(F.col("_group.kind") == group, F.col(name))).alias(
            f"{group}_{name}"
        )
        for group in group_cols
        for name in values
    ]
    joined = lookup_join(exploded.drop(*values), materialize(totals), ["_group"])
    return materialize(joined.groupBy("_cell").agg(*pivot_exprs))
