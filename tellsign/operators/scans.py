"""Skew-tolerant running aggregates, which may depend on each other, for groups of any size.

All aggregates share one hot key detection pass, one shuffle and one sort. An oversized group is
split into pieces (see :mod:`tellsign.operators.slices`). Each piece is aggregated to one row, and
those partial aggregates give every piece the prefix aggregate of the pieces before it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.operators.slices import (
    PIECE,
    SLICE,
    RangeBoundaries,
    Sample,
    as_struct,
    compute_group_boundaries,
)


@dataclass(frozen=True)
class Running:
    """A running aggregate within a group, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> "Running":
        """Return the same aggregate with the current row excluded from the window frame."""
        return replace(self, last_row=-1)


def total(value: ColumnOrName) -> Running:
    """Define a running sum, which is 0 until the first non-null value."""
    return Running(
        as_column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def running_max(value: ColumnOrName) -> Running:
    """Define a running maximum, which is null until the first non-null value."""
    return Running(as_column(value), F.max, F.greatest)


def lowest(value: ColumnOrName) -> Running:
    """Define a running minimum, which is null until the first non-null value."""
    return Running(as_column(value), F.min, F.least)


@dataclass(frozen=True)
class Scan:
    """A prefix scan over rows ordered within groups, to which running aggregates can be added.

    Attributes:
        placed: All rows, with their piece IDs and the aggregates added so far.
        divided: The same, restricted to the rows of oversized groups.
    """

    cuts: RangeBoundaries
    placed: DataFrame
    divided: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_from: DataFrame | None = None,
        *,
        drawn: Sample | None = None,
    ) -> "Scan":
        """Create a scan over each group. Only equivalent rows may tie on the ``order`` columns.

        The rows of oversized groups are read again for every :meth:`add`, so materialize ``df``
        if it is expensive to compute.

        Args:
            keys_from: A cheaper DataFrame with the key and order columns, used to detect hot keys.
            drawn: An existing sample of that DataFrame, if available.
        """
        boundaries = compute_group_boundaries(
            df if keys_from is None else keys_from, keys, order, drawn=drawn
        )
        return cls(
            boundaries,
            boundaries.place(df),
            boundaries.place(df.filter(boundaries.is_cut)),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregates that have been added."""
        return self.placed.drop(SLICE, PIECE)

    def divided_from(self, df: DataFrame) -> "Scan":
        """Read oversized groups from a smaller DataFrame that contains all of their rows.

        Must be called before any :meth:`add`.
        """
        return replace(self, divided=self.cuts.place(df.filter(self.cuts.is_cut)))

    def add(self, aggregates: Mapping[str, Running]) -> "Scan":
        """Add running aggregates, which may reference previously added ones."""
        prefix_df = self._earlier_pieces(aggregates) if self.cuts.count else None
        dfs = (
            self._extended(df, aggregates, prefix_df)
            for df in (self.placed, self.divided)
        )
        return Scan(self.cuts, *dfs)

    def _earlier_pieces(self, aggregates: Mapping[str, Running]) -> DataFrame:
        keys = self.cuts.keys
        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        group_window = Window.partitionBy(*keys).orderBy(PIECE)
        prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = [
            agg.aggregate(name).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
        partials_df = self.divided.groupBy(*keys, PIECE).agg(*partial_aggs)
        prefix_df = partials_df.select(
            as_struct([*keys, PIECE]), F.struct(*prefix_aggs)
        )
        # Safe to broadcast: at most three pieces per boundary, and the boundary count is capped.
        return F.broadcast(prefix_df.toDF("_of", "_earlier"))

    def _extended(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Running],
        prefix_df: DataFrame | None,
    ) -> DataFrame:
        piece_keys = [*self.cuts.keys, PIECE]
        new_columns = {}
        piece_window = Window.partitionBy(*piece_keys).orderBy(*self.cuts.order)
        if prefix_df is not None:
            join_key = F.when(self.cuts.is_cut, as_struct(piece_keys))
            df = df.join(prefix_df, join_key == F.col("_of"), "left")
        for name, agg in aggregates.items():
            running_window = piece_window.rowsBetween(
                Window.unboundedPreceding, agg.last_row
            )
            prefix = F.lit(None) if prefix_df is None else F.col("_earlier")[name]
            new_columns[name] = agg.combine(
                agg.aggregate(agg.value).over(running_window), prefix
            )
        return df.withColumns(new_columns).drop("_of", "_earlier")
