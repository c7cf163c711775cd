"""Conditions, labels and sort keys with explicit null handling."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an expression unchanged."""
    return F.col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it is safe to negate or return."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def first_matching_label(
    rules: Sequence[tuple[str, Column]], default: str | None
) -> Column:
    """Return the label of the first matching rule, or the default if none matches."""
    case_expr = F.lit(default).cast("string")
    for label, condition in reversed(rules):
        case_expr = F.when(condition, label).otherwise(case_expr)
    return case_expr


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that put each column's nulls last.

    Unlike ``asc_nulls_last``, these are plain value expressions, so they can also be used to
    order structs and slices.
    """
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]
