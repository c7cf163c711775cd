"""Upsert incremental aggregates into a keyed table of a store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.operators.joins import with_size_stats
from tellsign.operators.tables import union_all
from tellsign.sources.store import Commit, Table


def upsert_aggregates(
    commit: Commit, table: Table, updates: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate updates with the existing rows for the same keys, then upsert and return the result.

    Args:
        updates: Pre-aggregated values, with at most a few rows per key.
        agg_exprs: An aggregate expression for each non-key column of the table.
    """
    if commit.number:
        updates = with_size_stats(updates)
    key = F.struct(*table.keys)
    updated_keys = updates.select(key.alias("_touched"))
    existing = commit.before(
        table,
        lambda df: df.join(updated_keys, key == F.col("_touched"), "semi"),
        near=updates.selectExpr(table.found_by),
    )
    return commit.write(
        table, union_all([existing, updates]).groupBy(*table.keys).agg(*agg_exprs)
    )
