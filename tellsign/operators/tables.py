"""Small DataFrame utilities shared by the analyses."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import (
    ColumnOrName,
    all_not_null,
    first_matching_label,
    holds,
)
from tellsign.functions.numbers import safe_divide, sum_where

Transform = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down."""
    return df.filter(all_not_null(*columns))


def record(**fields: object) -> Column:
    """Build a struct of columns and literals, for exploding a row into several with ``inline``."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def collect_as_literal(scalar_df: DataFrame) -> Column:
    """Collect a DataFrame's single value as a typed literal, which allows predicate pushdown."""
    (field,) = scalar_df.schema.fields
    rows = scalar_df.toDF("value").select(F.col("value").cast("string")).take(2)
    if len(rows) > 1:
        raise ValueError(f"{field.name} has more than one value")
    return F.lit(rows[0][0] if rows else None).cast(field.dataType)


def attach_scalar(df: DataFrame, scalar_df: DataFrame) -> DataFrame:
    """Add the single value of ``scalar_df`` to every row under the same name, without a join."""
    return df.withColumn(scalar_df.columns[0], collect_as_literal(scalar_df))


def apply_labels(
    df: DataFrame, column: str, rules: Sequence[tuple[str, Column]], default: str
) -> DataFrame:
    """Label every row. Later rules take precedence, so append new rules at the end."""
    return df.withColumn(column, first_matching_label(rules[::-1], default))


def apply_to_subset(
    df: DataFrame,
    condition: Column,
    transform: Transform,
    otherwise: Transform = lambda df: df,
    *,
    looked_up: str | None = None,
) -> DataFrame:
    """Transform the matching rows, keeping the rest out of its shuffles. All rows are returned.

    Args:
        looked_up: The single column that both transforms add, if they are row-wise lookups that
            leave most rows unshuffled. They then share a scan, and ``condition`` selects the value.
    """
    if looked_up is None:
        return union_all(
            [transform(df.filter(condition)), otherwise(df.filter(~holds(condition)))]
        )
    combined_df = transform(otherwise(df).withColumnRenamed(looked_up, "_otherwise"))
    selected_value = F.when(condition, F.col(looked_up)).otherwise(F.col("_otherwise"))
    return combined_df.withColumn(looked_up, selected_value).drop("_otherwise")


def label_summary(df: DataFrame, column: str) -> DataFrame:
    """Return ``label`` and ``row_count`` for every label that occurs, most frequent first."""
    counts = df.groupBy(F.col(column).alias("label")).agg(
        F.count("*").alias("row_count")
    )
    return counts.orderBy(F.desc("row_count"), "label")


def append_labelled_events(
    log: DataFrame, incidents: DataFrame, label_col: str, default: str
) -> DataFrame:
    """Append known incidents to a log. Unlabelled rows get the default label."""
    return union_all([log, incidents]).withColumn(
        label_col, F.coalesce(label_col, F.lit(default))
    )


def precision_and_recall(
    df: DataFrame, predicted_col: str, actual_col: str, labels: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, precision and recall per label, including absent labels."""
    confusion_counts = []
    for label in labels:
        is_predicted = holds(F.col(predicted_col) == label)
        is_actual = holds(F.col(actual_col) == label)
        confusion_counts.append(
            record(
                label=label,
                true_positives=F.count_if(is_predicted & is_actual),
                false_positives=F.count_if(is_predicted & ~is_actual),
                false_negatives=F.count_if(~is_predicted & is_actual),
            )
        )
    true_positives = F.col("true_positives")
    return (
        df.agg(F.array(*confusion_counts).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "precision_score",
            safe_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall_score",
            safe_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )


def sweep(
    df: DataFrame,
    settings: Sequence[tuple[Mapping[str, object], Column]],
    totals: Mapping[str, ColumnOrName],
    distinct_count: tuple[str, str],
) -> DataFrame:
    """Run a parameter sweep in one pass. Every setting gets a row, even if it flags nothing.

    Args:
        settings: Pairs of parameter values and the condition that flags a row under them.
        totals: Maps each output column to the value to sum over the flagged rows.
        distinct_count: An output column, and the column whose distinct flagged values it counts.
    """
    count_col, entity_col = distinct_count
    flags = F.array(*[holds(condition) for _, condition in settings]).alias("_verdicts")
    partial_sums = df.groupBy(entity_col, flags).agg(
        *[F.sum(v).alias(name) for name, v in totals.items()]
    )
    setting_structs = [
        record(**params, _flags=F.col("_verdicts")[index])
        for index, (params, _) in enumerate(settings)
    ]
    placeholder_structs = [record(**params, _flags=False) for params, _ in settings]
    results_df = union_all(
        [
            partial_sums.select(
                entity_col, *totals, F.inline(F.array(*setting_structs))
            ).filter("_flags"),
            df.sparkSession.range(1).select(F.inline(F.array(*placeholder_structs))),
        ]
    )
    return results_df.groupBy(*settings[0][0]).agg(
        F.count_distinct(entity_col).alias(count_col),
        *[sum_where(F.col("_flags"), name).alias(name) for name in totals],
    )
