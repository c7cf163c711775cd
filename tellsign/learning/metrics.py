"""Exact model evaluation metrics, computed from distributed ranks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import safe_divide, sum_where
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.ordered import sort_with_totals
from tellsign.sources.scratch import materialize


def with_mean_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the 1-based rank of each non-null value. Tied values get the mean of their ranks."""
    tie_count = F.col("_ties")
    counts_df = materialize(df.groupBy(value_col).agg(F.count("*").alias("_ties")))
    cumulative_df = sort_with_totals(counts_df, [value_col], {"_reached": tie_count})
    ranks_df = cumulative_df.select(
        value_col, (F.col("_reached") - (tie_count - 1) / 2).alias(output_col)
    )
    return lookup_join(df, with_size_stats(ranks_df), [value_col], "inner")


def evaluate_probabilities(
    df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with the ROC AUC, the Brier score and the base-rate baseline's Brier score."""
    is_positive = F.col(label_col)
    positives = F.count_if(is_positive).cast("double")
    negatives = F.count_if(~is_positive)
    u_statistic = sum_where(is_positive, "_rank") - positives * (positives + 1) / 2
    return with_mean_rank(df, probability_col, "_rank").agg(
        F.count("*").alias("cases"),
        F.avg(is_positive.cast("double")).alias("base_rate"),
        safe_divide(u_statistic, positives * negatives).alias("roc_auc"),
        F.avg(F.pow(F.col(probability_col) - is_positive.cast("double"), 2)).alias(
            "brier_score"
        ),
        F.var_pop(is_positive.cast("double")).alias("base_rate_brier_score"),
    )


def evaluate_regression(
    df: DataFrame, predicted_col: str, actual_col: str
) -> DataFrame:
    """Return one row with the Spearman correlation, the mean absolute error and both totals."""
    ranked_df = with_mean_rank(
        with_size_stats(with_mean_rank(df, predicted_col, "_predicted")),
        actual_col,
        "_actual",
    )
    stddev_product = F.stddev_pop("_predicted") * F.stddev_pop("_actual")
    return ranked_df.agg(
        F.count("*").alias("cases"),
        safe_divide(F.covar_pop("_predicted", "_actual"), stddev_product).alias(
            "spearman"
        ),
        F.avg(F.abs(F.col(predicted_col) - F.col(actual_col))).alias(
            "mean_absolute_error"
        ),
        F.sum(predicted_col).alias("predicted_total"),
        F.sum(actual_col).alias("actual_total"),
    )


def build_confusion_matrix(
    df: DataFrame, predicted_col: str, actual_col: str
) -> DataFrame:
    """Count the ``cases`` for each pair of actual and predicted labels."""
    return df.groupBy(actual_col, predicted_col).agg(F.count("*").alias("cases"))


def accuracy(confusion_df: DataFrame) -> DataFrame:
    """Return one row with a confusion matrix's case count and the fraction classified correctly."""
    actual_col, predicted_col, _ = confusion_df.columns
    correct_count = sum_where(F.col(actual_col) == F.col(predicted_col), "cases")
    return confusion_df.agg(
        F.sum("cases").alias("cases"),
        safe_divide(correct_count, F.sum("cases")).alias("accuracy"),
    )
