"""Alternative transfer-size baselines, each addressing a limitation of the basic slow-leak rule."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label, holds
from tellsign.functions.numbers import sum_where
from tellsign.functions.robust import abs_deviation, guard_mad, robust_z_score
from tellsign.functions.times import date_of
from tellsign.insiders.detection import (
    SIZE_COLUMN,
    filter_valid_transfers,
    score_transfers,
    transfer_baselines,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.quantiles import (
    compute_robust_baselines,
    compute_trailing_baselines,
)
from tellsign.operators.tables import filter_not_null, union_all
from tellsign.rules import InsiderRules
from tellsign.sources.scratch import materialize, release


def compute_approximate_baselines(
    accesses: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each employee's transfer-size median and MAD with mergeable sketches, avoiding a sort.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """

    def approx_median(value: Column) -> Column:
        return F.percentile_approx(value.cast("double"), 0.5, accuracy)

    transfers = filter_valid_transfers(accesses).select("employee_id", SIZE_COLUMN)
    medians = transfers.groupBy("employee_id").agg(
        approx_median(F.col(SIZE_COLUMN)).alias("median_bytes")
    )
    return (
        lookup_join(transfers, with_size_stats(medians), ["employee_id"], "inner")
        .groupBy("employee_id", "median_bytes")
        .agg(
            F.count("*").alias("transfer_count"),
            approx_median(abs_deviation(SIZE_COLUMN, "median_bytes")).alias(
                "mad_bytes"
            ),
        )
        .select("employee_id", "transfer_count", "median_bytes", "mad_bytes")
    )


def depoisoned_baselines(
    accesses: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Compute each employee's baseline by iteratively removing outliers until none remain.

    Large leaks inflate a baseline and mask smaller ones. Each iteration reprocesses only the
    employees who had an outlier removed in the previous one.
    """
    is_outlier = F.col("is_outlier")
    columns = ["employee_id", "action", SIZE_COLUMN]
    remaining = filter_valid_transfers(accesses).select(*columns)
    iteration_results = []
    for iteration in count():
        scored = materialize(
            score_transfers(remaining, transfer_baselines(remaining), rules)
        )
        release(remaining)
        employee_stats = scored.groupBy("employee_id", "median_bytes", "mad_bytes").agg(
            F.count_if(~is_outlier).alias("kept_count"),
            F.count_if(is_outlier).alias("removed_count"),
            sum_where(is_outlier, SIZE_COLUMN).alias("removed_bytes"),
        )
        iteration_results.append(
            materialize(employee_stats.withColumn("pass", F.lit(iteration)))
        )
        unconverged_ids = (
            iteration_results[-1]
            .filter(F.col("removed_count") > 0)
            .select("employee_id")
        )
        inliers = scored.filter(~is_outlier).select(*columns)
        remaining = materialize(
            lookup_join(inliers, unconverged_ids, ["employee_id"], "left_semi")
        )
        release(scored)
        if remaining.isEmpty():
            break
    return (
        union_all(iteration_results)
        .groupBy("employee_id")
        .agg(
            F.max("pass").alias("rounds"),
            F.min("kept_count").alias("kept_count"),
            F.sum("removed_count").alias("removed_count"),
            F.sum("removed_bytes").alias("removed_bytes"),
            F.max_by("median_bytes", "pass").alias("median_bytes"),
            F.max_by("mad_bytes", "pass").alias("mad_bytes"),
        )
    )


def compare_z_score_methods(
    accesses: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Return large transfers flagged by the mean-based or median-based z-score, labeled by method.

    Leaks inflate the mean and standard deviation, so the classic score misses many of them.
    """
    transfers = filter_valid_transfers(accesses)
    moments = transfers.groupBy("employee_id").agg(
        F.avg(SIZE_COLUMN).alias("mean"), F.stddev_samp(SIZE_COLUMN).alias("deviation")
    )
    baselines = compute_robust_baselines(transfers, ["employee_id"], SIZE_COLUMN).join(
        moments, "employee_id"
    )
    large_transfers = transfers.filter(F.col(SIZE_COLUMN) > rules.min_bytes)
    classic_flag, robust_flag = (
        holds(F.col(score_column) > rules.max_z)
        for score_column in ("classic_z", "robust_z")
    )
    return (
        lookup_join(
            large_transfers, with_size_stats(baselines), ["employee_id"], "inner"
        )
        .select(
            *accesses.columns,
            F.try_divide(F.col(SIZE_COLUMN) - F.col("mean"), "deviation").alias(
                "classic_z"
            ),
            _size_z_score().alias("robust_z"),
        )
        .filter(classic_flag | robust_flag)
        .withColumn(
            "caught_by",
            first_matching_label(
                [("both", classic_flag & robust_flag), ("robust", robust_flag)],
                "classic",
            ),
        )
    )


def detect_peer_outliers(
    accesses: DataFrame, roster: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Return transfers that are outliers within the employee's peer group (department and role).

    If most of an employee's transfers are leaks, their own baseline treats leaks as normal.
    ``missed_by_own_baseline`` flags those transfers.
    """
    peer_keys = ["department", "role"]
    peer_groups = filter_not_null(roster.select("employee_id", *peer_keys), *peer_keys)
    transfers = materialize(
        lookup_join(
            filter_valid_transfers(accesses), peer_groups, ["employee_id"], "inner"
        )
    )

    def with_z_score(df: DataFrame, keys: list[str], output_column: str) -> DataFrame:
        baselines = with_size_stats(
            compute_robust_baselines(transfers, keys, SIZE_COLUMN)
        )
        return lookup_join(df, baselines, keys, "inner").select(
            *df.columns, _size_z_score().alias(output_column)
        )

    large_transfers = transfers.filter(F.col(SIZE_COLUMN) > rules.min_bytes)
    outliers = with_z_score(large_transfers, peer_keys, "peer_z").filter(
        F.col("peer_z") > rules.max_z
    )
    is_missed = F.col("own_z") <= rules.max_z
    return with_z_score(outliers, ["employee_id"], "own_z").withColumn(
        "missed_by_own_baseline", is_missed
    )


def detect_trailing_outliers(
    accesses: DataFrame,
    rules: InsiderRules = InsiderRules(),
    lookback_days: int = 90,
    min_history: int = 5,
) -> DataFrame:
    """Return transfers that are outliers against the employee's previous ``lookback_days`` days.

    The baseline excludes the transfer's own date and later dates, so later behaviour cannot mask it.
    """
    transfers = filter_not_null(filter_valid_transfers(accesses), "timestamp")
    is_large = F.col(SIZE_COLUMN) > rules.min_bytes
    transfer_date = date_of("timestamp")
    baselines = compute_trailing_baselines(
        transfers, ["employee_id"], SIZE_COLUMN, transfer_date, is_large, lookback_days
    )
    eligible_baselines = with_size_stats(
        baselines.filter(F.col("count") >= min_history)
    )
    candidates = transfers.filter(is_large).withColumn("as_of", transfer_date)
    return (
        lookup_join(candidates, eligible_baselines, ["employee_id", "as_of"], "inner")
        .filter(_size_z_score() > rules.max_z)
        .select(
            *accesses.columns,
            F.col("count").alias("baseline_count"),
            F.col("median").alias("median_bytes"),
            guard_mad("mad").alias("mad_bytes"),
            _size_z_score().alias("robust_z_score"),
        )
    )


def detect_cumulative_leaks(
    accesses: DataFrame, rules: InsiderRules = InsiderRules()
) -> DataFrame:
    """Return dates when an employee's rolling 7-day total of small transfers exceeds ``massive_bytes``."""
    small_transfers = filter_not_null(
        filter_valid_transfers(accesses), "timestamp"
    ).filter(F.col(SIZE_COLUMN).between(1, rules.min_bytes))
    daily_totals = small_transfers.groupBy(
        "employee_id", date_of("timestamp").alias("transfer_date")
    ).agg(F.sum(SIZE_COLUMN).alias("day_bytes"), F.count("*").alias("day_transfers"))
    week_window = (
        Window.partitionBy("employee_id")
        .orderBy(F.unix_date("transfer_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "employee_id",
        "transfer_date",
        "day_bytes",
        F.sum("day_bytes").over(week_window).alias("week_bytes"),
        F.sum("day_transfers").over(week_window).alias("week_transfers"),
        F.count("*").over(week_window).cast("int").alias("active_days"),
    ).filter(F.col("week_bytes") > rules.massive_bytes)


def _size_z_score() -> Column:
    return robust_z_score(SIZE_COLUMN, "median", guard_mad("mad"))
