"""CUSUM change-point detection for sustained upward shifts in an employee's transfer sizes.

The slow-leak rule scores each transfer independently against the median, so a leak that makes up
most of a history becomes the median and scores zero. CUSUM (Page, 1954) accumulates evidence over
consecutive transfers. It compares them with the geometric mean, which always lies below the higher
of two levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.insiders.detection import SIZE_COLUMN, filter_valid_transfers
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.scans import Scan, running_max, total
from tellsign.operators.tables import filter_not_null, record
from tellsign.sources.scratch import materialize

CUSUM_ALLOWANCE = 0.5
CUSUM_THRESHOLD = 5.0

_EMPLOYEE_KEY = "employee_id"
TRANSFER_COLUMNS = (_EMPLOYEE_KEY, "timestamp", SIZE_COLUMN)
LEVEL_SHIFT_SCHEMA = (
    "employee_id string, started timestamp_ntz, alarm_at timestamp_ntz, peak_at timestamp_ntz, "
    "usual_bytes double, peak_score double, shifted_transfers bigint, shifted_bytes bigint"
)


def filter_scorable_transfers(accesses: DataFrame) -> DataFrame:
    """Select ``TRANSFER_COLUMNS`` from transfers with a timestamp and a positive size."""
    timestamped = filter_not_null(filter_valid_transfers(accesses), "timestamp")
    return timestamped.filter(F.col(SIZE_COLUMN) > 0).select(*TRANSFER_COLUMNS)


def count_transfer_occurrences(accesses: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`filter_scorable_transfers`, adding an occurrence ``count``."""
    return filter_scorable_transfers(accesses).groupBy(*TRANSFER_COLUMNS).count()


def usual_sizes(transfers: DataFrame) -> DataFrame:
    """Compute each employee's mean log size, ``mean_log``, from :func:`count_transfer_occurrences` output."""
    mean_log = F.sum(_to_decimal(F.log(SIZE_COLUMN)) * _occurrence_count()).cast(
        "double"
    ) / F.sum("count")
    return transfers.groupBy(_EMPLOYEE_KEY).agg(mean_log.alias("mean_log"))


def compute_cusum_scores(
    accesses: DataFrame, allowance: float = CUSUM_ALLOWANCE
) -> DataFrame:
    """Run :func:`compute_cusum_from_baselines` with baselines derived from the same log."""
    transfers = materialize(count_transfer_occurrences(accesses))
    return compute_cusum_from_baselines(
        transfers, with_size_stats(usual_sizes(transfers)), allowance
    )


def compute_cusum_from_baselines(
    transfers: DataFrame, baselines: DataFrame, allowance: float
) -> DataFrame:
    """Compute each employee's CUSUM ``score`` after every distinct transfer, ordered by time and size.

    Each transfer adds ``log(size / usual_bytes) - allowance``, and the score is floored at 0. This
    recurrence equals the cumulative sum minus its running minimum. Both are mergeable aggregates,
    so a high-volume account can be split across tasks.

    ``run`` identifies each sequence of transfers that ends with a score of 0. ``run_transfers`` and
    ``run_bytes`` accumulate since the score was last 0. Employees without a baseline are excluded.

    Args:
        transfers: Materialized output of :func:`count_transfer_occurrences`.
        baselines: Output of :func:`usual_sizes`, either materialized or with size statistics.
    """
    increment = _to_decimal(F.log(SIZE_COLUMN) - F.col("mean_log") - allowance)
    running_totals = {
        "depth": total(-increment * _occurrence_count()),
        "transfers": total("count"),
        "bytes": total(F.col(SIZE_COLUMN) * _occurrence_count()),
    }
    # "depth" is the negated cumulative sum, so its maximum marks the running minimum. Ties resolve
    # to the latest row, and the all-zero initial state is also a candidate.
    trough = running_max(
        F.greatest(
            F.struct(*running_totals), record(**dict.fromkeys(running_totals, 0))
        )
    )
    joined = lookup_join(transfers, baselines, [_EMPLOYEE_KEY], "inner")
    scan = Scan.of(
        joined, [_EMPLOYEE_KEY], ["timestamp", SIZE_COLUMN], keys_from=transfers
    ).add(running_totals)
    return scan.add({"low": trough, "former_low": trough.before()}).rows.select(
        *TRANSFER_COLUMNS,
        F.exp("mean_log").alias("usual_bytes"),
        (F.col("low.depth") - F.col("depth")).cast("double").alias("score"),
        F.zeroifnull("former_low.transfers").alias("run"),
        (F.col("transfers") - F.col("low.transfers")).alias("run_transfers"),
        (F.col("bytes") - F.col("low.bytes")).alias("run_bytes"),
    )


def summarize_runs(
    scores: DataFrame, threshold: float, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate each run into the ``LEVEL_SHIFT_SCHEMA`` columns plus ``extra_aggregates``.

    Runs that never exceed ``threshold`` are included.
    """
    score = F.col("score")
    run_transfers = F.col("run_transfers")
    peak = F.max(
        F.struct(score, -run_transfers, run_transfers, "run_bytes", "timestamp")
    )
    run_summaries = scores.groupBy(_EMPLOYEE_KEY, "run").agg(
        F.min("timestamp").alias("started"),
        F.min(F.when(score > threshold, F.col("timestamp"))).alias("alarm_at"),
        peak["timestamp"].alias("peak_at"),
        F.max("usual_bytes").alias("usual_bytes"),
        peak["score"].alias("peak_score"),
        peak["run_transfers"].alias("shifted_transfers"),
        peak["run_bytes"].cast("bigint").alias("shifted_bytes"),
        *extra_aggregates,
    )
    return run_summaries.drop("run")


def detect_upward_shifts(
    accesses: DataFrame,
    allowance: float = CUSUM_ALLOWANCE,
    threshold: float = CUSUM_THRESHOLD,
) -> DataFrame:
    """Return one row per run of positive CUSUM scores that peaks above ``threshold``.

    The shift begins with the run at ``started``, becomes detectable at ``alarm_at``, and most likely
    ends at ``peak_at``. ``shifted_transfers`` and ``shifted_bytes`` cover the start through the peak.
    """
    positive_scores = compute_cusum_scores(accesses, allowance).filter(
        F.col("score") > 0
    )
    return summarize_runs(positive_scores, threshold).filter(
        F.col("peak_score") > threshold
    )


def _occurrence_count() -> Column:
    return F.col("count").cast("decimal(13,0)")


def _to_decimal(log_value: Column) -> Column:
    """Cast to decimal so that sums neither accumulate rounding error nor depend on partitioning."""
    return log_value.cast("decimal(18,15)")
