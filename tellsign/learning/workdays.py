"""Detect anomalous workdays relative to each employee's baseline.

Each day has a few signals. They are standardised against the employee's own mean and variance,
shrunk towards those of peers in the same role while the employee has little history. The model
learns the covariance of the signals, and a day's anomaly score is its Mahalanobis distance.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.numbers import log1p_clipped, sum_where
from tellsign.functions.predicates import is_off_shift, is_transfer
from tellsign.functions.times import date_of
from tellsign.insiders.detection import SIZE_COLUMN
from tellsign.learning import models
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.tables import filter_not_null, record, collect_as_literal
from tellsign.sources.scratch import materialize

_BEHAVIOR_DIMENSIONS = ("hour", "weekday", "system", "action")
SIGNALS = (
    "activity",
    "transfer_volume",
    "off_shift_work",
    *(f"unusual_{dimension}" for dimension in _BEHAVIOR_DIMENSIONS),
)

# The weight of the peer statistics, in days of the employee's own history.
_PEER_PRIOR_DAYS = 10
# Added to every variance, so that a small change in a previously constant signal is not flagged.
_MIN_VARIANCE = 0.05
# Daily volumes are compared on a logarithmic scale from about this size upwards.
_NOTABLE_BYTES = 1e8


def build_workday_features(accesses_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Return one row per employee and active date, with its totals and standardised ``SIGNALS``."""
    signals_df = materialize(_compute_raw_signals(accesses_df, roster_df))
    peer_stats_df = signals_df.groupBy("job").agg(
        *[F.avg(name).alias(f"peer_mean_{name}") for name in SIGNALS],
        *[F.var_pop(name).alias(f"peer_variance_{name}") for name in SIGNALS],
    )
    # Window partitions are bounded: an employee has at most one row per day in the log.
    employee_window = Window.partitionBy("employee_id")
    employee_weight = F.col("trust")
    z_scores = {}
    for name in SIGNALS:
        mean = employee_weight * F.avg(name).over(employee_window) + (
            1 - employee_weight
        ) * F.col(f"peer_mean_{name}")
        variance = employee_weight * F.var_pop(name).over(employee_window) + (
            1 - employee_weight
        ) * F.col(f"peer_variance_{name}")
        z_scores[name] = (F.col(name) - mean) / F.sqrt(variance + _MIN_VARIANCE)
    return materialize(
        lookup_join(signals_df, with_size_stats(peer_stats_df), ["job"])
        .withColumn(
            "trust",
            1
            - _PEER_PRIOR_DAYS
            / (F.count("*").over(employee_window) + _PEER_PRIOR_DAYS),
        )
        .withColumns(z_scores)
        .select(
            "employee_id",
            "work_date",
            "department",
            "accesses",
            "transferred_bytes",
            *SIGNALS,
        )
    )


def train(days: DataFrame) -> PipelineModel | None:
    """Fit a PCA whitening pipeline on the signals. Return None for fewer than two rows."""
    if len(days.take(2)) < 2:
        return None
    return models.fit(
        days,
        ["employee_id", "work_date"],
        SIGNALS,
        PCA(k=len(SIGNALS), inputCol="features", outputCol="components"),
        StandardScaler(inputCol="components", outputCol="whitened", withMean=True),
    )


def score(
    model: PipelineModel | None, days: DataFrame, anomaly_fraction: float = 0.01
) -> DataFrame:
    """Return each day's ``anomaly_score`` and ``top_signal``.

    Approximately the top ``anomaly_fraction`` of days are flagged as ``is_anomaly``.
    """
    if model is None:
        projected_df = days.withColumn("position", F.array(*SIGNALS))
    else:
        projected_df = model.transform(days).withColumn(
            "position", vector_to_array("whitened")
        )
    top_signal = F.greatest(
        *[record(size=F.abs(name), signal=name) for name in SIGNALS]
    )
    distance = F.aggregate("position", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    scored_df = materialize(
        projected_df.select(
            *days.drop(*SIGNALS).columns,
            distance.alias("anomaly_score"),
            top_signal["signal"].alias("top_signal"),
        )
    )
    threshold = collect_as_literal(
        scored_df.agg(F.percentile_approx("anomaly_score", 1 - anomaly_fraction))
    )
    return scored_df.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def _compute_daily_usage(accesses_df: DataFrame) -> DataFrame:
    """Aggregate daily usage by hour, weekday, system and action, with each value's surprisal."""
    dimension_structs = [
        record(habit=name, choice=F.col(name).cast("string"))
        for name in _BEHAVIOR_DIMENSIONS
    ]
    transferred_bytes = F.when(
        is_transfer() & (F.col(SIZE_COLUMN) > 0), F.col(SIZE_COLUMN)
    ).otherwise(0)
    usage_df = (
        filter_not_null(accesses_df, "employee_id", "timestamp")
        .withColumnRenamed("system_accessed", "system")
        .withColumns({"hour": F.hour("timestamp"), "weekday": F.weekday("timestamp")})
        .select("*", F.inline(F.array(*dimension_structs)))
        .groupBy(
            "employee_id", date_of("timestamp").alias("work_date"), "habit", "choice"
        )
        .agg(F.count("*").alias("rows"), F.sum(transferred_bytes).alias("moved"))
    )
    dimension_window = Window.partitionBy("employee_id", "habit")
    value_window = Window.partitionBy("employee_id", "habit", "choice")
    surprisal = F.log(
        F.count("*").over(dimension_window) / F.count("*").over(value_window)
    )
    # After aggregation, rows per employee are bounded by days times hours, systems and actions.
    return usage_df.repartition("employee_id").withColumn("surprise", surprisal)


def _compute_raw_signals(accesses_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    dimension = F.col("habit")
    is_hour_row = dimension == "hour"
    hour = F.when(is_hour_row, F.col("choice").cast("int"))
    off_shift = is_off_shift(hour, "shift_start_hour", "shift_end_hour")
    job = F.struct("department", "role").alias("job")
    max_surprisals = {
        name: F.max(F.when(dimension == name, F.col("surprise")))
        for name in _BEHAVIOR_DIMENSIONS
    }
    return (
        _compute_daily_usage(accesses_df)
        .join(roster_df, "employee_id", "left")
        .groupBy("employee_id", "work_date", "department", job)
        .agg(
            sum_where(is_hour_row, "rows").alias("accesses"),
            sum_where(is_hour_row, "moved").alias("transferred_bytes"),
            log1p_clipped(sum_where(off_shift, "rows")).alias("off_shift_work"),
            *[
                surprisal.alias(f"unusual_{name}")
                for name, surprisal in max_surprisals.items()
            ],
        )
        .withColumn("activity", log1p_clipped("accesses"))
        .withColumn(
            "transfer_volume",
            log1p_clipped(F.col("transferred_bytes") / _NOTABLE_BYTES),
        )
    )
