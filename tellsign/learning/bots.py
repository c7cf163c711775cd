"""Detect automated login sources and cluster them into bot families.

An IP address is automated if it mostly uses user agents with a high overall failure rate, if almost
all its attempts fail, or if it has high volume around the clock. A rule-based *tactic* labels its
intent. K-means then clusters the automated addresses by timing, user agent and target features into
*styles*, each indicating one kind of tool. A family is a combination of tactic and style.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label, holds
from tellsign.functions.numbers import log1p_clipped, safe_divide, sum_where
from tellsign.functions.predicates import is_failure, is_success
from tellsign.functions.times import elapsed_seconds
from tellsign.learning import models
from tellsign.operators.joins import lookup_join, with_membership_flag, with_size_stats
from tellsign.operators.ordered import with_lag_columns
from tellsign.operators.tables import apply_to_subset, filter_not_null
from tellsign.sources.scratch import materialize

HUMAN = "human"

_SKEWED_FEATURES = (
    "attempts",
    "users",
    "fellow_attackers",
    "agents",
    "typical_gap_seconds",
)
_BOUNDED_FEATURES = ("gap_irregularity", "failure_share", "tool_share")
FEATURES = (*_SKEWED_FEATURES, *_BOUNDED_FEATURES)


def profile_addresses(logins: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` and ``tactic`` of each IP address.

    ``fellow_attackers`` is the maximum number of other addresses that only ever failed on an
    account where this one did too. ``tool_share`` is the fraction of attempts made with a user
    agent that mostly fails. ``typical_gap_seconds`` is the geometric mean of the gaps between
    attempts, and ``gap_irregularity`` is the standard deviation of the log gaps.
    """
    attempts = filter_not_null(logins, "ip_address")
    profiles = _compute_target_and_agent_features(attempts).join(
        _compute_timing_features(attempts), "ip_address", "left"
    )
    return materialize(
        profiles.select("ip_address", _tactic_label().alias("tactic"), *FEATURES)
    )


def train(addresses: DataFrame, styles: int = 4) -> PipelineModel | None:
    """Fit k-means with ``styles`` clusters on the automated addresses."""
    return models.fit(
        _with_features(addresses.filter(F.col("tactic") != HUMAN)),
        ["ip_address"],
        [f"_{name}" for name in FEATURES],
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        KMeans(featuresCol="standardised", k=styles, tol=0.01, seed=models.SEED),
    )


def assign_families(model: PipelineModel | None, addresses: DataFrame) -> DataFrame:
    """Add ``is_automated`` and ``family``. All human traffic is one family."""

    def with_style(df: DataFrame) -> DataFrame:
        return models.predict(model, _with_features(df), "style", F.lit(0))

    is_automated = F.col("tactic") != HUMAN
    return apply_to_subset(addresses, is_automated, with_style).select(
        "ip_address",
        is_automated.alias("is_automated"),
        F.concat_ws(" ", "tactic", "style").alias("family"),
        "tactic",
        *FEATURES,
    )


def summarize_families(assignments: DataFrame) -> DataFrame:
    """Return the address count and median feature values of each family."""
    medians = [F.percentile_approx(name, 0.5).alias(name) for name in FEATURES]
    return assignments.groupBy("family", "tactic").agg(
        F.count("*").alias("addresses"), *medians
    )


def _compute_target_and_agent_features(attempts: DataFrame) -> DataFrame:
    attempt_counts = materialize(
        attempts.groupBy(
            "ip_address", "user_id", F.xxhash64("user_agent").alias("agent")
        ).agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_success()).alias("successes"),
        )
    )
    mostly_fails = (F.sum("failures") > F.sum("successes")).alias("mostly_fails")
    tool_agents = (
        attempt_counts.groupBy("agent").agg(mostly_fails).filter("mostly_fails")
    )
    only_failed = (F.col("failures") > 0) & (F.col("successes") == 0)
    attacker_count = F.count_distinct("ip_address").alias("attackers")
    targeted_users = (
        attempt_counts.filter(only_failed).groupBy("user_id").agg(attacker_count)
    )
    flagged = with_membership_flag(
        attempt_counts, with_size_stats(tool_agents), ["agent"], "by_tool"
    )
    return (
        lookup_join(flagged, with_size_stats(targeted_users), ["user_id"])
        .groupBy("ip_address")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(
                F.max(F.when(only_failed, F.col("attackers") - 1)), F.lit(0)
            ).alias("fellow_attackers"),
            F.count_distinct("agent").alias("agents"),
            safe_divide(F.sum("failures"), F.sum("attempts")).alias("failure_share"),
            safe_divide(
                sum_where(F.col("by_tool"), "attempts"), F.sum("attempts")
            ).alias("tool_share"),
        )
    )


def _compute_timing_features(attempts: DataFrame) -> DataFrame:
    timestamped = filter_not_null(attempts, "timestamp").select(
        "row_id", "ip_address", "timestamp"
    )
    lagged = with_lag_columns(
        timestamped, ["ip_address"], ["timestamp", "row_id"], {"before": "timestamp"}
    )
    log_gap = F.log1p(elapsed_seconds("before", "timestamp"))
    return lagged.groupBy("ip_address").agg(
        F.round(F.expm1(F.avg(log_gap)), 1).alias("typical_gap_seconds"),
        F.round(F.stddev_pop(log_gap), 3).alias("gap_irregularity"),
        F.bit_count(F.bit_or(F.pow(2, F.hour("timestamp")).cast("int"))).alias(
            "hours_of_day"
        ),
    )


def _tactic_label() -> Column:
    attempts = F.col("attempts")
    users = F.col("users")
    failure_share = F.col("failure_share")
    uses_tool = F.col("tool_share") > 0.5
    has_high_failure_rate = (attempts >= 4) & (failure_share > 0.8)
    is_always_active = holds((F.col("hours_of_day") == 24) & (attempts >= 100 * users))
    is_malicious = uses_tool | has_high_failure_rate
    return first_matching_label(
        [
            (HUMAN, ~is_malicious & ~is_always_active),
            ("monitor", ~is_malicious),
            ("session thief", failure_share < 0.5),
            ("credential stuffer", users >= 10),
            ("botnet member", F.col("fellow_attackers") >= 4),
            ("rapid guesser", F.col("typical_gap_seconds") < 60),
        ],
        "slow guesser",
    )


def _with_features(addresses: DataFrame) -> DataFrame:
    log_features = {f"_{name}": log1p_clipped(name) for name in _SKEWED_FEATURES}
    bounded_features = {
        f"_{name}": F.coalesce(name, F.lit(0.0)) for name in _BOUNDED_FEATURES
    }
    return addresses.withColumns(log_features | bounded_features)
