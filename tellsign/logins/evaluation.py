"""Evaluate the login rules against analyst verdicts and simulated attacks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.functions.predicates import is_failure
from tellsign.logins.detection import (
    failures_per_ip,
    flag_auth_threats,
    compute_login_travel,
)
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.tables import (
    append_labelled_events,
    precision_and_recall,
    sweep,
    union_all,
)
from tellsign.rules import (
    BRUTE_FORCE,
    IMPOSSIBLE_TRAVEL,
    LOGIN_THREAT_LABELS,
    NO_THREAT,
    LoginRules,
)


def backtest(
    logins: DataFrame, verdicts: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Compute precision and recall per label over the logins that have an analyst verdict."""
    reviewed = flag_auth_threats(logins, rules).join(verdicts, "row_id")
    return precision_and_recall(
        reviewed, "flagged_threat", "threat_type", LOGIN_THREAT_LABELS
    )


def append_simulated_attacks(logins: DataFrame, simulations: DataFrame) -> DataFrame:
    """Union real and simulated logins into one log keyed by ``origin`` and ``source_id``."""
    real_df = logins.withColumnRenamed("row_id", "source_id").withColumn(
        "origin", F.lit("log")
    )
    simulated_df = simulations.withColumnRenamed("drill_id", "source_id").withColumn(
        "origin", F.lit("drill")
    )
    login_cols = [name for name in logins.columns if name != "row_id"]
    combined = append_labelled_events(real_df, simulated_df, "threat_type", NO_THREAT)
    return combined.select(
        "origin", "source_id", "scenario", *login_cols, "threat_type"
    )


def evaluate_simulated_attacks(
    logins: DataFrame, simulations: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Count the attack rows detected per scenario when simulations are mixed into real traffic."""
    is_simulated = F.col("origin") == "drill"
    flagged = flag_auth_threats(
        append_simulated_attacks(logins, simulations),
        rules,
        tiebreak=(is_simulated, "source_id"),
    )
    predicted = F.col("flagged_threat")
    actual = F.col("threat_type")
    is_attack = actual.isin(BRUTE_FORCE, IMPOSSIBLE_TRAVEL)
    return (
        flagged.filter(is_simulated)
        .groupBy("scenario")
        .agg(
            F.count("*").alias("drill_rows"),
            F.count_if(is_attack).alias("attack_rows"),
            F.count_if(is_attack & (predicted == actual)).alias("caught_rows"),
            F.count_if(~is_attack & (predicted != NO_THREAT)).alias("false_alarms"),
        )
        .withColumn("detected", F.col("caught_rows") > 0)
    )


def threshold_sweep(
    logins: DataFrame,
    verdicts: DataFrame,
    failure_thresholds: Sequence[int] = (5, 10, 15, 30, 60),
    speed_thresholds: Sequence[int] = (250, 500, 1000, 2000, 4000),
) -> DataFrame:
    """Report alert volume and confirmed true positives for each rule at each threshold."""
    thresholds = {BRUTE_FORCE: failure_thresholds, IMPOSSIBLE_TRAVEL: speed_thresholds}

    def select_candidates(df: DataFrame, rule: str, metric_col: str) -> DataFrame:
        return df.filter(F.col(metric_col) > min(thresholds[rule])).select(
            "row_id",
            "user_id",
            F.lit(rule).alias("rule"),
            F.col(metric_col).alias("measure"),
        )

    candidate_ips = failures_per_ip(logins).filter(
        F.col("failure_count") > min(failure_thresholds)
    )
    failures = lookup_join(
        logins.filter(is_failure()),
        with_size_stats(candidate_ips),
        ["ip_address"],
        "inner",
    )
    candidates = union_all(
        [
            select_candidates(failures, BRUTE_FORCE, "failure_count"),
            select_candidates(
                compute_login_travel(logins), IMPOSSIBLE_TRAVEL, "travel_speed_kmh"
            ),
        ]
    )
    rule = F.col("rule")
    verdict = F.col("threat_type")
    settings = [
        (
            {"rule_name": name, "threshold": threshold},
            (rule == name) & (F.col("measure") > threshold),
        )
        for name in thresholds
        for threshold in thresholds[name]
    ]
    sum_exprs = {
        "flagged_rows": F.lit(1),
        "reviewed_rows": verdict.isNotNull().cast("int"),
        "confirmed_rows": holds(verdict == rule).cast("int"),
    }
    with_verdicts = candidates.join(verdicts, "row_id", "left")
    return sweep(
        with_verdicts, settings, sum_exprs, ("flagged_users", "user_id")
    ).select(
        "rule_name",
        "threshold",
        "flagged_rows",
        "flagged_users",
        "reviewed_rows",
        "confirmed_rows",
    )
