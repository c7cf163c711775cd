"""Win-back analysis: how many at-risk VIPs returned, and how much they spent afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.customers.history import MonthlyHistory
from tellsign.customers.retention import get_max_ledger_timestamp
from tellsign.functions.numbers import to_money, safe_divide
from tellsign.functions.times import add_days
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import union_all
from tellsign.rules import AT_RISK_VIP, SegmentRules
from tellsign.sources.scratch import materialize


def compute_win_back_outcomes(
    transactions: DataFrame, rules: SegmentRules = SegmentRules(), window_days: int = 90
) -> DataFrame:
    """Summarise at-risk VIPs per month-end snapshot, and their spend in the next ``window_days``.

    Any transaction counts as a return, regardless of amount. If the ledger ends before the window
    does, ``window_complete`` is false and the metrics are partial.
    """
    # At-risk status does not depend on account age, so no profiles are needed.
    empty_profiles = transactions.withColumn(
        "onboarding_date", F.lit(None).cast("date")
    ).limit(0)
    history = MonthlyHistory(transactions, empty_profiles, rules)
    at_risk = history.snapshots().filter(F.col("customer_segment") == AT_RISK_VIP)
    at_risk = materialize(
        at_risk.select(
            "snapshot_date",
            "account_id",
            to_money("lifetime_value_myr").alias("at_risk"),
        )
    )
    window_start = F.col("snapshot_date").cast("timestamp_ntz")
    reactivated = (
        lookup_join(transactions, at_risk.drop("at_risk"), ["account_id"], "inner")
        .filter(
            (F.col("timestamp") >= window_start)
            & (F.col("timestamp") < add_days(window_start, window_days))
        )
        .groupBy("snapshot_date", "account_id")
        .agg(F.sum(to_money("amount_myr")).alias("returned"))
    )
    dates = F.lit([day.isoformat() for day in history.dates]).cast("array<date>")
    date_spine = transactions.sparkSession.range(1).select(
        F.explode(dates).alias("snapshot_date")
    )
    agg_exprs = [
        expr
        for status in ("at_risk", "returned")
        for expr in (
            F.count(status).alias(f"{status}_accounts"),
            F.zeroifnull(F.sum(status)).cast("double").alias(f"{status}_value_myr"),
        )
    ]
    return (
        union_all([date_spine, at_risk, reactivated])
        .groupBy("snapshot_date")
        .agg(*agg_exprs)
        .withColumn("return_rate", safe_divide("returned_accounts", "at_risk_accounts"))
        .withColumn(
            "window_complete",
            get_max_ledger_timestamp(transactions)
            >= add_days(window_start, window_days),
        )
    )
