"""Distribution of value across accounts and transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.customers.segments import RFM_COLUMNS
from tellsign.functions.logic import nulls_last
from tellsign.functions.numbers import is_finite, to_money, safe_divide, sum_where
from tellsign.functions.robust import robust_z_score
from tellsign.operators.joins import lookup_join, with_size_stats
from tellsign.operators.ordered import sort_with_totals
from tellsign.operators.quantiles import quantiles, compute_robust_baselines
from tellsign.operators.tables import (
    attach_scalar,
    filter_not_null,
    record,
    collect_as_literal,
)
from tellsign.rules import AT_RISK_VIP, CHURNED

_LEDGER_SORT_COLUMNS = (
    "timestamp",
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount_myr",
)


def compute_value_percentiles(
    accounts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact lifetime value percentiles from account metrics, with the analysis date."""
    cutoffs = quantiles(
        accounts, [], "lifetime_value_myr", [percent / 100 for percent in percentiles]
    )
    report = cutoffs.select(
        F.round(F.col("fraction") * 100).cast("int").alias("percent"),
        F.col("quantile").alias("cutoff_myr"),
        F.col("count").alias("account_count"),
    )
    return attach_scalar(
        report, accounts.agg(F.max("analysis_date").alias("analysis_date"))
    )


def compute_quintile_scores(accounts: DataFrame) -> DataFrame:
    """Compute RFM scores from 1 to 5 for each account with a non-null recency.

    An account gains a point for every full 20% of accounts that are strictly worse, so tied
    accounts share a score. This needs only four quintile boundaries per metric and no ranking.
    """
    scorable = filter_not_null(accounts, "recency_days")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency_count"),
        "m_score": F.col("lifetime_value_myr"),
    }
    structs = [
        record(score=name, merit=metric.cast("double"))
        for name, metric in metrics.items()
    ]
    fractions = [0.2, 0.4, 0.6, 0.8]
    boundaries = quantiles(
        scorable.select(F.inline(F.array(*structs))),
        ["score"],
        "merit",
        fractions,
        interpolate=False,
    )
    scores = {name: F.lit(1) for name in metrics}
    for name, boundary in boundaries.select("score", "quantile").collect():
        scores[name] += (metrics[name] > boundary).cast("int")
    return scorable.select("account_id", *RFM_COLUMNS).withColumns(scores)


def compute_value_concentration(accounts: DataFrame) -> DataFrame:
    """Rank accounts with positive value, highest first, with their cumulative share of the total."""
    value = F.col("exact_value")
    positive = accounts.filter(value > 0).select(
        "account_id", "lifetime_value_myr", value
    )
    ranked = sort_with_totals(
        positive,
        [-value, "account_id"],
        {"value_rank": F.lit(1), "running_value": value},
    )
    return ranked.select(
        "account_id",
        "lifetime_value_myr",
        "value_rank",
        F.col("running_value").cast("double").alias("cumulative_value_myr"),
        safe_divide(
            "running_value", collect_as_literal(positive.agg(F.sum(value)))
        ).alias("cumulative_share"),
    )


def build_revenue_dashboard(customer_master: DataFrame) -> DataFrame:
    """Build a cube of account count, value and churn by segment, city and channel.

    ``level`` is the grouping ID: the sum of 4, 2 and 1 for whichever of those three columns a row
    is not grouped by.

    Args:
        customer_master: The customer master with its supporting columns, such as ``exact_value``.
    """
    dimensions = ["customer_segment", "city", "acquisition_channel"]
    segment = F.col("customer_segment")
    # Pre-aggregate so that the cube expands one row per group instead of one per account.
    aggregated = customer_master.groupBy(*dimensions).agg(
        F.count("*").alias("accounts"),
        F.count_if(segment == CHURNED).alias("churned"),
        F.sum("exact_value").alias("value"),
        sum_where(segment == AT_RISK_VIP, "exact_value").alias("at_risk"),
    )
    return (
        aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("accounts").alias("accounts"),
            F.sum("value").cast("double").alias("value_myr"),
            F.sum("at_risk").cast("double").alias("at_risk_value_myr"),
            safe_divide(F.sum("churned"), F.sum("accounts")).alias("churn_rate"),
        )
        .select(
            "level",
            *dimensions,
            "accounts",
            "value_myr",
            "at_risk_value_myr",
            "churn_rate",
        )
    )


def detect_amount_outliers(
    transactions: DataFrame, max_z: float = 3.5, min_history: int = 5
) -> DataFrame:
    """Return transactions that are unusually large for their account and transaction type."""
    keys = ["account_id", "transaction_type"]
    valid_transactions = filter_not_null(transactions, *keys).filter(
        is_finite("amount_myr")
    )
    # Whole cents are exact as doubles, so rounding cannot turn a MAD of zero into a tiny one.
    cents = (to_money("amount_myr") * 100).cast("double")
    is_usable = (F.col("count") >= min_history) & (F.col("mad") > 0)
    baselines = with_size_stats(
        compute_robust_baselines(valid_transactions, keys, cents).filter(is_usable)
    )
    z_score = robust_z_score(cents, "median", "mad")
    return (
        lookup_join(valid_transactions, baselines, keys, "inner")
        .filter(z_score > max_z)
        .select(
            *transactions.columns,
            (F.col("median") / 100).alias("median_amount"),
            (F.col("mad") / 100).alias("mad_amount"),
            z_score.alias("robust_z_score"),
        )
    )


def sort_chronological(
    transactions: DataFrame, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Sort the ledger by timestamp, then its other columns, nulls last; add ``ledger_position``.

    Args:
        tiebreak: Columns that distinguish duplicate rows, so that any number of copies of one row
            can be split across tasks. They are dropped from the result.
    """
    sort_keys = [*nulls_last(*_LEDGER_SORT_COLUMNS), *tiebreak]
    numbered = sort_with_totals(transactions, sort_keys, {"ledger_position": F.lit(1)})
    return numbered.select("ledger_position", *transactions.columns).drop(*tiebreak)
