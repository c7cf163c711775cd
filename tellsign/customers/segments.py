"""Compute recency, frequency and monetary value (RFM) per account and assign customer segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import to_money, safe_divide
from tellsign.functions.predicates import (
    is_at_risk_vip,
    is_champion,
    is_churned,
    is_new_active,
)
from tellsign.functions.times import add_days, elapsed_days
from tellsign.operators.quantiles import quantiles
from tellsign.operators.tables import apply_labels, attach_scalar, filter_not_null
from tellsign.rules import (
    AT_RISK_VIP,
    CHAMPION,
    CHURNED,
    NEW_ACTIVE,
    STANDARD,
    SegmentRules,
)
from tellsign.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency_count", "lifetime_value_myr")
TOTALS_SCHEMA = (
    "account_id string, first_transaction timestamp_ntz, last_transaction timestamp_ntz, "
    "frequency_count bigint, exact_value decimal(38,2)"
)

# The approximate cutoff has a relative rank error of at most 1 / _CUTOFF_ACCURACY.
_CUTOFF_ACCURACY = 2000


def account_totals(transactions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate batch or streaming transactions per account into ``TOTALS_SCHEMA`` in one pass.

    Transactions with a null account id form their own group. They are not attributed to any
    account, but still count towards the ledger's latest timestamp.
    """
    return transactions.groupBy("account_id", *extra_keys).agg(
        F.min("timestamp").alias("first_transaction"),
        F.max("timestamp").alias("last_transaction"),
        F.count("transaction_id").alias("frequency_count"),
        F.sum(to_money("amount_myr")).alias("exact_value"),
    )


def analysis_date(totals: DataFrame) -> DataFrame:
    """Return a single row with the analysis date: 24 hours after the latest transaction."""
    return totals.agg(add_days(F.max("last_transaction"), 1).alias("analysis_date"))


def with_rfm(totals: DataFrame) -> DataFrame:
    """Add recency, lifetime value and average value to totals that have an ``analysis_date``."""
    return totals.withColumns(
        {
            "recency_days": elapsed_days("last_transaction", "analysis_date"),
            "lifetime_value_myr": F.col("exact_value").cast("double"),
            "avg_transaction_value": safe_divide("exact_value", "frequency_count"),
        }
    )


def compute_rfm_from_totals(totals: DataFrame) -> DataFrame:
    """Compute each account's ``RFM_COLUMNS`` from stored totals, as of the analysis date."""
    return with_rfm(
        attach_scalar(filter_not_null(totals, "account_id"), analysis_date(totals))
    )


def compute_account_rfm(transactions: DataFrame) -> DataFrame:
    """Compute each account's totals and ``RFM_COLUMNS`` in a single scan of the ledger."""
    return compute_rfm_from_totals(materialize(account_totals(transactions)))


def enrich_with_profiles(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join profiles to accounts with RFM metrics and add ``account_age_days``."""
    age_days = elapsed_days("onboarding_date", "analysis_date")
    return accounts.join(profiles, "account_id", "left").withColumn(
        "account_age_days", age_days
    )


def compute_value_cutoff(
    accounts: DataFrame, quantile: float, *, approximate: bool = False
) -> DataFrame:
    """Return a single row with ``cutoff_myr``, the given quantile of account lifetime value."""
    if approximate:
        estimate = F.percentile_approx("lifetime_value_myr", quantile, _CUTOFF_ACCURACY)
        return accounts.agg(estimate.alias("cutoff_myr"))
    exact = quantiles(accounts, [], "lifetime_value_myr", [quantile])
    return exact.select(F.col("quantile").alias("cutoff_myr"))


def label_segments(
    accounts: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Add ``customer_segment`` to accounts that have RFM metrics, age and ``cutoff_myr``."""
    metric_columns = ("lifetime_value_myr", "cutoff_myr", "recency_days")
    labels_by_ascending_priority = [
        (CHAMPION, is_champion(*metric_columns, rules)),
        (NEW_ACTIVE, is_new_active("account_age_days", "recency_days", rules)),
        (AT_RISK_VIP, is_at_risk_vip(*metric_columns, rules)),
        (CHURNED, is_churned("recency_days", rules)),
    ]
    return apply_labels(
        accounts, "customer_segment", labels_by_ascending_priority, STANDARD
    )


def segment_accounts(
    accounts: DataFrame,
    profiles: DataFrame,
    rules: SegmentRules = SegmentRules(),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Add the profile, age, top-spender cutoff and segment to accounts with RFM metrics."""
    cutoff = compute_value_cutoff(accounts, rules.top_quantile, approximate=approximate)
    return label_segments(
        attach_scalar(enrich_with_profiles(accounts, profiles), cutoff), rules
    )


def compute_rfm_metrics(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per ledger account with RFM, profile, age and average transaction value."""
    accounts = enrich_with_profiles(compute_account_rfm(transactions), profiles)
    return accounts.select(*get_master_columns(profiles))


def segment_customers(
    transactions: DataFrame,
    profiles: DataFrame,
    rules: SegmentRules = SegmentRules(),
    *,
    approximate: bool = False,
    evidence: bool = False,
) -> DataFrame:
    """Build the customer master: :func:`compute_rfm_metrics` plus ``customer_segment``.

    Args:
        approximate: Estimate the top-spender cutoff with a single-pass quantile sketch.
        evidence: Include the totals, analysis date and cutoff used to assign the segments.
    """
    master = segment_accounts(
        compute_account_rfm(transactions), profiles, rules, approximate=approximate
    )
    return (
        master
        if evidence
        else master.select(*get_master_columns(profiles), "customer_segment")
    )


def get_master_columns(profiles: DataFrame) -> list[str]:
    """Return the customer master's column names in order, excluding the segment."""
    profile_columns = [name for name in profiles.columns if name != "account_id"]
    return [
        "account_id",
        *RFM_COLUMNS,
        *profile_columns,
        "account_age_days",
        "avg_transaction_value",
    ]
