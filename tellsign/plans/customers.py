"""Customer analytics jobs over the transaction ledger and customer profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellsign.customers import audits, history, retention, value, win_back
from tellsign.customers.segments import compute_account_rfm, segment_customers
from tellsign.rules import Limits
from tellsign.sources.parquet import read_table, read_tables, write_table
from tellsign.sources.scratch import resolve_output_path

_LEDGER = "transaction_history"
_CUSTOMERS = (_LEDGER, "customer_profiles")


def value_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lifetime value percentiles, for auditing and tuning the top-spender cutoff."""
    return value.compute_value_percentiles(
        compute_account_rfm(read_table(spark, data_dir, _LEDGER))
    )


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account from 1 to 5 on recency, frequency and monetary value."""
    return value.compute_quintile_scores(
        compute_account_rfm(read_table(spark, data_dir, _LEDGER))
    )


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by lifetime value, with their cumulative share of the total."""
    return value.compute_value_concentration(
        compute_account_rfm(read_table(spark, data_dir, _LEDGER))
    )


def transaction_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions that are unusually large for their account and type."""
    return value.detect_amount_outliers(read_table(spark, data_dir, _LEDGER))


def approx_customer_segments(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Segment every account using an approximate top-spender cutoff."""
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    customer_master = segment_customers(
        ledger, profiles, limits.segments, approximate=True, evidence=True
    )
    return customer_master.select(
        "account_id",
        "recency_days",
        "account_age_days",
        "lifetime_value_myr",
        "cutoff_myr",
        "customer_segment",
    )


def segment_revenue_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write accounts and value by segment, city and acquisition channel, with all subtotals."""
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    customer_master = segment_customers(
        ledger, profiles, limits.segments, evidence=True
    )
    output_path = resolve_output_path(spark, output_dir, "segment_revenue_dashboard")
    return write_table(value.build_revenue_dashboard(customer_master), output_path)


def monthly_segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: Sequence[date] = (),
    limits: Limits = Limits(),
) -> DataFrame:
    """Backfill month-end customer master snapshots for missing months and those in ``rebuild``."""
    monthly_history = history.MonthlyHistory(
        *read_tables(spark, data_dir, *_CUSTOMERS), limits.segments
    )
    return monthly_history.backfill(
        resolve_output_path(spark, output_dir, "segment_history"), rebuild
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute month-over-month customer transitions between segments."""
    monthly_history = history.MonthlyHistory(
        *read_tables(spark, data_dir, *_CUSTOMERS), limits.segments
    )
    return history.segment_transitions(monthly_history.snapshots())


def cohort_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per customer by onboarding month and channel."""
    return retention.compute_cohort_retention(
        *read_tables(spark, data_dir, *_CUSTOMERS)
    )


def churn_survival_curve(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Estimate each channel's survival curve, treating still-active customers as censored."""
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    return retention.estimate_survival_curve(
        compute_account_rfm(ledger), profiles, limits.segments
    )


def overdue_accounts(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find non-churned accounts inactive for far longer than their usual transaction interval."""
    return retention.overdue_accounts(
        read_table(spark, data_dir, _LEDGER), limits.segments
    )


def duplicate_transaction_impact(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Measure how duplicate transaction IDs inflate each account and affect its segment."""
    return audits.measure_duplicate_impact(
        *read_tables(spark, data_dir, *_CUSTOMERS), limits.segments
    )


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly value change by new, returning, growing, shrinking and lapsed accounts."""
    return audits.build_revenue_bridge(read_table(spark, data_dir, _LEDGER))


def win_back_outcomes(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count each month's at-risk top spenders who reactivated within 90 days, with their value."""
    return win_back.compute_win_back_outcomes(
        read_table(spark, data_dir, _LEDGER), limits.segments
    )
