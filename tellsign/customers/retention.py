"""Cohort retention, survival analysis and churn risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.customers.segments import account_totals
from tellsign.functions.numbers import safe_divide
from tellsign.functions.predicates import is_churned
from tellsign.functions.times import date_of, elapsed_days, month_start
from tellsign.operators.tables import filter_not_null, collect_as_literal, union_all
from tellsign.rules import SegmentRules


def get_max_ledger_timestamp(transactions: DataFrame) -> Column:
    """Return the latest transaction timestamp as a literal column."""
    return collect_as_literal(transactions.agg(F.max("timestamp")))


def compute_cohort_retention(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute monthly retention and value for each cohort of onboarding month and channel."""
    cohort_keys = ["cohort_month", "acquisition_channel"]
    cohort_members = filter_not_null(profiles, "onboarding_date").select(
        "account_id",
        month_start("onboarding_date").alias("cohort_month"),
        "acquisition_channel",
    )

    def months_since_onboarding(month: Column) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    max_month_index = months_since_onboarding(
        month_start(get_max_ledger_timestamp(transactions))
    )
    month_spine = (
        cohort_members.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .filter(max_month_index >= 0)
        .withColumn("month_index", F.explode(F.sequence(F.lit(0), max_month_index)))
    )
    valid_transactions = filter_not_null(transactions, "account_id", "timestamp")
    activity = (
        account_totals(valid_transactions, month_start("timestamp").alias("month"))
        .join(cohort_members, "account_id")
        .select(
            *cohort_keys,
            months_since_onboarding(F.col("month")).alias("month_index"),
            "exact_value"
        )
        .filter(F.col("month_index") >= 0)
    )
    monthly_metrics = (
        union_all([month_spine, activity])
        .groupBy(*cohort_keys, "month_index")
        .agg(
            F.max("cohort_size").alias("cohort_size"),
            F.count("exact_value").alias("active_accounts"),
            F.coalesce(F.sum("exact_value"), F.lit(0)).alias("value"),
        )
    )
    cumulative_value = F.sum("value").over(
        Window.partitionBy(*cohort_keys).orderBy("month_index")
    )
    return monthly_metrics.withColumns(
        {
            "retention": safe_divide("active_accounts", "cohort_size"),
            "value_myr": F.col("value").cast("double"),
            "cumulative_value_per_account": safe_divide(
                cumulative_value, "cohort_size"
            ),
        }
    ).drop("value")


def compute_account_durations(
    accounts: DataFrame, profiles: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Add ``duration_days``, ``churned`` and the profile columns to accounts with RFM metrics.

    A churned account's duration runs from its first transaction to its last. All other accounts
    are right-censored at the analysis date.
    """
    churned = is_churned("recency_days", rules)
    observed_until = F.when(churned, F.col("last_transaction")).otherwise(
        F.col("analysis_date")
    )
    survival_columns = {
        "duration_days": elapsed_days("first_transaction", observed_until),
        "churned": churned,
    }
    valid_accounts = filter_not_null(accounts, "last_transaction")
    return valid_accounts.withColumns(survival_columns).join(
        profiles, "account_id", "left"
    )


def estimate_survival_curve(
    accounts: DataFrame, profiles: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Estimate each channel's Kaplan-Meier curve from :func:`compute_account_durations`."""
    churned = F.col("churned")
    event_counts = (
        compute_account_durations(accounts, profiles, rules)
        .groupBy("acquisition_channel", "duration_days")
        .agg(
            F.count_if(churned).alias("churned"), F.count_if(~churned).alias("censored")
        )
    )
    # Window partitions are bounded: a channel has at most one row per day the ledger spans.
    channel_window = Window.partitionBy("acquisition_channel")
    exit_count = F.col("churned") + F.col("censored")
    at_risk = F.sum(exit_count).over(channel_window.orderBy(F.desc("duration_days")))
    survival = F.product(1 - safe_divide("churned", "at_risk")).over(
        channel_window.orderBy("duration_days")
    )
    return event_counts.select(
        "acquisition_channel",
        "duration_days",
        at_risk.alias("at_risk"),
        "churned",
        "censored",
    ).withColumn("survival", survival)


def overdue_accounts(
    transactions: DataFrame,
    rules: SegmentRules = SegmentRules(),
    gap_multiplier: float = 3,
    min_active_days: int = 5,
) -> DataFrame:
    """Return non-churned accounts inactive for over ``gap_multiplier`` times their median gap."""
    # After deduplication, an account has at most one row per day the ledger spans.
    daily_activity = (
        filter_not_null(transactions, "account_id", "timestamp")
        .select("account_id", date_of("timestamp").alias("day"))
        .distinct()
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("account_id").orderBy("day"))
    )
    inactive_days = F.datediff(
        date_of(get_max_ledger_timestamp(transactions)), "last_active"
    ).cast("bigint")
    return (
        daily_activity.withColumn("gap", gap_days)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("active_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("day").alias("last_active"),
        )
        .withColumn("silent_days", inactive_days)
        .filter(F.col("active_days") >= min_active_days)
        .filter(
            (inactive_days > gap_multiplier * F.col("median_gap_days"))
            & (inactive_days < rules.churn_days)
        )
    )
