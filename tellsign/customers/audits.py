"""Ledger audits: the impact of duplicate transactions and the monthly revenue bridge."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.customers.segments import (
    account_totals,
    label_segments,
    compute_rfm_from_totals,
    segment_accounts,
    compute_value_cutoff,
)
from tellsign.functions.logic import first_matching_label, holds
from tellsign.functions.numbers import to_money
from tellsign.functions.times import month_start
from tellsign.operators.tables import (
    attach_scalar,
    filter_not_null,
    record,
    collect_as_literal,
)
from tellsign.rules import SegmentRules
from tellsign.sources.scratch import materialize


def measure_duplicate_impact(
    transactions: DataFrame, profiles: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compare each account's frequency, value and segment before and after deduplication.

    Rows are deduplicated by account and transaction id, keeping the maximum amount. The
    top-spender cutoff is recomputed, so even an account without duplicates may change segment.
    The ledger is scanned once.
    """
    amount = to_money("amount_myr")
    per_transaction = transactions.groupBy("account_id", "transaction_id").agg(
        F.max("timestamp").alias("latest"),
        F.count("transaction_id").alias("rows"),
        F.sum(amount).alias("total"),
        F.max(amount).alias("greatest"),
    )
    totals = per_transaction.groupBy("account_id").agg(
        F.max("latest").alias("last_transaction"),
        F.sum("rows").alias("frequency_count"),
        F.count("transaction_id").alias("clean_frequency_count"),
        F.sum("total").alias("exact_value"),
        F.sum(F.nvl2("transaction_id", "greatest", "total")).alias("clean_value"),
    )
    accounts = compute_rfm_from_totals(materialize(totals))
    value = F.col("exact_value")
    clean_value = F.col("clean_value")
    clean_columns = {"lifetime_value_myr": clean_value.cast("double")}
    clean_cutoff = compute_value_cutoff(
        accounts.withColumns(clean_columns), rules.top_quantile
    )
    baseline = segment_accounts(accounts, profiles, rules).withColumnRenamed(
        "customer_segment", "now"
    )
    comparison = label_segments(
        attach_scalar(baseline.withColumns(clean_columns), clean_cutoff), rules
    )
    return comparison.select(
        "account_id",
        "frequency_count",
        "clean_frequency_count",
        (F.col("frequency_count") - F.col("clean_frequency_count")).alias("extra_rows"),
        value.cast("double").alias("lifetime_value_myr"),
        clean_value.cast("double").alias("clean_value_myr"),
        (value - clean_value).cast("double").alias("extra_value_myr"),
        F.col("now").alias("customer_segment"),
        comparison["customer_segment"].alias("clean_segment"),
        (F.col("now") != comparison["customer_segment"]).alias("segment_changed"),
    )


def build_revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change by account movement type.

    An account is ``new``, ``returned`` (active after an inactive month), ``grown``, ``shrunk``,
    ``level`` or ``lapsed`` (inactive after an active month). A month's movements sum to the change
    in its total revenue.
    """
    valid_transactions = filter_not_null(transactions, "account_id", "timestamp")
    month = F.col("month_start")
    monthly_totals = materialize(
        account_totals(
            valid_transactions, month_start("timestamp").alias("month_start")
        )
    )
    # Window partitions are bounded: an account has at most one row per calendar month.
    account_window = Window.partitionBy("account_id").orderBy(month)
    with_adjacent_months = monthly_totals.withColumns(
        {
            "last_active": F.lag(month).over(account_window),
            "last_value": F.lag("exact_value").over(account_window),
            "next_active": F.lead(month).over(account_window),
        }
    )
    previous_total = F.sum("before")
    current_total = F.sum("now")
    return (
        with_adjacent_months.select(
            F.inline(
                _revenue_movements(collect_as_literal(monthly_totals.agg(F.max(month))))
            )
        )
        .groupBy("month_start", "movement")
        .agg(
            F.count("*").alias("accounts"),
            previous_total.cast("double").alias("previous_value_myr"),
            current_total.cast("double").alias("value_myr"),
            (current_total - previous_total).cast("double").alias("change_myr"),
        )
    )


def _revenue_movements(final_month: Column) -> Column:
    """Return an array of the active month's movement, plus a lapse if the next is inactive."""
    month = F.col("month_start")
    value = F.col("exact_value")
    last_value = F.col("last_value")
    is_consecutive = holds(F.col("last_active") == F.add_months(month, -1))
    movement = first_matching_label(
        [
            ("new", F.col("last_active").isNull()),
            ("returned", ~is_consecutive),
            ("grown", value > last_value),
            ("shrunk", value < last_value),
        ],
        "level",
    )
    previous_month_value = F.when(is_consecutive, last_value).otherwise(0)
    next_month = F.add_months(month, 1)
    lapses_next_month = (month < final_month) & ~holds(
        F.col("next_active") == next_month
    )
    return F.array_compact(
        F.array(
            record(
                month_start=month,
                movement=movement,
                before=previous_month_value,
                now=value,
            ),
            F.when(
                lapses_next_month,
                record(month_start=next_month, movement="lapsed", before=value, now=0),
            ),
        )
    )
