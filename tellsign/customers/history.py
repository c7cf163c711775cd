"""Month-end snapshots of the customer master."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.customers.segments import (
    RFM_COLUMNS,
    account_totals,
    enrich_with_profiles,
    label_segments,
    with_rfm,
)
from tellsign.functions.logic import holds
from tellsign.functions.numbers import safe_divide
from tellsign.functions.times import month_start
from tellsign.operators.joins import lookup_join
from tellsign.operators.quantiles import quantiles
from tellsign.operators.tables import filter_not_null
from tellsign.rules import SegmentRules
from tellsign.sources import files
from tellsign.sources.limits import record_or_validate_limits
from tellsign.sources.scratch import materialize

# Placeholder for the previous segment in an account's first snapshot.
ABSENT = "Absent"

_SNAPSHOT_SCHEMA = (
    "account_id string, recency_days bigint, frequency_count bigint, lifetime_value_myr double, "
    "customer_segment string, snapshot_date date"
)


class MonthlyHistory:
    """Month-end snapshots, all derived from a single pass over the ledger.

    Attributes:
        dates: Snapshot dates: the first day after each month with transactions. A snapshot
            segments accounts as of the start of that day, using only earlier transactions.
    """

    def __init__(
        self,
        transactions: DataFrame,
        profiles: DataFrame,
        rules: SegmentRules = SegmentRules(),
    ):
        closing_date = F.add_months(month_start("timestamp"), 1).alias("closes_on")
        self._months = materialize(
            account_totals(filter_not_null(transactions, "timestamp"), closing_date)
        )
        self._profiles = profiles.select("account_id", "onboarding_date")
        self._rules = rules
        self.dates: list[date] = sorted(
            self._months.agg(F.collect_set("closes_on")).first()[0]
        )

    def snapshots(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return each account's RFM and segment for the given snapshot dates (default: all)."""
        accounts = materialize(
            self._totals_as_of(self.dates if dates is None else dates)
        )
        cutoffs = quantiles(
            accounts,
            ["snapshot_date"],
            "lifetime_value_myr",
            [self._rules.top_quantile],
        )
        cutoffs = materialize(
            cutoffs.select("snapshot_date", F.col("quantile").alias("cutoff_myr"))
        )
        segmented = label_segments(
            lookup_join(accounts, cutoffs, ["snapshot_date"]), self._rules
        )
        return segmented.select(
            "snapshot_date", "account_id", *RFM_COLUMNS, "customer_segment"
        )

    def backfill(
        self, path: str, rebuild: Sequence[date] = (), batch: int = 24
    ) -> DataFrame:
        """Write missing snapshot partitions to ``path`` and return all stored snapshots.

        The latest month may be incomplete, so its snapshot is overwritten on every call.

        Args:
            rebuild: Snapshot dates to overwrite. Other completed partitions are left untouched.
            batch: Number of snapshots per write, which bounds the work lost on interruption.
        """
        spark = self._months.sparkSession
        has_snapshots = any(
            name.startswith("snapshot_date=") for name in files.list_names(spark, path)
        )
        record_or_validate_limits(
            spark, path, asdict(self._rules), in_use=has_snapshots
        )

        def get_marker_path(day: date) -> str:
            return f"{path}/snapshot_date={day}/_SUCCESS"

        pending_dates = [
            day
            for day in self.dates
            if day in rebuild or not files.exists(spark, get_marker_path(day))
        ]
        for start in range(0, len(pending_dates), batch):
            batch_dates = pending_dates[start : start + batch]
            writer = self.snapshots(batch_dates).write.partitionBy("snapshot_date")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(path)
            for day in set(batch_dates) - {self.dates[-1]}:
                files.write_marker(spark, get_marker_path(day))
        files.write_marker(spark, f"{path}/_SUCCESS")
        stored = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(path)
        return stored.select(
            "snapshot_date", "account_id", *RFM_COLUMNS, "customer_segment"
        )

    def _totals_as_of(self, dates: Sequence[date]) -> DataFrame:
        """Compute running totals as of each date, forward-filled across inactive months."""
        # Window partitions are bounded: an account has at most one row per calendar month.
        account_window = Window.partitionBy("account_id").orderBy("closes_on")
        running_totals = filter_not_null(self._months, "account_id").withColumns(
            {
                "frequency_count": F.sum("frequency_count").over(account_window),
                "exact_value": F.sum("exact_value").over(account_window),
                "outdated_on": F.lead("closes_on").over(account_window),
            }
        )
        valid_dates = F.filter(
            F.lit([day.isoformat() for day in dates]).cast("array<date>"),
            lambda day: (day >= F.col("closes_on"))
            & ~holds(day >= F.col("outdated_on")),
        )
        snapshot_totals = running_totals.withColumn(
            "analysis_date", F.explode(valid_dates)
        )
        return enrich_with_profiles(with_rfm(snapshot_totals), self._profiles).select(
            F.col("analysis_date").alias("snapshot_date"),
            "account_id",
            *RFM_COLUMNS,
            "account_age_days",
        )


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count the accounts in each segment transition between consecutive snapshots."""
    account_window = Window.partitionBy("account_id").orderBy("snapshot_date")
    transitions = snapshots.select(
        "snapshot_date",
        F.lag("customer_segment", default=ABSENT)
        .over(account_window)
        .alias("from_segment"),
        F.col("customer_segment").alias("to_segment"),
    )
    from_segment_total = F.sum("accounts").over(
        Window.partitionBy("snapshot_date", "from_segment")
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("accounts")
    )
    return counts.withColumn("share", safe_divide("accounts", from_segment_total))
