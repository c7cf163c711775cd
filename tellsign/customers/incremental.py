"""Incrementally update a stored customer master, with the same results as a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.customers.segments import (
    RFM_COLUMNS,
    TOTALS_SCHEMA,
    account_totals,
    compute_rfm_from_totals,
    segment_accounts,
)
from tellsign.operators.merges import upsert_aggregates
from tellsign.rules import SegmentRules
from tellsign.sources.scratch import materialize
from tellsign.sources.store import Commit, TableStore, Table

ACCOUNT_TOTALS = Table(
    "account_totals", TOTALS_SCHEMA, ("account_id",), found_by="account_id"
)
SEGMENTS = Table(
    "segments", "account_id string, customer_segment string", ("account_id",)
)


class CustomerMaster:
    """Account totals and segments, stored at ``path``. Past transactions are never reprocessed."""

    def __init__(
        self, spark: SparkSession, path: str, rules: SegmentRules = SegmentRules()
    ):
        self.store = TableStore(spark, path, [ACCOUNT_TOTALS, SEGMENTS], rules)
        self.rules = rules

    def add(self, load_id: str, transactions: DataFrame, profiles: DataFrame) -> bool:
        """Merge transactions into the store, unless this load has already been applied."""
        return self.store.apply(
            load_id, lambda commit: self._merge(commit, transactions, profiles)
        )

    def accounts(self) -> DataFrame:
        """Return each account's current RFM and segment."""
        rfm = compute_rfm_from_totals(self.store.read(ACCOUNT_TOTALS)).select(
            "account_id", *RFM_COLUMNS
        )
        return rfm.join(self.store.read(SEGMENTS), "account_id")

    def changes_from(self, load_id: str) -> DataFrame:
        """Return each account with its segment before the given load and a change flag."""
        previous_segments = self.store.read(SEGMENTS, before=load_id).toDF(
            "account_id", "previous_segment"
        )
        previous = F.col("previous_segment")
        current = F.col("customer_segment")
        changed = (~previous.eqNullSafe(current)).alias("segment_changed")
        joined = self.accounts().join(previous_segments, "account_id", "left")
        return joined.select("account_id", *RFM_COLUMNS, previous, current, changed)

    def _merge(
        self, commit: Commit, transactions: DataFrame, profiles: DataFrame
    ) -> None:
        totals = upsert_aggregates(
            commit,
            ACCOUNT_TOTALS,
            account_totals(transactions),
            F.min("first_transaction").alias("first_transaction"),
            F.max("last_transaction").alias("last_transaction"),
            F.sum("frequency_count").alias("frequency_count"),
            F.sum("exact_value").alias("exact_value"),
        )
        if commit.number:
            totals = materialize(commit.after(ACCOUNT_TOTALS))
        # The analysis date and cutoff are global, so re-segment accounts with no new activity too.
        segments = segment_accounts(
            compute_rfm_from_totals(totals), profiles, self.rules
        )
        changed = segments.join(
            commit.before(SEGMENTS), SEGMENTS.schema.names, "left_anti"
        )
        commit.write(SEGMENTS, changed)
