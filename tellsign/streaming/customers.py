"""Streaming customer metrics computed from transactions."""

from pyspark.sql import DataFrame

from tellsign.customers.incremental import ACCOUNT_TOTALS
from tellsign.customers.segments import (
    account_totals,
    enrich_with_profiles,
    compute_rfm_from_totals,
)
from tellsign.sources.store import Commit
from tellsign.streaming.job import UpsertJob


class LiveAccounts(UpsertJob):
    """Maintain running totals for each account.

    Spark keeps the totals as streaming state and emits only those that changed. Recency changes
    for all accounts with every batch, so it is computed at read time.
    """

    tables = (ACCOUNT_TOTALS,)
    output_mode = "update"

    def prepare(self, feed: DataFrame) -> DataFrame:
        return account_totals(feed)

    def update(self, commit: Commit, batch: DataFrame) -> None:
        commit.write(ACCOUNT_TOTALS, batch)

    def accounts(self, profiles: DataFrame) -> DataFrame:
        """Return each account's latest transaction, RFM metrics, city and acquisition channel."""
        rfm_df = compute_rfm_from_totals(self.store.read(ACCOUNT_TOTALS))
        return enrich_with_profiles(rfm_df, profiles).select(
            "account_id",
            "last_transaction",
            "frequency_count",
            "lifetime_value_myr",
            "recency_days",
            "city",
            "acquisition_channel",
        )
