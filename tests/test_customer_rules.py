"""Tests for customer RFM metrics, segment boundaries and monthly snapshots."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tellsign.customers.history import MonthlyHistory
from tellsign.customers.segments import (
    label_segments,
    compute_rfm_metrics,
    segment_customers,
)
from tellsign.customers.win_back import compute_win_back_outcomes
from tellsign.rules import (
    AT_RISK_VIP,
    CHAMPION,
    CHURNED,
    NEW_ACTIVE,
    STANDARD,
    SegmentRules,
)
from tests.support import NAN, assert_rows, at, create_df, collect_rows

CUTOFF, TOP = 7980.14, 9000.0


def test_segment_labels_at_boundary_values(spark):
    cases = [
        (14, TOP, 200, CHAMPION),
        (15, TOP, 200, STANDARD),
        (30, TOP, 200, STANDARD),
        (31, TOP, 200, AT_RISK_VIP),
        (90, TOP, 200, AT_RISK_VIP),
        (91, TOP, 200, CHURNED),
        (1, TOP, 59, NEW_ACTIVE),
        (1, TOP, 60, CHAMPION),
        (1, TOP, None, CHAMPION),
        (None, TOP, 1, STANDARD),
        (1, CUTOFF, 200, STANDARD),
        (15, 202.88, 34, STANDARD),
        (4, 1376.87, 60, STANDARD),
        (3, 840.26, 58, NEW_ACTIVE),
        (1, 7919.25, 138, STANDARD),
        (43, 8162.81, 154, AT_RISK_VIP),
        (1, 8215.76, 136, CHAMPION),
        (92, 2233.84, 152, CHURNED),
    ]
    schema = "recency_days bigint, lifetime_value_myr double, account_age_days bigint"
    accounts_df = create_df(spark, schema, cases).withColumn(
        "cutoff_myr", F.lit(CUTOFF)
    )
    assert_rows(label_segments(accounts_df).drop("cutoff_myr"), cases)


def test_rfm_metrics_handle_missing_values(spark):
    evening = datetime(2025, 1, 1, 20)
    transactions = [
        ("t1", "steady", evening, "Card", 0.1),
        ("t1", "steady", evening, "Card", 0.2),
        (None, "steady", None, "Card", NAN),
        (None, "bare", None, None, 5.0),
        ("t2", None, datetime(2025, 1, 15, 8), "Card", 1.0),
    ]
    profiles = [
        ("steady", "Town", "Ads", date(2025, 1, 17)),
        ("idle", "Town", "Ads", date(2025, 1, 1)),
    ]
    metrics_df = compute_rfm_metrics(
        create_df(spark, "transaction_history", transactions),
        create_df(spark, "customer_profiles", profiles),
    )
    assert sorted(collect_rows(metrics_df)) == [
        ("bare", None, 0, 5.0, None, None, None, None, None),
        ("steady", 14, 2, 0.3, "Town", "Ads", date(2025, 1, 17), -1, 0.15),
    ]


@pytest.mark.parametrize(
    ("amounts", "rules", "champions"),
    [
        ([9.99] * 8, SegmentRules(), 0),
        ([1, 2, 3, 4], SegmentRules(), 1),
        ([1, 2, 3, 4], SegmentRules(0.25), 3),
    ],
)
def test_top_spenders_are_strictly_above_quantile_cutoff(
    spark, amounts, rules, champions
):
    transactions = [
        ("t", f"A{n}", at(), "Card", float(amount)) for n, amount in enumerate(amounts)
    ]
    segments_df = segment_customers(
        create_df(spark, "transaction_history", transactions),
        create_df(spark, "customer_profiles", []),
        rules,
    )
    assert (
        segments_df.filter(F.col("customer_segment") == CHAMPION).count() == champions
    )


def test_backfill_resumes_and_rebuilds_individual_snapshots(
    spark, tmp_path, monkeypatch
):
    def list_snapshot_files() -> dict[str, set]:
        return {
            partition_dir.name[-5:]: set(partition_dir.glob("*.parquet"))
            for partition_dir in tmp_path.glob("snapshot_date=*")
        }

    account_months = [(None, 1), ("A", 2), ("B", 5), ("B", 6)]
    transactions = [
        ("t", account, datetime(2025, month, 9), "Card", 1.0)
        for account, month in account_months
    ]
    history = MonthlyHistory(
        create_df(spark, "transaction_history", transactions),
        create_df(spark, "customer_profiles", []),
    )
    original_snapshots = history.snapshots

    def fail_in_june(dates):
        if date(2025, 6, 1) in dates:
            raise InterruptedError
        return original_snapshots(dates)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "snapshots", fail_in_june)
        history.backfill(str(tmp_path), batch=2)
    files_after_failure = list_snapshot_files()
    assert set(files_after_failure) == {"02-01", "03-01"}

    expected = [
        (date(2025, 3, 1), "A", 20, 1, 1.0, STANDARD),
        (date(2025, 6, 1), "A", 112, 1, 1.0, CHURNED),
        (date(2025, 6, 1), "B", 23, 1, 1.0, STANDARD),
        (date(2025, 7, 1), "A", 142, 1, 1.0, CHURNED),
        (date(2025, 7, 1), "B", 22, 2, 2.0, STANDARD),
    ]
    assert_rows(history.backfill(str(tmp_path)), expected)
    files_after_resume = list_snapshot_files()
    assert files_after_resume["03-01"] == files_after_failure["03-01"]

    assert_rows(history.backfill(str(tmp_path), rebuild=[date(2025, 3, 1)]), expected)
    rewritten_months = {
        month
        for month, paths in list_snapshot_files().items()
        if paths != files_after_resume[month]
    }
    assert rewritten_months == {"03-01", "07-01"}


def test_win_back_window_includes_snapshot_midnight_and_excludes_day_90(spark):
    initial_rows = [
        (None, f"A{n}", datetime(2025, 1, 1), "Card", 10.0 * n) for n in range(9)
    ]
    later_rows = [
        (None, "A8", datetime(2025, 2, 1), "Refund", -2.5),
        (None, "A8", datetime(2025, 2, 28), "Card", float("nan")),
        (None, "A7", datetime(2025, 5, 2), "Card", 1.0),
    ]
    assert_rows(
        compute_win_back_outcomes(
            create_df(spark, "transaction_history", initial_rows + later_rows)
        ),
        [
            (date(2025, 2, 1), 2, 150.0, 1, -2.5, 0.5, True),
            (date(2025, 3, 1), 1, 70.0, 1, 1.0, 1.0, False),
            (date(2025, 6, 1), 0, 0.0, 0, 0.0, None, False),
        ],
    )
