"""Test the physical plans of the queries that are most performance-critical at scale."""

import re

from pyspark.sql import DataFrameWriter

from tellsign.insiders.detection import insider_alerts
from tellsign.learning.threats import build_login_features
from tellsign.plans import insiders, logins, steps
from tellsign.sources.parquet import read_tables
from tests.support import get_physical_plan, get_sample_data_dir


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partition key of each shuffle in the plan, sorted by name."""
    return sorted(re.findall(r"\bExchange \w+\((?:\w+\()?(\w+)#", plan))


def test_flagged_logins_shuffles_successes_once_and_preaggregates_failures(spark):
    plan = get_physical_plan(steps.flagged_logins(spark, get_sample_data_dir("sf0.1")))
    assert get_shuffle_keys(plan) == ["ip_address", "user_id"]
    assert "partial_count" in plan
    assert (
        "EqualTo(login_status,Success)" in plan
        and "EqualTo(login_status,Failed)" in plan
    )


def test_login_hops_splits_skewed_user_without_extra_shuffle_or_join(large_spark):
    plan = get_physical_plan(
        logins.login_hops(large_spark, get_sample_data_dir("sf0.01"))
    )
    assert get_shuffle_keys(plan) == ["user_id"]
    assert "_slice" in plan and "Join" not in plan


def test_unfamiliar_logins_has_no_pre_shuffle_sort_or_join(spark):
    plan = get_physical_plan(
        logins.unfamiliar_logins(spark, get_sample_data_dir("sf0.01"))
    )
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "Sort" not in pre_shuffle_plan


def test_login_rule_backtest_prunes_wide_columns(large_spark):
    plan = get_physical_plan(
        logins.login_rule_backtest(large_spark, get_sample_data_dir("sf0.01"))
    )
    assert "user_agent" not in plan and "city" not in plan


def test_chronological_ledger_is_sorted_once(spark):
    plan = get_physical_plan(
        steps.chronological_ledger(spark, get_sample_data_dir("sf0.01"))
    )
    assert get_shuffle_keys(plan) == ["_slice"]
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_access_log_joins_small_roster_without_shuffle(spark):
    assert (
        get_shuffle_keys(
            get_physical_plan(
                steps.flagged_accesses(spark, get_sample_data_dir("sf0.1"))
            )
        )
        == []
    )


def test_insider_alerts_pushes_down_transfer_size_filter(spark):
    alerts_df = insider_alerts(
        *read_tables(spark, get_sample_data_dir("sf0.1"), "access_logs", "hr_roster")
    )
    assert "GreaterThan(bytes_transferred,100000000)" in get_physical_plan(alerts_df)


def test_risk_ranking_applies_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        insiders.employee_risk_ranking(spark, get_sample_data_dir("sf0.01"))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_login_features_shuffle_four_times_with_broadcast_disabled(spark, monkeypatch):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(
        get_physical_plan(
            build_login_features(
                *read_tables(session, get_sample_data_dir("sf0.01"), "auth_logs")
            )
        )
    )
    assert get_shuffle_keys("".join(plans)) == ["address", "agent", "user", "user_id"]
    assert len(plans) == 2, "the logins are stored only once on the way"
