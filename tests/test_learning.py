"""Test model quality, held-out data leakage and scoring with saved models."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tellsign.learning import accounts
from tellsign.learning.bots import HUMAN
from tellsign.plans import learning, steps_sql
from tellsign.plans.catalog import JOBS
from tellsign.rules import BRUTE_FORCE, LOGIN_THREAT_LABELS, NO_THREAT
from tellsign.sources.parquet import read_tables
from tellsign.sources.schemas import SCHEMAS
from tests.support import (
    assert_rows,
    at,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_tables,
)

CUTOFF_SQL = "(SELECT max(timestamp) - INTERVAL 90 DAY FROM transaction_history)"
CUTOFF_FEATURES_SQL = f"""
    SELECT account_id,
        floor(epoch({CUTOFF_SQL} - max(timestamp) FILTER (timestamp <= {CUTOFF_SQL})) / 86400) AS silence,
        max(timestamp) <= {CUTOFF_SQL} AS stays_silent,
        coalesce(sum(amount_myr) FILTER (timestamp <= {CUTOFF_SQL} AND isfinite(amount_myr)), 0) AS past,
        coalesce(sum(amount_myr) FILTER (timestamp > {CUTOFF_SQL} AND isfinite(amount_myr)), 0) AS ahead
    FROM transaction_history WHERE account_id IS NOT NULL
    GROUP BY account_id HAVING min(timestamp) <= {CUTOFF_SQL}"""


def sample(sql: str) -> pd.DataFrame:
    return run_sql(get_sample_data_dir("sf0.1"), sql).to_pandas()


def roc_auc(score: pd.Series, outcome: pd.Series) -> float:
    negatives = np.sort(score[~outcome])
    ranks = (
        sum(
            np.searchsorted(negatives, score[outcome], side)
            for side in ("left", "right")
        )
        / 2
    )
    return ranks.mean() / len(negatives)


def check_login_classifier(result: pd.DataFrame, folder: Path) -> None:
    assert len(result) == len(sample("SELECT row_id FROM auth_logs"))
    test_df = result[result.split_name == "test"].merge(sample("FROM login_labels"))
    assert roc_auc(test_df.attack_probability, test_df.threat_type != NO_THREAT) >= 0.93
    metrics_df = pd.read_parquet(folder / "quality").set_index("label")
    for label in LOGIN_THREAT_LABELS:
        precision = (
            test_df[test_df.predicted_threat == label].threat_type == label
        ).mean()
        recall = (
            test_df[test_df.threat_type == label].predicted_threat == label
        ).mean()
        assert min(precision, recall) >= 0.8
        assert list(
            metrics_df.loc[label, ["precision_score", "recall_score"]]
        ) == pytest.approx([precision, recall])


def check_behavior_classifier(result: pd.DataFrame, folder: Path) -> None:
    test_df = result[result.split_name == "test"].merge(sample("FROM account_labels"))
    accuracy = (test_df.predicted_behavior == test_df.behavior).mean()
    assert test_df.reviewed_on.min() == date(2026, 2, 1)
    assert accuracy >= 0.68
    assert pd.read_parquet(folder / "quality").accuracy[0] == pytest.approx(accuracy)
    assert pd.read_parquet(folder / "confusion").cases.sum() == len(test_df)


def check_churn(result: pd.DataFrame, folder: Path) -> None:
    merged = result.merge(sample(CUTOFF_FEATURES_SQL), how="outer")
    assert (merged.churned == merged.stays_silent).all() and (
        merged.silent_days == merged.silence
    ).all()
    auc = roc_auc(result.churn_probability, result.churned)
    assert auc >= 0.88
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() <= 0.6 * result.churned.var(ddof=0)
    assert pd.read_parquet(folder / "quality").roc_auc[0] == pytest.approx(auc)
    expected_df = sample(
        "SELECT DISTINCT account_id FROM transaction_history WHERE timestamp IS NOT NULL"
    ).dropna()
    assert sorted(pd.read_parquet(folder / "forecast").account_id) == sorted(
        expected_df.account_id
    )


def check_value(result: pd.DataFrame, folder: Path) -> None:
    merged = result.merge(sample(CUTOFF_FEATURES_SQL), how="outer")
    assert np.allclose(
        merged[["past_value_myr", "actual_value_myr"]], merged[["past", "ahead"]]
    )
    spearman = result.predicted_value_myr.rank().corr(result.actual_value_myr.rank())
    assert spearman >= 0.65
    assert result.predicted_value_myr.sum() == pytest.approx(
        result.actual_value_myr.sum(), rel=0.3
    )
    assert pd.read_parquet(folder / "quality").spearman[0] == pytest.approx(spearman)


def check_clusters(result: pd.DataFrame, folder: Path) -> None:
    log_rfm = np.log1p(
        result[["recency_days", "frequency_count", "lifetime_value_myr"]].clip(lower=0)
    )
    points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert squared_distances[result.index, result.cluster_id].sum() <= 0.3 * points.size
    assert pd.read_parquet(folder / "clusters").accounts.sum() == len(result)


def check_revenue(result: pd.DataFrame, folder: Path) -> None:
    baseline_df = sample("""
        SELECT transaction_type, sum(amount_myr) / 28 AS naive FROM transaction_history
        WHERE timestamp >= '2025-11-05' AND timestamp < '2025-12-03' GROUP BY 1""")
    merged = result.merge(baseline_df)
    error = (merged.predicted_value_myr - merged.actual_value_myr).abs().sum()
    assert (len(merged), merged.forecast_date.max()) == (5 * 28, date(2025, 12, 30))
    assert error <= 0.85 * (merged.naive - merged.actual_value_myr).abs().sum()
    forecast_dates = pd.read_parquet(folder / "forecast").forecast_date
    assert (forecast_dates.min(), forecast_dates.max()) == (
        date(2026, 1, 1),
        date(2026, 1, 28),
    )


def check_day_anomalies(result: pd.DataFrame, folder: Path) -> None:
    alerts = sample(f"""
        SELECT employee_id, timestamp::DATE AS work_date, bool_or(flagged_threat <> 'None') AS alert
        FROM ({steps_sql.FLAGGED_ACCESSES}) GROUP BY ALL""")
    merged = result.merge(alerts)
    assert len(merged) == len(alerts.dropna())
    assert roc_auc(merged.anomaly_score, merged.alert) >= 0.75
    assert merged.is_anomaly.mean() == pytest.approx(0.01, abs=0.001)


def check_bot_families(result: pd.DataFrame, folder: Path) -> None:
    labeled_df = sample("FROM auth_logs JOIN login_labels USING (row_id)").merge(result)
    is_malicious = labeled_df.is_automated & (labeled_df.tactic != "monitor")
    assert is_malicious[labeled_df.threat_type == BRUTE_FORCE].mean() >= 0.9
    assert is_malicious[labeled_df.threat_type == NO_THREAT].mean() <= 0.02


QUALITY_CHECKS = {
    "login_threat_classifier": check_login_classifier,
    "customer_behavior_classifier": check_behavior_classifier,
    "churn_forecast": check_churn,
    "customer_value_forecast": check_value,
    "customer_clusters": check_clusters,
    "daily_revenue_forecast": check_revenue,
    "employee_day_anomalies": check_day_anomalies,
    "bot_source_families": check_bot_families,
}


@pytest.mark.parametrize("name", QUALITY_CHECKS)
def test_model_quality_on_sample_data(spark, tmp_path, side_by_side, name):
    def check(job: str) -> None:
        result = JOBS[job](spark, get_sample_data_dir("sf0.1"), str(tmp_path / job))
        (folder,) = (tmp_path / job).iterdir()
        QUALITY_CHECKS[job](result.toArrow().to_pandas(), folder)

    side_by_side(check, name)


@pytest.mark.parametrize(
    "name", [name for name in QUALITY_CHECKS if name != "daily_revenue_forecast"]
)
def test_saved_model_reproduces_scores_on_edge_cases_without_retraining(
    spark, hostile_dir, tmp_path, side_by_side, name
):
    def check(job: str) -> None:
        initial_scores = JOBS[job](
            spark, hostile_dir, str(tmp_path / job / "first")
        ).toArrow()
        (model_path,) = (tmp_path / job).glob("first/*/model")
        assert_rows(
            JOBS[job](
                spark, hostile_dir, str(tmp_path / job / "again"), str(model_path)
            ),
            collect_rows(initial_scores),
        )
        assert not list((tmp_path / job).glob("again/*/model"))
        nullable_columns = ["department", "typical_gap_seconds", "gap_irregularity"]
        required_df = initial_scores.to_pandas().drop(
            columns=nullable_columns, errors="ignore"
        )
        assert len(required_df) and required_df.notna().all(axis=None)
        assert np.isfinite(required_df.select_dtypes("number")).all(axis=None)

    side_by_side(check, name)


def test_new_churn_model_scores_after_analysis_in_same_session(spark):
    data_dir = get_sample_data_dir("sf0.001")
    JOBS["customer_segment_job"](spark, data_dir)
    tables = read_tables(spark, data_dir, "transaction_history", "customer_profiles")
    examples = accounts.build_forecast_examples(*tables)
    assert collect_rows(accounts.score_churn(accounts.train_churn(examples), examples))


def _perturb_future_sql(cutoff_sql: str) -> str:
    return f"""
        SELECT * REPLACE (
            CASE WHEN timestamp > {cutoff_sql} THEN 'A7' ELSE account_id END AS account_id,
            CASE WHEN timestamp > {cutoff_sql} THEN 777 ELSE amount_myr END AS amount_myr)
        FROM transaction_history ORDER BY transaction_id"""


# Per model: (input table, SQL that perturbs only its held-out data, prediction columns).
LEAKAGE_CASES = {
    "login_threat_classifier": (
        "login_labels",
        """SELECT row_id,
            CASE WHEN timestamp < '2025-12-01' THEN threat_type ELSE 'None' END AS threat_type
        FROM login_labels JOIN auth_logs USING (row_id) ORDER BY row_id DESC""",
        ["row_id", "predicted_threat", "attack_probability"],
    ),
    "customer_behavior_classifier": (
        "account_labels",
        """SELECT * REPLACE (
            CASE WHEN reviewed_on < '2026-02-01' THEN behavior ELSE 'Loyal' END AS behavior)
        FROM account_labels ORDER BY account_id DESC""",
        ["account_id", "predicted_behavior", "confidence"],
    ),
    "churn_forecast": (
        "transaction_history",
        _perturb_future_sql(CUTOFF_SQL),
        ["account_id", "churn_probability"],
    ),
    "customer_value_forecast": (
        "transaction_history",
        _perturb_future_sql(CUTOFF_SQL),
        ["account_id", "predicted_value_myr"],
    ),
    "daily_revenue_forecast": (
        "transaction_history",
        _perturb_future_sql(
            "(SELECT max(timestamp)::DATE - 28 - INTERVAL 1 MICROSECOND FROM transaction_history)"
        ),
        ["forecast_date", "transaction_type", "predicted_value_myr"],
    ),
}


@pytest.mark.parametrize("name", LEAKAGE_CASES)
def test_held_out_data_does_not_leak_into_predictions(
    spark, tmp_path, side_by_side, name
):
    def check(job: str) -> None:
        perturbed_table, perturb_sql, prediction_columns = LEAKAGE_CASES[job]
        data_dir = get_sample_data_dir("sf0.01")
        perturbed_dir = write_tables(tmp_path / job)
        for table in SCHEMAS:
            rows = run_sql(
                data_dir, perturb_sql if table == perturbed_table else f"FROM {table}"
            )
            pq.write_table(rows, f"{perturbed_dir}/{table}.parquet")
        expected = collect_rows(JOBS[job](spark, data_dir).select(prediction_columns))
        assert len({row[-1] for row in expected}) > 1
        assert_rows(
            JOBS[job](spark, perturbed_dir).select(prediction_columns), expected
        )

    side_by_side(check, name)


def test_night_access_to_unfamiliar_system_is_the_only_anomaly(spark, tmp_path):
    rng = random.Random(2)
    routine_accesses = [
        (
            datetime(2025, 1, 6, rng.randrange(9, 17))
            + timedelta(weeks=week, days=day),
            f"E{n}",
            "crm",
            "View",
            5000,
        )
        for n in range(4)
        for week in range(8)
        for day in range(5)
        for _ in range(rng.randint(3, 6))
    ]
    # These transfers are too small to trigger either threshold rule.
    night_accesses = [
        (datetime(2025, 2, 2, 3, minute), "E2", "books", "Export", 9 * 10**7)
        for minute in range(9)
    ]
    roster = [(f"E{n}", None, "Sales", "Agent", 9, 17, "Low") for n in range(4)]
    scored_df = learning.employee_day_anomalies(
        spark,
        write_tables(
            tmp_path, access_logs=routine_accesses + night_accesses, hr_roster=roster
        ),
    )
    assert_rows(
        scored_df.where("is_anomaly").select("employee_id", "work_date"),
        [("E2", date(2025, 2, 2))],
    )


def test_classifies_synthetic_bots_by_tactic(spark, tmp_path):
    # Synthetic traffic: (timestamp, user ID, IP address, user agent, login status).
    traffic = [
        *[
            (at(days=n, hours=n % 5), "owner", "home", "Browser", "Success")
            for n in range(200)
        ],
        *[(at(hours=n), "probe", "probe", "Checker", "Success") for n in range(120)],
        *[
            (at(seconds=2 * n), f"user{n}", "stuffer", "Fetch", "Failed")
            for n in range(40)
        ],
        *[
            (at(seconds=3 * n), "rich", "hammer", "Browser", "Failed")
            for n in range(40)
        ],
        *[(at(days=n), "quiet", "drip", "Fetch", "Failed") for n in range(10)],
        *[
            (at(minutes=n), "besieged", f"bot{n % 6}", "Fetch", "Failed")
            for n in range(30)
        ],
        (at(), "owner", "thief", "Fetch", "Success"),
    ]
    columns = [
        "row_id",
        "timestamp",
        "user_id",
        "ip_address",
        "user_agent",
        "login_status",
    ]
    logins = [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(traffic)]
    result_df = learning.bot_source_families(
        spark, write_tables(tmp_path, auth_logs=logins)
    )
    assert dict(collect_rows(result_df.select("ip_address", "tactic"))) == {
        "home": HUMAN,
        "probe": "monitor",
        "stuffer": "credential stuffer",
        "hammer": "rapid guesser",
        "drip": "slow guesser",
        "thief": "session thief",
        **{f"bot{n}": "botnet member" for n in range(6)},
    }
