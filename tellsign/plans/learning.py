"""Jobs that train, save, score and evaluate models.

The model is saved as ``model`` in the job's output directory. Pass that path as ``model_dir`` to
score new data without training.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.analyses import run_concurrently
from tellsign.customers.retention import (
    compute_account_durations,
    get_max_ledger_timestamp,
)
from tellsign.customers.segments import compute_account_rfm
from tellsign.functions.times import date_of
from tellsign.learning import (
    accounts,
    bots,
    hazards,
    lifetime,
    metrics,
    revenue,
    threats,
    workdays,
)
from tellsign.learning.equity import (
    compute_calibration,
    forecast_monthly_equity,
    backtest_return_probabilities,
)
from tellsign.operators.tables import precision_and_recall
from tellsign.rules import LOGIN_THREAT_LABELS, Limits
from tellsign.sources.parquet import read_table, read_tables, write_table
from tellsign.sources.scratch import materialize, resolve_output_path

# Test split start dates (inclusive). Logins are split by login date, accounts by labelling date.
LOGIN_TEST_FROM = date(2025, 12, 1)
ACCOUNT_TEST_FROM = date(2026, 2, 1)

_CUSTOMERS = ("transaction_history", "customer_profiles")
_CHURN_FACTORS = ("acquisition_channel", "city")


def login_threat_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    since: date = LOGIN_TEST_FROM,
) -> DataFrame:
    """Score every login with a classifier trained on analyst labels.

    Labelled logins on or after ``since`` form the test set.
    """
    output_path = resolve_output_path(spark, output_dir, "login_threats")
    logins, labels = read_tables(spark, data_dir, "auth_logs", "login_labels")
    examples = materialize(
        threats.with_train_test_split(
            threats.build_login_features(logins), labels, since
        )
    )
    model = _load_or_train(model_dir, output_path, threats.train, examples)
    scores = write_table(threats.score(model, examples), f"{output_path}/scores")
    test_metrics = precision_and_recall(
        _filter_test_split(scores),
        "predicted_threat",
        "threat_type",
        LOGIN_THREAT_LABELS,
    )
    write_table(test_metrics, f"{output_path}/quality")
    return scores.select(
        "row_id", "split_name", "predicted_threat", "attack_probability"
    )


def customer_behavior_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    since: date = ACCOUNT_TEST_FROM,
) -> DataFrame:
    """Classify every account as loyal, occasional or churning.

    Labels assigned on or after ``since`` form the test set.
    """
    output_path = resolve_output_path(spark, output_dir, "customer_behavior")
    examples = accounts.build_behavior_examples(
        *read_tables(spark, data_dir, *_CUSTOMERS, "account_labels"), since
    )
    model = _load_or_train(model_dir, output_path, accounts.train_behavior, examples)
    scores = write_table(
        accounts.score_behavior(model, examples), f"{output_path}/scores"
    )
    confusion = metrics.build_confusion_matrix(
        _filter_test_split(scores), "predicted_behavior", "behavior"
    )
    write_table(
        metrics.accuracy(write_table(confusion, f"{output_path}/confusion")),
        f"{output_path}/quality",
    )
    return scores.drop("behavior")


def churn_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each account's churn probability (90 days of inactivity) and return the backtest."""
    output_path = resolve_output_path(spark, output_dir, "churn")
    examples = accounts.build_forecast_examples(
        *read_tables(spark, data_dir, *_CUSTOMERS)
    )
    model = _load_or_train(model_dir, output_path, accounts.train_churn, examples)
    backtest = _write_forecast(
        accounts.score_churn(model, examples), "churned", output_path
    )
    write_table(
        metrics.evaluate_probabilities(backtest, "churn_probability", "churned"),
        f"{output_path}/quality",
    )
    return backtest


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each account's expected value over the next 90 days and return the backtest."""
    output_path = resolve_output_path(spark, output_dir, "customer_value")
    examples = accounts.build_forecast_examples(
        *read_tables(spark, data_dir, *_CUSTOMERS)
    )
    model = _load_or_train(model_dir, output_path, accounts.train_value, examples)
    backtest = _write_forecast(
        accounts.score_value(model, examples), "actual_value_myr", output_path
    )
    backtest_metrics = metrics.evaluate_regression(
        backtest, "predicted_value_myr", "actual_value_myr"
    )
    write_table(backtest_metrics, f"{output_path}/quality")
    return backtest


def probabilistic_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate each account's probability of being active and its value over the next year."""
    output_path = resolve_output_path(spark, output_dir, "lifetime_value")
    visits, end_date = _load_visits_and_end_date(spark, data_dir)
    histories = materialize(lifetime.build_account_histories(visits, end_date))

    def train() -> None:
        write_table(
            lifetime.LifetimeModel.fit(histories).to_table(spark),
            f"{output_path}/model",
        )

    def run_backtest() -> None:
        backtest = write_table(
            lifetime.backtest(visits, end_date), f"{output_path}/backtest"
        )
        write_table(lifetime.evaluate_backtest(backtest), f"{output_path}/quality")

    if model_dir is None:
        run_concurrently(spark, [train, run_backtest])
    model = lifetime.LifetimeModel.from_table(
        spark.read.parquet(model_dir or f"{output_path}/model")
    )
    return write_table(
        model.forecast(histories).drop("spent"), f"{output_path}/forecast"
    )


def customer_equity_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast monthly customer value per acquisition channel for the next year."""
    output_path = resolve_output_path(spark, output_dir, "customer_equity")
    histories = materialize(
        lifetime.build_account_histories(*_load_visits_and_end_date(spark, data_dir))
    )
    if model_dir is None:
        write_table(
            lifetime.LifetimeModel.fit(histories).to_table(spark),
            f"{output_path}/model",
        )
    model = lifetime.LifetimeModel.from_table(
        spark.read.parquet(model_dir or f"{output_path}/model")
    )
    profiles = read_table(spark, data_dir, "customer_profiles")
    monthly_forecast = forecast_monthly_equity(
        histories.join(profiles, "account_id", "left"), model, "acquisition_channel"
    )
    return write_table(monthly_forecast, f"{output_path}/forecast")


def lifetime_value_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lifetime model's predicted return rates with actuals for the last 90 days."""
    return compute_calibration(
        backtest_return_probabilities(*_load_visits_and_end_date(spark, data_dir))
    )


def churn_hazard_model(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Estimate churn hazard ratios for channel and city, each controlling for the other."""
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    durations = compute_account_durations(
        compute_account_rfm(ledger), profiles, limits.segments
    )
    return hazards.estimate_hazard_ratios(durations, _CHURN_FACTORS)


def churn_hazard_check(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Test the proportional hazards assumption for each channel and city."""
    ledger, profiles = read_tables(spark, data_dir, *_CUSTOMERS)
    durations = compute_account_durations(
        compute_account_rfm(ledger), profiles, limits.segments
    )
    return hazards.check_proportional_hazards(durations, _CHURN_FACTORS)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    output_path = resolve_output_path(spark, output_dir, "customer_clusters")
    features = accounts.build_rfm_features(
        compute_account_rfm(read_table(spark, data_dir, "transaction_history"))
    )
    model = _load_or_train(model_dir, output_path, accounts.train_clusters, features)
    assignments = write_table(
        accounts.assign_clusters(model, features), f"{output_path}/accounts"
    )
    write_table(accounts.summarize_clusters(assignments), f"{output_path}/clusters")
    return assignments


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a four-week daily revenue forecast per transaction type and return the backtest."""
    output_path = resolve_output_path(spark, output_dir, "daily_revenue")
    forecaster = revenue.RevenueForecaster(
        read_table(spark, data_dir, "transaction_history")
    )
    write_table(forecaster.outlook(), f"{output_path}/forecast")
    backtest = write_table(forecaster.backtest(), f"{output_path}/backtest")
    write_table(revenue.compute_backtest_errors(backtest), f"{output_path}/quality")
    return backtest.drop("naive_value_myr")


def employee_day_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each employee's days for unusual hours, systems, actions and volumes."""
    output_path = resolve_output_path(spark, output_dir, "employee_days")
    features = workdays.build_workday_features(
        *read_tables(spark, data_dir, "access_logs", "hr_roster")
    )
    model = _load_or_train(model_dir, output_path, workdays.train, features)
    return write_table(workdays.score(model, features), f"{output_path}/scores")


def bot_source_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster IP addresses into bot families, separating them from human traffic."""
    output_path = resolve_output_path(spark, output_dir, "source_families")
    ip_profiles = bots.profile_addresses(read_table(spark, data_dir, "auth_logs"))
    model = _load_or_train(model_dir, output_path, bots.train, ip_profiles)
    assignments = write_table(
        bots.assign_families(model, ip_profiles), f"{output_path}/addresses"
    )
    write_table(bots.summarize_families(assignments), f"{output_path}/families")
    return assignments


def _load_or_train(
    model_dir: str | None,
    output_path: str,
    train_fn: Callable[[DataFrame], PipelineModel | None],
    examples: DataFrame,
) -> PipelineModel | None:
    if model_dir is not None:
        return PipelineModel.load(model_dir)
    model = train_fn(examples)
    if model is not None:
        model.write().overwrite().save(f"{output_path}/model")
    return model


def _filter_test_split(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("split_name") == "test")


def _write_forecast(scores: DataFrame, label_col: str, output_path: str) -> DataFrame:
    """Write the current forecast and the backtest, and return the backtest.

    The forecast omits ``label_col`` because its outcome is not known yet.
    """

    def filter_by_cutoff(cutoff: int) -> DataFrame:
        return scores.filter(F.col("vantage") == cutoff).drop("vantage")

    write_table(
        filter_by_cutoff(accounts.CURRENT_CUTOFF).drop(label_col),
        f"{output_path}/forecast",
    )
    return write_table(
        filter_by_cutoff(accounts.BACKTEST_CUTOFF), f"{output_path}/backtest"
    )


def _load_visits_and_end_date(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    ledger = read_table(spark, data_dir, "transaction_history")
    return materialize(lifetime.aggregate_daily_visits(ledger)), date_of(
        get_max_ledger_timestamp(ledger)
    )
