"""Monthly forecasts and return probabilities, tested on customers simulated from the model."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellsign.learning.equity import (
    compute_calibration,
    forecast_monthly_equity,
    backtest_return_probabilities,
)
from tellsign.learning.lifetime import (
    LifetimeModel,
    SpendModel,
    VisitModel,
    build_account_histories,
)
from tellsign.plans.learning import (
    customer_equity_forecast,
    lifetime_value_calibration,
    probabilistic_lifetime_value,
)
from tests.support import assert_rows, create_df, collect_rows, write_rows

TRUE_MODEL = LifetimeModel(VisitModel(0.9, 90.0, 0.8, 4.0), SpendModel(5.0, 6.0, 20.0))
TODAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def lives() -> list[tuple]:
    """Simulate visits as (account, day, value) rows, up to one year after ``TODAY``."""
    rng, rows = np.random.default_rng(8), []
    for account, age_days in enumerate(rng.integers(200, 700, 12_000).tolist()):
        rate, churn_prob, scale = (
            rng.gamma(0.9, 1 / 90),
            rng.beta(0.8, 4),
            20 / rng.gamma(6),
        )
        visit_times = np.sort(
            rng.uniform(-age_days, 365, rng.poisson(rate * (age_days + 365)))
        )
        days = {-age_days, *map(math.ceil, visit_times[: rng.geometric(churn_prob)])}
        rows += [
            (str(account), TODAY + timedelta(day), rng.gamma(5, scale)) for day in days
        ]
    return rows


@pytest.fixture(scope="module")
def visits(spark, lives, tmp_path_factory):
    path = tmp_path_factory.mktemp("equity") / "visits"
    write_rows(path, "account_id string, day date, value double", lives)
    return spark.read.parquet(str(path))


def test_monthly_forecast_approximates_actuals(lives, visits):
    histories = build_account_histories(visits, F.lit(TODAY)).withColumn(
        "channel", F.lit("all")
    )
    forecast = (
        forecast_monthly_equity(histories, TRUE_MODEL, "channel")
        .orderBy("month")
        .toPandas()
    )
    offsets, values = np.array(
        [((day - TODAY).days, amount) for _, day, amount in lives]
    ).T
    month = np.ceil(offsets[offsets > 0] * 12 / 365).astype(int) - 1
    values = values[offsets > 0]
    assert np.allclose(forecast.expected_visits, np.bincount(month), rtol=0.1)
    assert np.allclose(
        forecast.expected_value_myr, np.bincount(month, values), rtol=0.12
    )
    discounted = forecast.expected_value_myr / 1.1 ** ((forecast.month - 0.5) / 12)
    assert np.allclose(forecast.equity_myr, discounted.cumsum())


def test_probabilities_are_calibrated_unless_a_third_of_customers_suddenly_churn(
    visits,
):
    today = F.lit(TODAY + timedelta(90))
    bands = compute_calibration(backtest_return_probabilities(visits, today)).toPandas()
    assert bands.accounts.sum() == 12_000 and bands.z_score.abs().max() < 3.5

    is_churned = (F.col("day") > F.lit(TODAY)) & (F.crc32("account_id") % 3 == 0)
    drifted = compute_calibration(
        backtest_return_probabilities(visits.where(~is_churned), today)
    ).toPandas()
    assert drifted.predicted_returns.sum() == pytest.approx(
        bands.predicted_returns.sum(), rel=1e-3
    )
    assert drifted.z_score.median() < -5


def test_probability_of_one_falls_in_last_band_with_null_z_score(spark):
    outcomes = [(0.0, False), (0.2, True), (0.2, False), (1.0, True)]
    assert_rows(
        compute_calibration(
            create_df(spark, "chance double, returned boolean", outcomes), bands=4
        ),
        [(0.0, 0.25, 3, 0.4, 1, 0.6 / math.sqrt(0.32)), (0.75, 1.0, 1, 1.0, 1, None)],
    )


def test_channel_forecast_reconciles_with_account_totals_on_adversarial_data(
    large_spark, hostile_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    TRUE_MODEL.to_table(large_spark).write.parquet(model_dir)
    accounts = probabilistic_lifetime_value(
        large_spark, hostile_dir, model_dir=model_dir
    )
    profiles = large_spark.read.parquet(f"{hostile_dir}/customer_profiles.parquet")
    expected = accounts.join(profiles, "account_id", "left").groupBy(
        "acquisition_channel"
    )
    forecast = customer_equity_forecast(large_spark, hostile_dir, model_dir=model_dir)
    actual = forecast.groupBy("acquisition_channel")
    assert_rows(
        actual.agg(
            F.max("accounts"), F.sum("expected_visits"), F.sum("expected_value_myr")
        ),
        collect_rows(
            expected.agg(
                F.count("*"), F.sum("expected_visits"), F.sum("future_value_myr")
            )
        ),
    )


def test_predicted_returns_stay_within_bounds_on_adversarial_data(spark, hostile_dir):
    bands = lifetime_value_calibration(spark, hostile_dir).collect()
    assert bands and all(0 <= band.predicted_returns <= band.accounts for band in bands)
