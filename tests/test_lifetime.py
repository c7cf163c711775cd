"""Test the BG/NBD and Gamma-Gamma models against known parameters and reference formulas."""

import math
from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from tellsign.learning.lifetime import LifetimeModel, SpendModel, VisitModel
from tellsign.learning.likelihood import maximise
from tellsign.plans.learning import probabilistic_lifetime_value
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_rows,
)

HISTORIES_SCHEMA = (
    "repeat_visits long, last_visit_days long, observed_days long, spent double"
)
REFERENCE_HISTORIES_SQL = """
    SELECT account_id, count(DISTINCT timestamp::DATE) - 1 AS repeat_visits,
        max(timestamp)::DATE - min(timestamp)::DATE AS last_visit_days,
        (SELECT max(timestamp)::DATE FROM transaction_history) - min(timestamp)::DATE
            AS observed_days,
        sum(amount_myr) AS spent
    FROM transaction_history
    WHERE account_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(amount_myr)
        AND amount_myr > 0
    GROUP BY account_id"""


def log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def reference_likelihood(histories: list[tuple], r, alpha, a, b, p, q, gamma) -> float:
    result = 0.0
    for x, recency, tenure, spent in histories:
        log_terms = [log_beta(a, b + x) - (r + x) * math.log(alpha + tenure)]
        if x:
            log_terms.append(
                log_beta(a + 1, b + x - 1) - (r + x) * math.log(alpha + recency)
            )
        result += (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) - log_beta(a, b)
        )
        result += (
            np.logaddexp.reduce(log_terms)
            - log_beta(p * (x + 1), q)
            + q * math.log(gamma)
        )
        result += p * (x + 1) * math.log(spent) - (p * (x + 1) + q) * math.log(
            gamma + spent
        )
    return result


def reference_forecast(history: tuple, r, alpha, a, b, p, q, gamma) -> tuple:
    x, recency, tenure, spent = history
    z = 365 / (alpha + tenure + 365)
    n = np.arange(200_000)
    # Evaluate the hypergeometric series after applying Euler's transformation.
    factors = (a + b - 1 - r + n) * (a - 1 + n) / (a + b + x - 1 + n) / (n + 1) * z
    series = 1 + np.cumprod(factors).sum()
    p_alive = 1 / (
        1 + (x and a / (b + x - 1) * ((alpha + tenure) / (alpha + recency)) ** (r + x))
    )
    visits = p_alive * (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (a - 1) * series)
    return p_alive, visits, visits * p * (gamma + spent) / (p * (x + 1) + q - 1)


def test_maximise_converges_on_rosenbrock_and_respects_bounds():
    def objective(points: np.ndarray) -> np.ndarray:
        x, y, z = np.log(points).T
        return z - (1 - x) ** 2 - 10 * (y - x**2) ** 2

    optimum = maximise(objective, [(0.2, 9, 1)], [1e-3] * 3, [1e3] * 3)
    assert optimum == pytest.approx([math.e, math.e, 1e3], rel=1e-3)


def test_fit_recovers_known_parameters_from_synthetic_customers(spark, tmp_path):
    true_model = LifetimeModel(
        VisitModel(0.9, 45.0, 0.8, 4.0), SpendModel(5.0, 3.5, 20.0)
    )
    rng, histories = np.random.default_rng(3), []
    for tenure in rng.integers(200, 900, 20_000).tolist():
        rate = rng.gamma(0.9, 1 / 45)
        p_dropout = rng.beta(0.8, 4)
        arrival_times = np.sort(rng.uniform(0, tenure, rng.poisson(rate * tenure)))
        visit_days = [0, *arrival_times[: rng.geometric(p_dropout)]]
        spent = rng.gamma(5 * len(visit_days), 1 / rng.gamma(3.5, 1 / 20))
        histories.append((len(visit_days) - 1, round(visit_days[-1]), tenure, spent))
    write_rows(tmp_path / "histories", HISTORIES_SCHEMA, histories)
    fitted_model = LifetimeModel.fit(spark.read.parquet(str(tmp_path / "histories")))
    assert sum(astuple(fitted_model), ()) == pytest.approx(
        sum(astuple(true_model), ()), rel=0.1
    )


def test_forecast_is_continuous_at_singularity_and_finite_for_high_frequency_accounts(
    spark,
):
    histories = [
        (0, 0, 0, 5.0),
        (1, 3, 500, 9.0),
        (540, 540, 540, 1e9),
        (300, 310, 540, 1e-3),
    ]
    model = LifetimeModel(VisitModel(0.5, 4.0, 1.0, 0.7), SpendModel(2.0, 3.0, 50.0))
    forecasts = collect_rows(
        model.forecast(create_df(spark, HISTORIES_SCHEMA, histories))
    )
    for row in forecasts:
        expected = reference_forecast(row[:4], 0.5, 4.0, 1.00001, 0.7, 2.0, 3.0, 50.0)
        assert row[4:] == pytest.approx(expected, rel=1e-3)
    assert len(forecasts) == len(histories)


def test_fit_on_sample_data_maximises_likelihood_and_beats_naive_baseline(
    spark, tmp_path
):
    data_dir = get_sample_data_dir("sf0.1")
    output_dir = tmp_path / "lifetime_value"
    result_df = probabilistic_lifetime_value(spark, data_dir, str(tmp_path))
    histories = {
        account: rest
        for account, *rest in collect_rows(run_sql(data_dir, REFERENCE_HISTORIES_SQL))
    }
    actual = {account: rest for account, *rest in collect_rows(result_df)}
    assert {key: row[:3] for key, row in actual.items()} == {
        k: row[:3] for k, row in histories.items()
    }

    parameters = pd.read_parquet(output_dir / "model").iloc[0].to_numpy()
    max_log_likelihood = reference_likelihood(list(histories.values()), *parameters)
    for step in (*np.eye(7), *-np.eye(7)):
        assert (
            reference_likelihood(
                list(histories.values()), *parameters * (1 + step / 500)
            )
            < max_log_likelihood
        )
    for account in sorted(histories)[::20]:
        expected = reference_forecast(histories[account], *parameters)
        assert actual[account][3:] == pytest.approx(expected, rel=1e-6, abs=1e-9)

    metrics_df = pd.read_parquet(output_dir / "quality")
    assert (metrics_df.mean_absolute_error < metrics_df.naive_error).all()
    assert list(metrics_df.predicted_total) == pytest.approx(
        list(metrics_df.actual_total), rel=0.25
    )


def test_saved_model_reproduces_scores_on_edge_cases_without_retraining(
    spark, hostile_dir, tmp_path
):
    initial_scores = collect_rows(
        probabilistic_lifetime_value(spark, hostile_dir, str(tmp_path))
    )
    assert initial_scores and all(
        0 <= value < math.inf for row in initial_scores for value in row[1:]
    )
    model_path = str(tmp_path / "lifetime_value/model")
    rescored_df = probabilistic_lifetime_value(
        spark, hostile_dir, str(tmp_path / "again"), model_path
    )
    assert_rows(rescored_df, initial_scores)
    assert not list(tmp_path.glob("again/*/model"))
