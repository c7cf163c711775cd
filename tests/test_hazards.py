"""Compare Cox regression on distributed aggregates with a NumPy Newton-Raphson reference fit."""

import random

import numpy as np
import pytest

from tellsign.learning.hazards import (
    TooManyLevelsError,
    estimate_hazard_ratios,
    check_proportional_hazards,
)
from tellsign.plans import shared_sql
from tellsign.plans.learning import churn_hazard_check, churn_hazard_model
from tests.support import (
    NAN,
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

FACTORS = ["acquisition_channel", "city"]
SPELLS_SCHEMA = (
    "acquisition_channel string, city string, duration_days long, churned boolean"
)
_SPELL_END_SQL = (
    "(CASE WHEN recency_days > 90 THEN last_transaction ELSE analysis_date END)"
)
REFERENCE_SPELLS_SQL = f"""
    SELECT acquisition_channel, city, {shared_sql.days_between("first_transaction", _SPELL_END_SQL)},
        recency_days > 90
    FROM {shared_sql.accounts()} WHERE last_transaction IS NOT NULL"""


def reference_newton_fit(spells: list[tuple]) -> list[tuple]:
    levels = list({level for spell in spells for level in zip(FACTORS, spell)})
    x = np.array(
        [[level in zip(FACTORS, spell) for level in levels] for spell in spells], float
    )
    days, churned = (np.array([spell[i] for spell in spells]) for i in (2, 3))
    beta = np.zeros(len(levels))
    for _ in range(25):
        gradient, information = -beta, np.eye(len(levels))
        for event_idx in np.flatnonzero(churned):
            at_risk = x[days >= days[event_idx]]
            weights = np.exp(at_risk @ beta) / np.exp(at_risk @ beta).sum()
            gradient = gradient + x[event_idx] - weights @ at_risk
            information += (at_risk.T * weights) @ at_risk - np.outer(
                weights @ at_risk, weights @ at_risk
            )
        step = np.linalg.solve(information, gradient)
        beta += step / max(np.abs(step).max(), 1)
    stats = zip(x.sum(axis=0), churned @ x, np.exp(beta).tolist())
    return [
        (*level, int(n), int(events), ratio)
        for level, (n, events, ratio) in zip(levels, stats)
    ]


def generate_confounded_spells() -> list[tuple]:
    """Generate synthetic spells where one channel is concentrated in a high-churn city."""
    rng = random.Random(6)
    spells = [("Rare", "Nowhere", 0, True), (None, None, 400, False)]
    for _ in range(600):
        city = rng.choice(["Leaky", "Loyal"])
        channel = (
            "Ads" if rng.random() < (0.9 if city == "Leaky" else 0.1) else "Friend"
        )
        lifetime = rng.expovariate(1 / (8 if city == "Leaky" else 40))
        censor_time = rng.randrange(60)
        spells.append(
            (channel, city, int(min(lifetime, censor_time)), lifetime < censor_time)
        )
    return spells


@pytest.mark.parametrize("rows", ["sample", "hostile", "confounded"])
def test_hazard_ratios_match_reference_newton_fit(
    spark, large_spark, hostile_dir, side_by_side, rows
):
    def check(dataset: str) -> None:
        if dataset == "confounded":
            spells = generate_confounded_spells()
            actual = estimate_hazard_ratios(
                create_df(spark, SPELLS_SCHEMA, spells), FACTORS
            ).toArrow()
            ratios = {level: ratio for _, level, *_, ratio in collect_rows(actual)}
            assert 3.5 < ratios["Leaky"] / ratios["Loyal"] < 7
            assert 0.7 < ratios["Ads"] / ratios["Friend"] < 1.4
        else:
            data_dir = (
                hostile_dir if dataset == "hostile" else get_sample_data_dir("sf0.01")
            )
            spells = collect_rows(run_sql(data_dir, REFERENCE_SPELLS_SQL))
            actual = churn_hazard_model(
                large_spark if dataset == "hostile" else spark, data_dir
            )
        assert_rows(actual, reference_newton_fit(spells))

    side_by_side(check, rows)


def test_ratios_are_one_without_churn_and_too_many_levels_raises(spark):
    spells = create_df(spark, SPELLS_SCHEMA, [("Ads", None, 5, False)] * 2)
    expected = [(FACTORS[0], "Ads", 2, 0, 1.0), (FACTORS[1], None, 2, 0, 1.0)]
    assert_rows(estimate_hazard_ratios(spells, FACTORS), expected)
    with pytest.raises(TooManyLevelsError):
        estimate_hazard_ratios(spells, FACTORS, max_levels=1)


def reference_trends(spells: list[tuple]) -> dict[tuple, list]:
    """Return each level's early and late ratios and trend z-score from Schoenfeld residuals."""
    fitted = reference_newton_fit(spells)
    levels = [row[:2] for row in fitted]
    beta = np.log([row[-1] for row in fitted])
    x = np.array(
        [[level in zip(FACTORS, spell) for level in levels] for spell in spells], float
    )
    days, churned = (np.array([spell[i] for spell in spells]) for i in (2, 3))
    event_days = days[churned, None]
    risk = (days >= event_days) * np.exp(x @ beta)
    expected_x = risk @ x / risk.sum(axis=1, keepdims=True)
    rank = (
        (event_days > event_days.T).mean(axis=1)
        + (event_days >= event_days.T).mean(axis=1)
    ) / 2
    trends = {}
    for level, coef, residual, variance in zip(
        levels, beta, (x[churned] - expected_x).T, (expected_x * (1 - expected_x)).T
    ):
        mean_rank = rank @ variance / max(variance.sum(), 1e-12)
        trend = (rank - mean_rank) @ residual
        information = (rank - mean_rank) ** 2 @ variance
        ratios = np.exp(
            coef + trend / (information + 1) * (np.array([0.25, 0.75]) - mean_rank)
        )
        trends[level] = (
            [*ratios, trend / information**0.5] if information > 1e-6 else [NAN] * 3
        )
    return trends


def generate_decaying_hazard_spells() -> list[tuple]:
    """Generate synthetic spells where half of the Bonus accounts churn early and the rest never."""
    rng = random.Random(7)
    spells = [("Rare", "Nowhere", 0, True)]
    for channel in ["Bonus", "Friend"] * 300:
        lifetime = rng.expovariate(1 / 60)
        if channel == "Bonus":
            lifetime = rng.choice([rng.uniform(0, 8), 999])
        spells.append(
            (
                channel,
                rng.choice(["North", "South"]),
                int(min(lifetime, 50)),
                lifetime < 50,
            )
        )
    return spells


@pytest.mark.parametrize("rows", ["sample", "hostile", "fading"])
def test_trends_match_reference_schoenfeld_residuals(
    spark, large_spark, hostile_dir, side_by_side, rows
):
    def check(dataset: str) -> None:
        if dataset == "fading":
            spells = generate_decaying_hazard_spells()
            actual = check_proportional_hazards(
                create_df(spark, SPELLS_SCHEMA, spells), FACTORS
            ).collect()
            assert {row.factor_level for row in actual if row.steady is False} == {
                "Bonus",
                "Friend",
            }
            (bonus,) = (row for row in actual if row.factor_level == "Bonus")
            assert bonus.early_ratio > 3 * bonus.late_ratio
        else:
            data_dir = (
                hostile_dir if dataset == "hostile" else get_sample_data_dir("sf0.01")
            )
            spells = collect_rows(run_sql(data_dir, REFERENCE_SPELLS_SQL))
            session = large_spark if dataset == "hostile" else spark
            actual = churn_hazard_check(session, data_dir).collect()
        expected = reference_trends(spells)
        assert len(actual) == len(expected)
        for row in actual:
            stats = np.array([row.early_ratio, row.late_ratio, row.trend_z], float)
            np.testing.assert_allclose(stats, expected[row[:2]], rtol=1e-6, atol=1e-6)

    side_by_side(check, rows)
