"""Cox regression on categorical factors, estimating each level's effect on the churn hazard.

Accounts with the same levels and duration are aggregated into one cell. Each optimizer step then
runs two aggregations over the cells: the weight of each day's risk set, and the expected churn
events of each level. Only these results, one value per day and per level, are collected.
"""

from collections import deque
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tellsign.operators.joins import lookup_join
from tellsign.operators.slices import literal_array
from tellsign.operators.tables import record
from tellsign.sources.scratch import materialize

_LBFGS_HISTORY_SIZE = 30
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-10
# Expected relative floating-point error of a sum over many rows.
_ROUNDING_TOLERANCE = 1e-13
# Minimum residual variance a level needs for its trend to be estimated.
_MIN_INFORMATION = 1e-6


class TooManyLevelsError(ValueError):
    """Raised when the factors have more distinct levels than the coefficient limit allows."""


class _OptimizerState(NamedTuple):
    coefficients: np.ndarray
    objective: float
    slope: np.ndarray
    expected: np.ndarray


class _CoxFit(NamedTuple):
    """Cells with level indices in their ``names`` columns, and each level's fitted coefficient."""

    cells: DataFrame
    names: list[str]
    levels: DataFrame
    coefficients: np.ndarray


def estimate_hazard_ratios(
    spells: DataFrame,
    factors: Sequence[str],
    penalty: float = 1.0,
    max_levels: int = 1_000_000,
) -> DataFrame:
    """Return account counts and the ``hazard_ratio`` for each ``factor`` and ``factor_level``.

    The fit maximizes the partial log-likelihood (Breslow's method for ties) minus an L2 term of
    ``penalty / 2`` times the squared coefficients. This shrinks the ratios of rare levels towards 1
    and makes the optimum unique without dropping a reference level. Null is a regular level.

    Args:
        spells: One row per account, with the factors, a non-negative ``duration_days``, and
            ``churned``, which is false if the account was right-censored at that duration.
        max_levels: Maximum number of coefficients, which are sent to every task. Exceeding it
            fails the job.
    """
    fit = _fit(spells, factors, penalty, max_levels)
    hazard_ratio = F.exp(_lookup_by_index(fit.coefficients, "number")).alias(
        "hazard_ratio"
    )
    return fit.levels.select("level.*", "accounts", "churned_accounts", hazard_ratio)


def check_proportional_hazards(
    spells: DataFrame,
    factors: Sequence[str],
    penalty: float = 1.0,
    max_levels: int = 1_000_000,
    significance: float = 0.05,
) -> DataFrame:
    """Test whether each ratio from :func:`estimate_hazard_ratios` is constant over time.

    A channel whose customers churn either immediately or never can have an overall ratio of 1 that
    holds at no point in time. A churn event's Schoenfeld residual is its level indicator minus the
    level's share of that day's risk set. ``trend_z`` is the score test for a slope of the residuals
    against event rank (Grambsch and Therneau, 1994), with the other levels' ratios held fixed.

    ``early_ratio`` and ``late_ratio`` evaluate that trend, shrunk by the penalty, at the first and
    third quartiles of the event times. A level that is at risk on fewer than two event days has no
    trend and gets nulls.

    Args:
        significance: Approximate family-wise error rate, i.e. the probability that any level is
            reported as not ``steady`` when all ratios are constant.
    """
    fit = _fit(spells, factors, penalty, max_levels)
    mean_rank = F.try_divide("variance_1", "variance_0")
    information = F.col("variance_2") - mean_rank * F.col("variance_1")
    information = F.when(information > _MIN_INFORMATION, information)
    score = F.col("residual_1") - mean_rank * F.col("residual_0")
    log_ratio = _lookup_by_index(fit.coefficients, "number")
    slope = score / (information + penalty)
    critical_z = -NormalDist().inv_cdf(significance / 2 / max(len(fit.coefficients), 1))
    results = fit.levels.join(_compute_residual_moments(fit), "number").select(
        "level.*",
        "accounts",
        "churned_accounts",
        F.exp(log_ratio).alias("hazard_ratio"),
        F.exp(log_ratio + slope * (0.25 - mean_rank)).alias("early_ratio"),
        F.exp(log_ratio + slope * (0.75 - mean_rank)).alias("late_ratio"),
        (score / F.sqrt(information)).alias("trend_z"),
    )
    return results.withColumn("steady", F.abs("trend_z") <= critical_z)


def _fit(
    spells: DataFrame, factors: Sequence[str], penalty: float, max_levels: int
) -> _CoxFit:
    if penalty <= 0:
        raise ValueError("without a positive penalty the ratios are not unique")
    keys = [
        record(factor=name, factor_level=F.col(name).cast("string")).alias(
            f"level_{index}"
        )
        for index, name in enumerate(factors)
    ]
    counts = [
        F.count("*").alias("accounts"),
        F.count_if("churned").alias("churned_accounts"),
    ]
    cells = materialize(spells.groupBy(*keys, "duration_days").agg(*counts))
    level_columns = cells.columns[: len(factors)]
    levels = _index_levels(cells, level_columns, max_levels)
    for name in level_columns:
        indexed = lookup_join(
            cells, levels.select(F.col("level").alias(name), "number"), [name]
        )
        cells = indexed.drop(name).withColumnRenamed("number", name)
    cells = materialize(cells)
    return _CoxFit(
        cells,
        level_columns,
        levels,
        _maximise_lbfgs(_PartialLikelihood(cells, level_columns, levels, penalty)),
    )


def _compute_residual_moments(fit: _CoxFit) -> DataFrame:
    """Sum each level's Schoenfeld residuals and their variances, weighted by powers of the rank.

    A level's at-risk weight changes only on days when one of its own spells ends. The days in
    between are covered by cumulative sums, which avoids a cross join of levels and days.
    """
    day = F.col("duration_days")
    weight = _risk_weight(fit.coefficients, fit.names)
    daily_events = _sum_by_index(fit.cells, day, F.col("churned_accounts"))
    at_risk = np.cumsum(_sum_by_index(fit.cells, day, weight)[::-1])[::-1]
    rank = (np.cumsum(daily_events) - daily_events / 2) / max(daily_events.sum(), 1)
    # Window partitions are bounded: a level has at most one row per calendar day.
    level_window = Window.partitionBy("number")
    level_at_risk = F.sum("weight").over(level_window.orderBy(day.desc()))

    def sum_risk_shares(power: int, rank_power: int) -> Column:
        cumulative = _lookup_by_index(
            np.cumsum(daily_events * rank**rank_power / at_risk**power), "duration_days"
        )
        return level_at_risk**power * (
            cumulative - F.lag(cumulative, 1, 0.0).over(level_window.orderBy(day))
        )

    moments = {
        f"variance_{power}": sum_risk_shares(1, power) - sum_risk_shares(2, power)
        for power in range(3)
    }
    for power in range(2):
        observed = F.col("left") * _lookup_by_index(rank**power, "duration_days")
        moments[f"residual_{power}"] = observed - sum_risk_shares(1, power)
    return (
        fit.cells.withColumn("number", F.explode(F.array(*fit.names)))
        .groupBy("number", day)
        .agg(F.sum(weight).alias("weight"), F.sum("churned_accounts").alias("left"))
        .withColumns(moments)
        .groupBy("number")
        .agg(*[F.sum(name).alias(name) for name in moments])
    )


def _risk_weight(coefficients: np.ndarray, level_columns: Sequence[str]) -> Column:
    """Return the weight a cell contributes to the risk set on each day of its duration."""
    return F.col("accounts") * F.exp(
        sum(_lookup_by_index(coefficients, name) for name in level_columns)
    )


class _PartialLikelihood:
    """Penalized partial log-likelihood over cells with index-encoded levels."""

    def __init__(
        self,
        cells: DataFrame,
        level_columns: list[str],
        levels: DataFrame,
        penalty: float,
    ):
        self._cells = cells
        self._names = level_columns
        self._penalty = penalty
        level_rows = sorted(
            levels.select("number", "level.factor", "churned_accounts").collect()
        )
        self._factors = np.unique(
            [row.factor for row in level_rows], return_inverse=True
        )[1]
        self.observed = np.array([row.churned_accounts for row in level_rows], float)
        self._leavers = _sum_by_index(
            cells, F.col("duration_days"), F.col("churned_accounts")
        )

    def at(self, coefficients: np.ndarray) -> _OptimizerState:
        weight = _risk_weight(coefficients, self._names)
        at_risk = np.cumsum(
            _sum_by_index(self._cells, F.col("duration_days"), weight)[::-1]
        )[::-1]
        cell_expected = weight * _lookup_by_index(
            np.cumsum(self._leavers / at_risk), "duration_days"
        )
        expected = _sum_by_index(
            self._cells, F.explode(F.array(*self._names)), cell_expected
        )
        penalty_gradient = self._penalty * coefficients
        objective = (
            self.observed - penalty_gradient / 2
        ) @ coefficients - self._leavers @ np.log(at_risk)
        return _OptimizerState(
            coefficients,
            objective,
            self.observed - expected - penalty_gradient,
            expected,
        )

    def rough_newton(self, state: _OptimizerState, gradient: np.ndarray) -> np.ndarray:
        """Approximate the Newton step, assuming independent factors and a constant risk-set mix."""
        diagonal = state.expected + self._penalty
        share = state.expected / diagonal
        gradient_sums, penalty_sums = (
            np.bincount(self._factors, share * term)
            for term in (gradient, self._penalty)
        )
        return (
            gradient / diagonal + share * (gradient_sums / penalty_sums)[self._factors]
        )


def _maximise_lbfgs(likelihood: _PartialLikelihood) -> np.ndarray:
    """Maximize the likelihood with L-BFGS, preconditioned by the approximate Newton step."""
    total_events = likelihood.observed.sum()
    if not total_events:
        return np.zeros_like(likelihood.observed)
    current = likelihood.at(np.zeros_like(likelihood.observed))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = current.slope, []
        for past_step, gradient_diff in reversed(history):
            alphas.append(past_step @ step / (past_step @ gradient_diff))
            step = step - alphas[-1] * gradient_diff
        step = likelihood.rough_newton(current, step)
        for past_step, gradient_diff in history:
            step = step + past_step * (
                alphas.pop() - gradient_diff @ step / (past_step @ gradient_diff)
            )
        if np.abs(step).max() < max(_TOLERANCE, _ROUNDING_TOLERANCE * total_events):
            return current.coefficients + step
        step = step / max(np.abs(step).max(), 1)
        min_objective = current.objective - _ROUNDING_TOLERANCE * max(
            abs(current.objective), total_events
        )
        while (
            candidate := likelihood.at(current.coefficients + step)
        ).objective < min_objective:
            step = step / 2
        if step @ (gradient_diff := current.slope - candidate.slope) > 0:
            history.append((step, gradient_diff))
        current = candidate
    raise ArithmeticError(
        f"the hazard ratios have not settled after {_MAX_ITERATIONS} steps"
    )


def _index_levels(
    cells: DataFrame, level_columns: list[str], max_levels: int
) -> DataFrame:
    by_level = cells.withColumn("level", F.explode(F.array(*level_columns))).groupBy(
        "level"
    )
    levels = by_level.agg(
        *[F.sum(name).alias(name) for name in ("accounts", "churned_accounts")]
    )
    if (count := levels.count()) > max_levels:
        raise TooManyLevelsError(
            f"{count} levels are more than the {max_levels} allowed"
        )
    sorted_levels = levels.repartition(1).sortWithinPartitions("level")
    return materialize(
        sorted_levels.withColumn("number", F.monotonically_increasing_id())
    )


def _lookup_by_index(values: np.ndarray, index_column: str) -> Column:
    return F.get(
        literal_array(map(repr, values.tolist()), DoubleType()),
        F.col(index_column).cast("int"),
    )


def _sum_by_index(cells: DataFrame, index: Column, value: Column) -> np.ndarray:
    """Sum ``value`` by ``index`` into a dense array covering 0 to the maximum index."""
    indexed = cells.select(index.alias("index"), value.alias("value"))
    totals = indexed.groupBy("index").agg(F.sum("value")).collect()
    return np.bincount([index for index, _ in totals], [total for _, total in totals])
