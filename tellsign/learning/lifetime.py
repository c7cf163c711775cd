"""Customer lifetime value forecasts from purchase history, where churn is unobserved.

Two models are fitted across all accounts. In BG/NBD (Fader, Hardie and Lee, 2005), each customer
has an individual visit rate and may churn permanently after each visit. In Gamma-Gamma, each has an
individual mean visit value. Forecasts condition these distributions on each account's history.
"""

import math
import sys
from dataclasses import asdict, dataclass, fields
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.functions.numbers import is_finite
from tellsign.functions.times import date_of
from tellsign.learning.likelihood import maximise, evaluate_weighted_mean
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import filter_not_null, record
from tellsign.sources.scratch import materialize

DAYS_PER_YEAR = 365
BACKTEST_DAYS = 90
HISTORY_COLUMNS = ("repeat_visits", "last_visit_days", "observed_days")

# Bounds the search for each parameter to within this factor of its natural scale.
_PARAM_RANGE = 1e5
# Lower bound on alpha: with at most one visit per day, much shorter time scales are implausible.
_MIN_ALPHA_DAYS = 0.01
# Keeps totals of extreme amounts, and the parameters that scale with them, finite and positive.
_MAX_VALUE = sys.float_info.max / _PARAM_RANGE**3
_STIRLING_THRESHOLD = 2000

_log_gamma = np.vectorize(math.lgamma)


@dataclass(frozen=True)
class VisitModel:
    """BG/NBD: daily visit rate is Gamma(r, alpha), and per-visit churn probability Beta(a, b)."""

    r: float = 1.0
    alpha: float = 30.0
    a: float = 1.0
    b: float = 10.0

    @classmethod
    def fit(cls, histories: DataFrame) -> "VisitModel":
        """Fit to :func:`build_account_histories` by maximum likelihood; use defaults if empty."""
        cells = materialize(histories.groupBy(*HISTORY_COLUMNS).count())
        x, weights = _collect_visit_distribution(cells)
        if not len(x):
            return cls()

        def timing_terms(r: Column, alpha: Column, a: Column, b: Column) -> Column:
            alive_term = -(r + F.col("repeat_visits")) * F.log(
                alpha + F.col("observed_days")
            )
            return r * F.log(alpha) + alive_term - _log_prob_alive(r, alpha, a, b)

        def log_likelihood(params: np.ndarray) -> np.ndarray:
            r, _, a, b = params.T[..., None]
            count_terms = (
                _log_rising_factorial(r, x)
                + _log_rising_factorial(b, x)
                - _log_rising_factorial(a + b, x)
            )
            return count_terms @ weights + evaluate_weighted_mean(
                cells, timing_terms, params
            )

        initial_guesses = list(
            product((1, 0.3, 3), (30, 3, 300), (1, 0.2), (10, 1, 100))
        )
        lower_bounds = [
            1 / _PARAM_RANGE,
            _MIN_ALPHA_DAYS,
            1 / _PARAM_RANGE,
            1 / _PARAM_RANGE,
        ]
        return cls(
            *maximise(log_likelihood, initial_guesses, lower_bounds, [_PARAM_RANGE] * 4)
        )

    def alive_probability(self) -> Column:
        """Return the probability that an account has not churned, given its ``HISTORY_COLUMNS``."""
        return F.exp(_log_prob_alive(*map(F.lit, (self.r, self.alpha, self.a, self.b))))

    def return_probability(self, days: int) -> Column:
        """Return the probability of any visit within ``days``, given the ``HISTORY_COLUMNS``."""
        shape = self.r + F.col("repeat_visits")
        exposure = self.alpha + F.col("observed_days")
        return self.alive_probability() * -F.expm1(-shape * F.log1p(days / exposure))

    def visits_if_alive(self, days: int | Column) -> Column:
        """Return the expected visits within ``days``, given that the account has not churned.

        The standard closed form has a pole at a = 1 and suffers catastrophic cancellation. This
        sums positive terms instead: the probability of n visit opportunities, times the expected
        number of them taken before churning.
        """
        x = F.col("repeat_visits")
        exposure = self.alpha + F.col("observed_days")
        shape = self.r + x
        dispersion = 1 + days / exposure
        mean = shape * (dispersion - 1)
        max_n = F.ceil(mean + 10 * F.sqrt(mean * dispersion) + 30 * dispersion)

        def add_term(acc: Column, n: Column) -> Column:
            log_prob = acc.log_chance + F.log(
                (shape + n) / (n + 1) * (1 - 1 / dispersion)
            )
            conditional_visits = acc.made + acc.stays
            return record(
                log_chance=log_prob,
                stays=acc.stays * (self.b + x + n) / (self.a + self.b + x + n),
                made=conditional_visits,
                expected=acc.expected + F.exp(log_prob) * conditional_visits,
            )

        initial = record(
            log_chance=-shape * F.log(dispersion), stays=1.0, made=0.0, expected=0.0
        )
        return F.aggregate(F.sequence(F.lit(0), max_n), initial, add_term).expected


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma: visit value is Gamma(p, v), and v is Gamma(q, gamma) across customers."""

    p: float = 1.0
    q: float = 1.0
    gamma: float = 0.0

    @classmethod
    def fit(cls, histories: DataFrame) -> "SpendModel":
        """Fit by maximum likelihood. If empty, use defaults, which predict each account's mean."""
        accounts = histories.withColumn("count", F.lit(1))
        repeat_visits, weights = _collect_visit_distribution(accounts)
        if not len(repeat_visits):
            return cls()
        visits = F.col("repeat_visits") + 1
        spent = F.col("spent")
        (geometric_mean,) = accounts.agg(F.exp(F.avg(F.log(spent / visits)))).first()

        def spend_terms(p: Column, q: Column, gamma: Column) -> Column:
            log_ratio = F.log(spent) - F.log(gamma)
            return -p * visits * _softplus(-log_ratio) - q * _softplus(log_ratio)

        def log_likelihood(params: np.ndarray) -> np.ndarray:
            p, q, _ = params.T[..., None]
            count_terms = _log_rising_factorial(
                p * (repeat_visits + 1), q
            ) - _log_gamma(q)
            return count_terms @ weights + evaluate_weighted_mean(
                accounts, spend_terms, params
            )

        initial_guesses = [
            (p, q, geometric_mean * q / p) for p, q in product((1, 4, 16), (2, 6, 18))
        ]
        scales = np.array([1, 1, geometric_mean])
        return cls(
            *maximise(
                log_likelihood,
                initial_guesses,
                scales / _PARAM_RANGE,
                scales * _PARAM_RANGE,
            )
        )

    def visit_value(self) -> Column:
        """Return an account's expected visit value, or its observed mean if that is infinite."""
        visits = F.col("repeat_visits") + 1
        spent = F.col("spent")
        weight = self.p * visits + self.q - 1
        return F.when(weight > 0, self.p * (self.gamma + spent) / weight).otherwise(
            spent / visits
        )


@dataclass(frozen=True)
class LifetimeModel:
    """Combined visit and spend models, serializable as a single-row table."""

    visits: VisitModel
    spend: SpendModel

    @classmethod
    def fit(cls, histories: DataFrame) -> "LifetimeModel":
        """Fit both models to the materialized output of :func:`build_account_histories`."""
        return cls(VisitModel.fit(histories), SpendModel.fit(histories))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LifetimeModel":
        """Load the models from a table produced by :meth:`to_table`."""
        row = table.first()
        model_classes = (VisitModel, SpendModel)
        return cls(
            *[
                model_cls(*[row[field.name] for field in fields(model_cls)])
                for model_cls in model_classes
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with one column per parameter."""
        parameters = asdict(self.visits) | asdict(self.spend)
        return spark.range(1).select(F.inline(F.array(record(**parameters))))

    def forecast(self, histories: DataFrame, days: int = DAYS_PER_YEAR) -> DataFrame:
        """Add ``alive_probability``, ``expected_visits`` and ``future_value_myr`` over ``days``."""
        join_keys = ["repeat_visits", "observed_days"]
        visit_lookup = histories.select(join_keys).distinct()
        visit_lookup = materialize(
            visit_lookup.withColumn("if_alive", self.visits.visits_if_alive(days))
        )
        return (
            lookup_join(histories, visit_lookup, join_keys)
            .withColumn("alive_probability", self.visits.alive_probability())
            .withColumn(
                "expected_visits", F.col("alive_probability") * F.col("if_alive")
            )
            .withColumn(
                "future_value_myr", F.col("expected_visits") * self.spend.visit_value()
            )
            .drop("if_alive")
        )


def aggregate_daily_visits(transactions: DataFrame) -> DataFrame:
    """Sum positive, finite payments into one ``value`` per ``account_id`` and ``day``."""
    amount = F.col("amount_myr")
    payments = transactions.filter((amount > 0) & is_finite(amount))
    purchases = filter_not_null(payments, "account_id", "timestamp")
    by_day = purchases.groupBy("account_id", date_of("timestamp").alias("day"))
    return by_day.agg(F.sum(amount).alias("value"))


def build_account_histories(visits: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each account's ``HISTORY_COLUMNS`` and ``spent`` up to ``as_of_date``, inclusive."""
    by_account = visits.filter(F.col("day") <= as_of_date).groupBy("account_id")
    spent = F.least(F.sum("value"), F.lit(_MAX_VALUE))
    return by_account.agg(
        (F.count("*") - 1).alias("repeat_visits"),
        F.datediff(F.max("day"), F.min("day")).cast("bigint").alias("last_visit_days"),
        F.datediff(as_of_date, F.min("day")).cast("bigint").alias("observed_days"),
        F.greatest(spent, F.lit(1 / _MAX_VALUE)).alias("spent"),
    )


def backtest(
    visits: DataFrame, as_of_date: Column, days: int = BACKTEST_DAYS
) -> DataFrame:
    """Hold out the last ``days`` days, fit on earlier data, and return forecasts with actuals.

    ``naive_visits`` and ``naive_value_myr`` are baselines extrapolating each account's past rate.
    """
    cutoff = F.date_sub(as_of_date, days)
    train_histories = materialize(build_account_histories(visits, cutoff))
    aggregations = [
        F.count("*").alias("actual_visits"),
        F.sum("value").alias("actual_value_myr"),
    ]
    actuals = (
        visits.filter(F.col("day") > cutoff).groupBy("account_id").agg(*aggregations)
    )
    horizon_ratio = days / (F.col("observed_days") + 1)
    return (
        LifetimeModel.fit(train_histories)
        .forecast(train_histories, days)
        .withColumn("naive_visits", (F.col("repeat_visits") + 1) * horizon_ratio)
        .withColumn("naive_value_myr", F.col("spent") * horizon_ratio)
        .join(actuals, "account_id", "left")
        .fillna(0, actuals.columns[1:])
    )


def evaluate_backtest(outcomes: DataFrame) -> DataFrame:
    """Return predicted and actual totals, and model and baseline MAE, for visits and value."""
    measures = {
        "visits": ("expected_visits", "naive_visits", "actual_visits"),
        "value_myr": ("future_value_myr", "naive_value_myr", "actual_value_myr"),
    }
    rows = [
        record(
            measure=measure,
            accounts=F.count("*"),
            predicted_total=F.sum(predicted),
            actual_total=F.sum(actual).cast("double"),
            mean_absolute_error=F.avg(F.abs(F.col(predicted) - F.col(actual))),
            naive_error=F.avg(F.abs(F.col(naive) - F.col(actual))),
        )
        for measure, (predicted, naive, actual) in measures.items()
    ]
    return outcomes.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _collect_visit_distribution(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect each distinct repeat-visit count and its fraction of accounts to the driver.

    The result has at most one entry per calendar day. Spark has no log-gamma function, but every
    term that needs one depends only on this count.
    """
    histogram = df.groupBy("repeat_visits").agg(F.sum("count")).collect()
    repeat_visits, account_counts = np.reshape(sorted(histogram), (-1, 2)).T
    return repeat_visits, account_counts / max(account_counts.sum(), 1)


def _log_rising_factorial(base: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(base + steps) - lgamma(base)``.

    Uses Stirling's series for large ``base`` to avoid catastrophic cancellation.
    """
    end = base + steps
    series = (base - 0.5) * np.log1p(steps / base) + steps * (
        np.log(end) - 1 - 1 / 12 / base / end
    )
    return np.where(
        base > _STIRLING_THRESHOLD, series, _log_gamma(end) - _log_gamma(base)
    )


def _log_prob_alive(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    x, last_visit_days, observed_days = map(F.col, HISTORY_COLUMNS)
    log_odds_churned = F.log(a / (b + (x - 1))) + (r + x) * F.log1p(
        (observed_days - last_visit_days) / (alpha + last_visit_days)
    )
    return F.when(x > 0, -_softplus(log_odds_churned)).otherwise(0.0)


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
