"""Monthly customer equity forecasts and calibration checks for them.

Both build on the models in :mod:`tellsign.learning.lifetime`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.numbers import safe_divide
from tellsign.learning.lifetime import (
    BACKTEST_DAYS,
    DAYS_PER_YEAR,
    LifetimeModel,
    VisitModel,
    build_account_histories,
)
from tellsign.operators.joins import lookup_join
from tellsign.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
# Alive accounts with the same values in these columns have the same expected visits.
_VISIT_RATE_COLUMNS = ["repeat_visits", "observed_days"]


def forecast_monthly_equity(
    histories: DataFrame,
    model: LifetimeModel,
    group_column: str,
    *,
    months: int = _MONTHS_PER_YEAR,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Forecast the visits and value of each group's existing accounts for each future ``month``.

    Months are twelfths of a year, numbered from 1, so twelve of them sum to the yearly forecast.
    ``present_value_myr`` is discounted from mid-month, and ``equity_myr`` is its running total.
    ``living_accounts`` is the expected number of ``accounts`` that have not churned as of today.
    Null is treated as its own group, and future acquisitions are not forecast.

    Accounts are aggregated by group and ``_VISIT_RATE_COLUMNS`` before the join with the months,
    so downstream work scales with the date range rather than the number of accounts.

    Args:
        histories: Output of :func:`build_account_histories`, with ``group_column`` added.
    """
    if months < 1 or yearly_discount < 0:
        raise ValueError(
            "a forecast needs at least one month and a discount that is not negative"
        )
    prob_alive = model.visits.alive_probability()
    month = F.col("month")
    visits = F.col("visits")
    cells = materialize(
        histories.groupBy(group_column, *_VISIT_RATE_COLUMNS).agg(
            F.count("*").alias("accounts"),
            F.sum(prob_alive).alias("living"),
            F.sum(prob_alive * model.spend.visit_value()).alias("worth"),
        )
    )
    expected_value = F.sum(F.col("worth") * visits)
    discount_factor = F.pow(1 + yearly_discount, (0.5 - month) / _MONTHS_PER_YEAR)
    cumulative_window = Window.partitionBy(group_column).orderBy(month)
    return (
        lookup_join(
            cells,
            _forecast_monthly_visits(cells, model, months),
            _VISIT_RATE_COLUMNS,
            "inner",
        )
        .groupBy(group_column, "month")
        .agg(
            F.sum("accounts").alias("accounts"),
            F.sum("living").alias("living_accounts"),
            F.sum(F.col("living") * visits).alias("expected_visits"),
            expected_value.alias("expected_value_myr"),
            (expected_value * discount_factor).alias("present_value_myr"),
        )
        .withColumn("equity_myr", F.sum("present_value_myr").over(cumulative_window))
    )


def backtest_return_probabilities(
    visits: DataFrame, as_of_date: Column, days: int = BACKTEST_DAYS
) -> DataFrame:
    """Return each account's holdout visit probability (``chance``) and whether it ``returned``.

    Churn is unobserved, so the alive probability cannot be validated directly, but the visit
    probability derived from it can. The holdout period is the last ``days`` days. The model is
    fitted on earlier data, and accounts whose first payment falls in the holdout are excluded.

    Args:
        visits: Materialized output of :func:`tellsign.learning.lifetime.aggregate_daily_visits`.
    """
    cutoff = F.date_sub(as_of_date, days)
    train_histories = materialize(build_account_histories(visits, cutoff))
    probability = VisitModel.fit(train_histories).return_probability(days)
    holdout_visits = visits.filter(
        (F.col("day") > cutoff) & (F.col("day") <= as_of_date)
    )
    returned_accounts = holdout_visits.select(
        "account_id", F.lit(True).alias("returned")
    ).distinct()
    predictions = train_histories.select("account_id", probability.alias("chance"))
    return predictions.join(returned_accounts, "account_id", "left").fillna(
        False, "returned"
    )


def compute_calibration(outcomes: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and actual returns in each non-empty, equal-width probability band.

    ``z_score`` is their difference in standard deviations under the model. A magnitude above about
    3 indicates a miscalibrated band, and a negative value means the model overpredicts.
    """
    probability = F.col("chance")
    band = F.least(F.floor(probability * bands), F.lit(bands - 1))
    predicted = F.sum(probability)
    actual = F.count_if("returned")
    edges = (band / bands).alias("chance_from"), ((band + 1) / bands).alias("chance_to")
    return outcomes.groupBy(*edges).agg(
        F.count("*").alias("accounts"),
        predicted.alias("predicted_returns"),
        actual.alias("actual_returns"),
        safe_divide(
            actual - predicted, F.sqrt(F.sum(probability * (1 - probability)))
        ).alias("z_score"),
    )


def _forecast_monthly_visits(
    cells: DataFrame, model: LifetimeModel, months: int
) -> DataFrame:
    """Materialize an alive account's expected ``visits`` per visit-rate key and month."""
    month = F.explode(F.sequence(F.lit(1), F.lit(months)))
    cumulative_visits = model.visits.visits_if_alive(
        F.col("month") * DAYS_PER_YEAR / _MONTHS_PER_YEAR
    )
    previous_total = F.lag("total", 1, 0.0).over(
        Window.partitionBy(*_VISIT_RATE_COLUMNS).orderBy("month")
    )
    # Repartition explicitly: each row sums a long series, but Spark would run so few in one task.
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    rate_keys = (
        cells.select(_VISIT_RATE_COLUMNS)
        .repartition(num_partitions, *_VISIT_RATE_COLUMNS)
        .distinct()
    )
    totals = rate_keys.withColumn("month", month).withColumn("total", cumulative_visits)
    return materialize(
        totals.select(
            *_VISIT_RATE_COLUMNS,
            "month",
            (F.col("total") - previous_total).alias("visits"),
        )
    )
