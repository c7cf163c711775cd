"""Forecast the daily value of each transaction type.

The daily forecast is the weekly transaction count, from a linear trend, times the weekday's share,
times the mean amount. Trend and weekday seasonality are fitted on counts, so they are robust to
outlier amounts. The full transaction history is used, with exponentially decaying weekly weights.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import to_money, safe_divide, sum_where
from tellsign.functions.times import date_of
from tellsign.operators.tables import filter_not_null, collect_as_literal
from tellsign.sources.scratch import materialize

# Pseudocount per weekday, which smooths the weekday shares of rare types towards uniform.
_PRIOR_PER_WEEKDAY = 5


class RevenueForecaster:
    """Forecasts ``days`` ahead from the full history of daily totals. Scans the transactions once.

    Args:
        half_life_weeks: The age at which a week has half the weight of the latest week.
    """

    def __init__(
        self, transactions_df: DataFrame, days: int = 28, half_life_weeks: float = 8
    ):
        daily_df = materialize(
            filter_not_null(transactions_df, "timestamp")
            .groupBy("transaction_type", date_of("timestamp").alias("day"))
            .agg(
                F.count("*").alias("rows"), F.sum(to_money("amount_myr")).alias("value")
            )
        )
        self._last_day = collect_as_literal(daily_df.agg(F.max("day")))
        self._daily = filter_not_null(daily_df, "transaction_type")
        self._days = days
        self._half_life_weeks = half_life_weeks

    def outlook(self) -> DataFrame:
        """Forecast the dates after the data ends. The last, partial day is not used for fitting."""
        return self._forecast(self._last_day, lead_days=1).drop("naive_value_myr")

    def backtest(self) -> DataFrame:
        """Return the actual, predicted and naive baseline values for the last complete dates."""
        actuals_df = self._daily.select(
            "transaction_type", F.col("day").alias("forecast_date"), "value"
        )
        forecast_df = self._forecast(
            F.date_sub(self._last_day, self._days), lead_days=0
        )
        return forecast_df.join(
            actuals_df, ["forecast_date", "transaction_type"], "left"
        ).select(
            "forecast_date",
            "transaction_type",
            F.coalesce("value", F.lit(0)).cast("double").alias("actual_value_myr"),
            "predicted_value_myr",
            "naive_value_myr",
        )

    def _fit(self, origin: Column) -> DataFrame:
        """Compute each type's weighted totals, trend and weekday counts before ``origin``.

        The trend is fitted by weighted least squares on every date since the type first appeared.
        Missing dates count as zeros, so sums that involve no count run over all calendar days.
        """

        def week_index(age: Column) -> Column:
            return -F.floor((age - 1) / 7)

        def decay_weight(age: Column) -> Column:
            return F.pow(2, week_index(age) / self._half_life_weeks)

        def sum_over_calendar(term_fn: Callable[[Column], Column]) -> Column:
            ages = F.sequence(F.lit(1), "days_seen")
            return F.aggregate(
                ages,
                F.lit(0.0),
                lambda acc, age: acc + decay_weight(age) * term_fn(age),
            )

        age = F.datediff(origin, "day")
        mean_week = F.col("middle_week")
        weighted_count = F.col("rows") * decay_weight(age)
        weekday_counts = [
            sum_where(F.weekday("day") == weekday, weighted_count)
            for weekday in range(7)
        ]
        recent_mean = safe_divide(
            sum_where(age <= self._days, "value"), F.lit(self._days)
        )
        sum_of_squares = sum_over_calendar(
            lambda age: (week_index(age) - mean_week) ** 2
        )
        return (
            self._daily.filter(age > 0)
            .groupBy("transaction_type")
            .agg(
                F.max(age).alias("days_seen"),
                F.sum(weighted_count).alias("rows"),
                F.sum(weighted_count * week_index(age)).alias("row_weeks"),
                F.sum(F.col("value") * decay_weight(age)).alias("value"),
                F.array(*weekday_counts).alias("by_weekday"),
                recent_mean.alias("naive_value_myr"),
            )
            .withColumn("days", sum_over_calendar(lambda age: F.lit(1)))
            .withColumn("middle_week", sum_over_calendar(week_index) / F.col("days"))
            .withColumn(
                "slope",
                safe_divide(
                    F.col("row_weeks") - mean_week * F.col("rows"), sum_of_squares
                ),
            )
        )

    def _forecast(self, origin: Column, lead_days: int) -> DataFrame:
        """Fit on the dates before ``origin`` and forecast starting ``lead_days`` after it."""
        offset = F.col("offset")
        weighted_count = F.col("rows")
        forecast_date = F.date_add(origin, offset)
        # The latest week is week 0, and its midpoint is four days before the origin.
        centred_week = (offset + 4) / 7 - F.col("middle_week")
        weekly_count = 7 * (
            weighted_count / F.col("days")
            + F.coalesce("slope", F.lit(0.0)) * centred_week
        )
        weekday_share = (
            F.get("by_weekday", F.weekday(forecast_date)) + _PRIOR_PER_WEEKDAY
        ) / (weighted_count + 7 * _PRIOR_PER_WEEKDAY)
        mean_amount = F.coalesce(safe_divide("value", weighted_count), F.lit(0.0))
        offsets = F.sequence(F.lit(lead_days), F.lit(lead_days + self._days - 1))
        return (
            self._fit(origin)
            .withColumn("offset", F.explode(offsets))
            .select(
                forecast_date.alias("forecast_date"),
                "transaction_type",
                (
                    F.greatest(weekly_count, F.lit(0.0)) * weekday_share * mean_amount
                ).alias("predicted_value_myr"),
                "naive_value_myr",
            )
        )


def compute_backtest_errors(backtest_df: DataFrame) -> DataFrame:
    """Return each type's mean absolute error, that of the naive baseline, and their ratio."""
    mae, naive_mae = (
        F.avg(F.abs(F.col(name) - F.col("actual_value_myr")))
        for name in ("predicted_value_myr", "naive_value_myr")
    )
    return backtest_df.groupBy("transaction_type").agg(
        mae.alias("mean_absolute_error"),
        naive_mae.alias("naive_mean_absolute_error"),
        safe_divide(mae, naive_mae).alias("relative_error"),
    )
