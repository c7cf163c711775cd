"""Account-level models: behavior classification, RFM clustering, and 90-day churn and value."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.customers.retention import get_max_ledger_timestamp
from tellsign.customers.segments import RFM_COLUMNS
from tellsign.functions.logic import first_matching_label
from tellsign.functions.numbers import log1p_clipped, to_money, safe_divide, sum_where
from tellsign.functions.times import elapsed_days
from tellsign.learning import models
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import filter_not_null
from tellsign.sources.scratch import materialize

BEHAVIORS = ("Loyal", "Churner", "Occasional")

# Periods are counted back from the end of the ledger. A cutoff (the `vantage` column) is a whole
# number of periods back; features use the periods before it and labels use the horizon after it.
PERIOD_DAYS = 30
HORIZON_PERIODS = 3
CURRENT_CUTOFF = 0
BACKTEST_CUTOFF = HORIZON_PERIODS
# Training horizons end no later than the backtest cutoff, to avoid leaking backtest labels.
TRAINING_CUTOFFS = tuple(
    range(BACKTEST_CUTOFF + HORIZON_PERIODS, BACKTEST_CUTOFF + HORIZON_PERIODS + 4)
)

FEATURES = (
    "transactions",
    "last_month_transactions",
    "last_quarter_transactions",
    "active_periods",
    "silent_days",
    "tenure_days",
    "active_span_days",
    "usual_gap_days",
    "gaps_missed",
    "daily_rate",
    "onboarding_lag_days",
)

# Sentinel for an unknown duration in days.
_MISSING_VALUE = -1
# Pseudo-counts that smooth the transaction rate and mean amount of accounts with little history.
_PRIOR_DAYS = 30
_PRIOR_TRANSACTIONS = 4


def build_account_features(
    transactions: DataFrame, profiles: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute ``FEATURES`` and horizon outcomes for every account with history at each cutoff.

    The ledger is first aggregated to one row per account and period, regardless of the number of
    cutoffs. Rows with a null timestamp count as history but belong to no period.
    """
    history = _aggregate_at_cutoffs(_aggregate_account_periods(transactions), cutoffs)
    active_span = F.col("tenure_days") - F.col("silent_days")
    typical_gap = (active_span + PERIOD_DAYS) / F.col("transactions")
    onboarding = profiles.select("account_id", "onboarding_date")
    features = history.join(onboarding, "account_id", "left").withColumns(
        {
            "active_span_days": active_span,
            "usual_gap_days": typical_gap,
            "gaps_missed": F.col("silent_days") / typical_gap,
            "daily_rate": F.col("transactions") / (F.col("tenure_days") + _PRIOR_DAYS),
            "onboarding_lag_days": elapsed_days("onboarding_date", "first_transaction"),
        }
    )
    return materialize(
        features.fillna(_MISSING_VALUE, FEATURES).drop(
            "onboarding_date", "first_transaction"
        )
    )


def build_forecast_examples(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build features at the training, backtest and current cutoffs from timestamped rows."""
    return build_account_features(
        filter_not_null(transactions, "timestamp"),
        profiles,
        [CURRENT_CUTOFF, BACKTEST_CUTOFF, *TRAINING_CUTOFFS],
    )


def build_behavior_examples(
    transactions: DataFrame, profiles: DataFrame, labels: DataFrame, test_from: date
) -> DataFrame:
    """Return each account's current features with its label and ``split_name``.

    Labels reviewed before ``test_from`` go to the training split.
    """
    split = first_matching_label(
        [
            ("unlabelled", F.col("behavior").isNull()),
            ("train", F.col("reviewed_on") < test_from),
        ],
        "test",
    )
    features = build_account_features(transactions, profiles, [CURRENT_CUTOFF])
    return features.join(labels, "account_id", "left").withColumn("split_name", split)


def train_behavior(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier for ``BEHAVIORS`` on the training split only."""
    return models.fit_classifier(
        examples.filter(F.col("split_name") == "train"),
        ["account_id"],
        FEATURES,
        F.col("behavior"),
        BEHAVIORS,
        numTrees=60,
        maxDepth=6,
        minInstancesPerNode=3,
    )


def score_behavior(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each account's label, ``predicted_behavior`` and prediction ``confidence``."""
    return models.classify(model, examples, BEHAVIORS).select(
        "account_id",
        "split_name",
        "behavior",
        F.col("choice").alias("predicted_behavior"),
        F.array_max("chances").alias("confidence"),
    )


def train_churn(examples: DataFrame) -> PipelineModel | None:
    """Train a classifier for churn, defined as no transactions during the horizon."""
    return models.fit_classifier(
        _filter_by_cutoffs(examples, *TRAINING_CUTOFFS),
        ["account_id", "vantage"],
        FEATURES,
        _churn_label(),
        (False, True),
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=10,
    )


def score_churn(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict ``churn_probability`` at the backtest and current cutoffs."""
    accounts = _filter_by_cutoffs(examples, CURRENT_CUTOFF, BACKTEST_CUTOFF)
    return models.classify(model, accounts, (False, True)).select(
        "vantage",
        "account_id",
        "silent_days",
        _churn_label().alias("churned"),
        F.col("chances")[1].alias("churn_probability"),
    )


def train_value(examples: DataFrame) -> PipelineModel | None:
    """Train a regressor for the ratio of an account's future to historical transaction rate.

    Unlike an absolute amount, a ratio generalizes from typical accounts to very large ones.
    """
    training = _filter_by_cutoffs(examples, *TRAINING_CUTOFFS).withColumns(
        {
            "label": F.col("transactions_ahead") / _baseline_transaction_count(),
            "weight": _baseline_transaction_count(),
        }
    )
    regressor = RandomForestRegressor(
        weightCol="weight",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=10,
        seed=models.SEED,
    )
    return models.fit(training, ["account_id", "vantage"], FEATURES, regressor)


def score_value(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Compute ``predicted_value_myr`` as expected transactions times the smoothed mean amount."""
    accounts = _filter_by_cutoffs(examples, CURRENT_CUTOFF, BACKTEST_CUTOFF)
    prior_means = materialize(
        accounts.groupBy("vantage").agg(
            safe_divide(F.sum("past_value"), F.sum("transactions")).alias("typical")
        )
    )
    past_value = F.col("past_value").cast("double")
    smoothed_amount = (past_value + _PRIOR_TRANSACTIONS * F.col("typical")) / (
        F.col("transactions") + _PRIOR_TRANSACTIONS
    )
    accounts_with_prior = lookup_join(accounts, prior_means, ["vantage"])
    return models.predict(model, accounts_with_prior, "kept_up", F.lit(1.0)).select(
        "vantage",
        "account_id",
        past_value.alias("past_value_myr"),
        F.col("value_ahead").cast("double").alias("actual_value_myr"),
        (F.col("kept_up") * _baseline_transaction_count() * smoothed_amount).alias(
            "predicted_value_myr"
        ),
    )


def build_rfm_features(accounts: DataFrame) -> DataFrame:
    """Return ``RFM_COLUMNS`` and their log transforms for accounts with a non-null recency."""
    log_columns = [log1p_clipped(name).alias(f"log_{name}") for name in RFM_COLUMNS]
    return filter_not_null(accounts, "recency_days").select(
        "account_id", *RFM_COLUMNS, *log_columns
    )


def train_clusters(points: DataFrame, clusters: int = 5) -> PipelineModel | None:
    """Fit k-means on the standardized, log-transformed RFM features."""
    return models.fit(
        points,
        ["account_id"],
        [f"log_{name}" for name in RFM_COLUMNS],
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        KMeans(
            featuresCol="standardised",
            k=clusters,
            maxIter=50,
            tol=0.01,
            seed=models.SEED,
        ),
    )


def assign_clusters(model: PipelineModel | None, points: DataFrame) -> DataFrame:
    """Return each account's ``RFM_COLUMNS`` and ``cluster_id``."""
    return models.predict(model, points, "cluster_id", F.lit(0)).select(
        "account_id", *RFM_COLUMNS, "cluster_id"
    )


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return the account count and mean RFM values of each cluster."""
    means = [F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS]
    return assignments.groupBy("cluster_id").agg(F.count("*").alias("accounts"), *means)


def _aggregate_account_periods(transactions: DataFrame) -> DataFrame:
    days_back = F.col("days_back")
    return (
        filter_not_null(transactions, "account_id")
        .withColumn(
            "days_back",
            elapsed_days("timestamp", get_max_ledger_timestamp(transactions)),
        )
        .groupBy("account_id", F.floor(days_back / PERIOD_DAYS).alias("period"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_money("amount_myr")).alias("value"),
            F.min(days_back).alias("newest"),
            F.max(days_back).alias("oldest"),
            F.min("timestamp").alias("first_transaction"),
        )
    )


def _aggregate_at_cutoffs(periods: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    period, cutoff = F.col("period"), F.col("vantage")
    is_past = period >= cutoff
    in_history = is_past | period.isNull()
    in_horizon = ~is_past & (period >= cutoff - HORIZON_PERIODS)
    return (
        periods.withColumn("vantage", F.explode(F.lit(list(cutoffs))))
        .groupBy("account_id", "vantage")
        .agg(
            sum_where(in_history, "rows").alias("transactions"),
            sum_where(period == cutoff, "rows").alias("last_month_transactions"),
            sum_where(is_past & (period < cutoff + 3), "rows").alias(
                "last_quarter_transactions"
            ),
            F.count_if(is_past).alias("active_periods"),
            (F.min(F.when(is_past, F.col("newest"))) - cutoff * PERIOD_DAYS).alias(
                "silent_days"
            ),
            (F.max(F.when(is_past, F.col("oldest"))) - cutoff * PERIOD_DAYS).alias(
                "tenure_days"
            ),
            F.min(F.when(is_past, F.col("first_transaction"))).alias(
                "first_transaction"
            ),
            sum_where(in_history, "value").alias("past_value"),
            sum_where(in_horizon, "rows").alias("transactions_ahead"),
            sum_where(in_horizon, "value").alias("value_ahead"),
        )
        .filter(F.col("transactions") > 0)
    )


def _filter_by_cutoffs(examples: DataFrame, *cutoffs: int) -> DataFrame:
    return examples.filter(F.col("vantage").isin(*cutoffs))


def _churn_label() -> Column:
    return F.col("transactions_ahead") == 0


def _baseline_transaction_count() -> Column:
    return F.col("daily_rate") * HORIZON_PERIODS * PERIOD_DAYS
