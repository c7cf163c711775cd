"""Train a login threat classifier on analyst labels.

The rule-based detectors only consider failures per IP address and travel between consecutive
logins. The model also uses how typical a login is for its account and other activity that day, so
it detects botnets that stay below the threshold and does not flag the legitimate user's next login
as a second account takeover.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import all_not_null, first_matching_label, holds
from tellsign.functions.numbers import safe_divide
from tellsign.functions.predicates import is_failure, is_success
from tellsign.functions.times import date_of, timestamp_ntz_literal
from tellsign.learning import models
from tellsign.logins.detection import (
    is_successful_login,
    with_travel_metrics,
    with_previous_login,
)
from tellsign.operators.groups import with_group_totals
from tellsign.operators.tables import apply_to_subset
from tellsign.rules import LOGIN_THREAT_LABELS, NO_THREAT
from tellsign.sources.scratch import materialize

# Each grouping adds two features to a login: its group's login count and failure rate.
_GROUPING_KEYS = {
    "address": ("ip_address",),
    "address_day": ("ip_address", "day"),
    "agent": ("user_agent",),
    "user": ("user_id",),
    "user_day": ("user_id", "day"),
    "user_address": ("user_id", "ip_address"),
    "user_agent": ("user_id", "user_agent"),
    "user_country": ("user_id", "country"),
}
# The groupings in a family can share one shuffle, because each subdivides the first.
_GROUPING_FAMILIES = (
    ("user", "user_day", "user_address", "user_agent", "user_country"),
    ("address", "address_day"),
    ("agent",),
)
_TRAVEL_FEATURES = ("time_diff_hours", "distance_km", "travel_speed_kmh")
_STATUS_FEATURES = ("failed", "succeeded")
_GROUP_METRICS = ("logins", "failure_share")
FEATURES = (
    *_STATUS_FEATURES,
    *_TRAVEL_FEATURES,
    *(f"{name}_{metric}" for name in _GROUPING_KEYS for metric in _GROUP_METRICS),
)

# Sentinel for missing features. Valid values are never negative.
_MISSING_VALUE = -1.0


def build_login_features(logins_df: DataFrame) -> DataFrame:
    """Return ``row_id``, ``timestamp`` and the ``FEATURES`` of each login, without using labels."""
    # Hash the grouping keys to avoid shuffling long strings.
    key_hashes = {
        name: F.when(all_not_null(*keys), F.xxhash64(*keys))
        for name, keys in _GROUPING_KEYS.items()
    }
    status_flags = {"failed": holds(is_failure()), "succeeded": holds(is_success())}
    enriched_df = logins_df.withColumn("day", date_of("timestamp")).withColumns(
        key_hashes | status_flags
    )
    travel_df = apply_to_subset(
        enriched_df,
        is_successful_login(),
        lambda successful_df: with_travel_metrics(with_previous_login(successful_df)),
    )
    df = travel_df.select(
        "row_id", "timestamp", *_STATUS_FEATURES, *_TRAVEL_FEATURES, *_GROUPING_KEYS
    )
    count_exprs = {"logins": F.lit(1), "failures": F.col("failed").cast("int")}
    df = with_group_totals(materialize(df), _GROUPING_FAMILIES, count_exprs, "row_id")
    feature_exprs = {
        name: F.col(name) for name in (*_STATUS_FEATURES, *_TRAVEL_FEATURES)
    }
    for name in _GROUPING_KEYS:
        group_size = F.when(F.col(name).isNotNull(), F.col(f"{name}_logins"))
        feature_exprs[f"{name}_logins"] = group_size
        feature_exprs[f"{name}_failure_share"] = safe_divide(
            f"{name}_failures", group_size
        )
    features = [
        F.coalesce(feature_exprs[name].cast("double"), F.lit(_MISSING_VALUE)).alias(
            name
        )
        for name in FEATURES
    ]
    return df.select("row_id", "timestamp", *features)


def with_train_test_split(
    features_df: DataFrame, labels_df: DataFrame, test_start_date: date
) -> DataFrame:
    """Add labels and ``split_name``. Labelled logins before ``test_start_date`` are for training."""
    split = first_matching_label(
        [
            ("unlabelled", F.col("threat_type").isNull()),
            ("train", F.col("timestamp") < timestamp_ntz_literal(test_start_date)),
        ],
        "test",
    )
    return features_df.join(labels_df, "row_id", "left").withColumn("split_name", split)


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the training split only."""
    return models.fit_classifier(
        examples.filter(F.col("split_name") == "train"),
        ["row_id"],
        FEATURES,
        F.col("threat_type"),
        LOGIN_THREAT_LABELS,
        numTrees=30,
        maxDepth=8,
        minInstancesPerNode=2,
    )


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Replace the feature columns with ``predicted_threat`` and ``attack_probability``."""
    benign_probability = F.col("chances")[LOGIN_THREAT_LABELS.index(NO_THREAT)]
    return (
        models.classify(model, examples, LOGIN_THREAT_LABELS)
        .withColumnRenamed("choice", "predicted_threat")
        .withColumn("attack_probability", 1 - benign_probability)
        .drop("chances", *FEATURES)
    )
