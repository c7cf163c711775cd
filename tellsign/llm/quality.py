"""Text quality classifier: gradient-boosted trees over whole-text statistics only.

Features and scores are computed map-side, so text is never shuffled. Null text is scored as an
empty string, long texts are not truncated, and identical texts get identical scores. Other columns
pass through, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.llm.boosting import BoostingConfig, Forest, fit_forest
from tellsign.llm.rows import named
from tellsign.llm.text_statistics import compute_text_statistics
from tellsign.llm.workers import map_texts

# Below 0.5 because dropping good text costs more than keeping borderline text.
MIN_SCORE = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 100_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Null labels and labels without a matching document are ignored. Multiple labels for one id are
    averaged, and documents are deduplicated. With no training data, the model scores every text 0.5.

    Args:
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of the id.
            This bounds the broadcast labels and the features collected to the driver.
    """
    labels_df = labels.select(
        named(id_col).alias("id"), named(label_col).cast("double").alias("label")
    )
    labels_df = labels_df.dropna()
    hash_order = [F.xxhash64("id"), "id"]
    # Pre-filter to avoid sorting every label. The lowest hashes fall well within this threshold.
    is_low_hash = F.xxhash64("id") / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(
        labels_df.count(), 1
    )
    mean_labels_df = (
        labels_df.filter(is_low_hash).groupBy("id").agg(F.avg("label").alias("label"))
    )
    sampled_labels_df = mean_labels_df.orderBy(*hash_order).limit(max_rows)
    examples = (
        docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
        .join(F.broadcast(sampled_labels_df), "id")
        .select(
            "id",
            "label",
            map_texts(_feature_lists, "text", "array<double>").alias("figures"),
        )
        .distinct()
        .orderBy(*hash_order, "figures")
        .limit(max_rows)
        .toArrow()
    )
    flat_features = examples["figures"].combine_chunks().flatten().to_numpy()
    features = flat_features.reshape(
        len(examples), len(flat_features) // max(len(examples), 1)
    )
    return fit_forest(features, examples["label"].to_numpy(), settings)


def forest_to_table(spark: SparkSession, model: Forest) -> DataFrame:
    """Serialize a model to a single-row DataFrame that can be saved wherever Spark can write."""
    row = {name: np.asarray(value).tolist() for name, value in vars(model).items()}
    return spark.createDataFrame(pa.Table.from_pylist([row]))


def forest_from_table(model_df: DataFrame) -> Forest:
    """Deserialize a model from the output of :func:`forest_to_table`."""
    row = model_df.first()
    return Forest(*map(np.array, (row.features, row.thresholds, row.leaves)), row.bias)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the predicted probability, from 0 to 1, that a text is of good quality."""
    return map_texts(
        lambda texts: pa.array(model.probability(_feature_matrix(texts))),
        text,
        "double",
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    *,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 or 0), replacing any existing columns with those names."""
    scored_df = docs.withColumn("score", quality_score(text_col, model))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: Forest,
    *,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged and including duplicates."""
    return docs.filter(quality_score(text_col, model) >= min_score)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))
