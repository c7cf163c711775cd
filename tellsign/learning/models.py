"""Train, save and apply models deterministically."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.sources.scratch import create_scratch_directory

logger = logging.getLogger(__name__)

SEED = 7

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_MIN_ROWS_PER_PARTITION = 2_000


def fit(
    train_df: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    *stages: Estimator,
) -> PipelineModel | None:
    """Fit pipeline stages on the assembled ``features`` vector. Return None for empty input.

    Spark ML's random draws depend on partitioning and row order. The data is therefore partitioned
    and sorted by ``id_cols`` alone, so the model does not depend on how it was stored or joined.
    """
    row_count = train_df.count()
    if not row_count:
        logger.warning(
            "there are no examples to learn from; predictions will be uninformed"
        )
        return None
    min_partitions = min(
        _MIN_PARTITIONS, math.ceil(row_count / _MIN_ROWS_PER_PARTITION)
    )
    num_partitions = max(min_partitions, math.ceil(row_count / _ROWS_PER_PARTITION))
    partitioned_df = (
        train_df.repartition(num_partitions, *id_cols)
        .sortWithinPartitions(*id_cols)
        .persist()
    )
    try:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        return Pipeline(stages=[assembler, *stages]).fit(partitioned_df)
    finally:
        partitioned_df.unpersist()


def fit_classifier(
    train_df: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    label: Column,
    classes: Sequence[object],
    **forest_params: object,
) -> PipelineModel | None:
    """Fit a random forest classifier, ignoring rows whose label is not in ``classes``."""
    label_index = (F.array_position(F.lit(list(classes)), label) - 1).cast("double")
    # Declare the class count so that classes with no training rows still get a probability.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    labelled_df = train_df.filter(label_index >= 0).select(
        *id_cols, *feature_cols, label_index.alias("label", metadata=label_metadata)
    )
    model = fit(
        labelled_df,
        id_cols,
        feature_cols,
        RandomForestClassifier(seed=SEED, **forest_params),
    )
    if model is None or len(classes) > 2:
        return model
    # A binary forest's training summary references the SparkSession, which cannot always be
    # serialised for scoring tasks. Saving and reloading the model drops the summary.
    path = f"{create_scratch_directory(train_df.sparkSession)}/model"
    model.save(path)
    return PipelineModel.load(path)


def classify(
    model: PipelineModel | None, df: DataFrame, classes: Sequence[object]
) -> DataFrame:
    """Add the class probabilities as ``chances`` and the most probable class as ``choice``."""
    if model is None:
        scored_df = df.withColumn("chances", F.lit([1 / len(classes)] * len(classes)))
    else:
        scored_df = model.transform(df).select(
            *df.columns, vector_to_array("probability").alias("chances")
        )
    best_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored_df.withColumn(
        "choice", F.element_at(F.lit(list(classes)), best_position)
    )


def predict(
    model: PipelineModel | None, df: DataFrame, output_col: str, default: Column
) -> DataFrame:
    """Add the model's prediction, or the default if there is no model."""
    if model is None:
        return df.withColumn(output_col, default)
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )
