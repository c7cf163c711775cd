"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Null text is treated as empty, text is never truncated,
and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.llm.exact_dedup import drop_exact_duplicates
from tellsign.llm.jobs import (
    fit_quality_model,
    read_documents,
    round_robin_weights,
    tokenize_with_digests,
)
from tellsign.llm.mixing import plan_mix
from tellsign.llm.quality import drop_low_quality
from tellsign.llm.simhash import drop_near_duplicates
from tellsign.sources import files
from tellsign.sources.parquet import get_table_path
from tellsign.sources.scratch import create_scratch_directory, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the input labels. Keep all if unlabelled."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the mix plan, and return in mix order.

    Null is treated as a separate source. Documents with no words are excluded.
    """
    return plan_mix(docs, round_robin_weights(docs)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as packed token ids with round-trip digests."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the input documents, writing each stage's output as Parquet.

    Args:
        output_dir: Directory for the stage outputs. A rerun with the same directory resumes after
            the last completed stage, and fails if the input files have changed. Defaults to the
            shared scratch directory.
    """
    if output_dir:
        _validate_input_version(spark, sf_dir, output_dir)
    base_dir = output_dir or create_scratch_directory(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        if not files.exists(spark, path):
            staging_path = f"{base_dir}/_drafts/{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def _validate_input_version(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    table_paths = [get_table_path(sf_dir, name) for name in ("documents", "labels")]
    input_files = spark.read.format("binaryFile").load(
        table_paths, recursiveFileLookup=True
    )
    (version,) = input_files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    marker_path = f"{output_dir}/_input"
    if not files.exists(spark, f"{output_dir}/{STAGES[0][0]}"):
        files.write_marker(spark, marker_path, str(version))
    elif files.read_marker(spark, marker_path) != str(version):
        raise ValueError(
            f"{output_dir} holds stages that were made from other input files"
        )
