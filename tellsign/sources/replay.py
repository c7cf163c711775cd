"""Read input tables as streams, either live or replayed to backfill a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession

from tellsign.sources import files
from tellsign.sources.parquet import read_table, get_table_path
from tellsign.sources.schemas import get_schema

# Cap the micro-batch size so that each trigger can complete, regardless of the backlog.
MAX_FILES_PER_BATCH = 2000

_LANDED_FILES_PER_BATCH = 4


def read_directory_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(get_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an input table in about ``num_batches`` micro-batches, or more if it is very large."""
    source_dir = prepare_stream_directory(
        spark, data_dir, table, landing_dir, num_batches * _LANDED_FILES_PER_BATCH
    )
    input_files = spark.read.schema(get_schema(table)).parquet(source_dir).inputFiles()
    files_per_batch = math.ceil(max(len(input_files), 1) / num_batches)
    return read_directory_stream(
        spark, source_dir, table, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def prepare_stream_directory(
    spark: SparkSession, data_dir: str, table: str, landing_dir: str, num_files: int = 1
) -> str:
    """Return the directory to stream from in order to read each row of a table exactly once.

    A table stored as a directory is streamed in place, so files added later are picked up. Spark
    cannot stream a single file, so such a table is split once into ``landing_dir``. Raises if that
    file is later replaced, because its new rows cannot be distinguished from the old ones.
    """
    source_path = get_table_path(data_dir, table)
    marker_path = f"{landing_dir}/_source"
    df = read_table(spark, data_dir, table)
    source_version = files.get_file_version(spark, source_path)
    landed_version = files.read_marker(spark, marker_path)
    if landed_version and landed_version != source_version:
        raise ValueError(
            f"{source_path} was replaced after its copy to {landing_dir} was made"
        )
    if source_version is None:
        return source_path
    if not landed_version:
        rows_per_file = math.ceil(max(df.count(), 1) / num_files)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir
        )
        files.write_marker(spark, marker_path, source_version)
    return landing_dir
