"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellsign.sources.files import ManagedDirectory

# Parquet v2 uses delta encoding, which stores a log's increasing IDs and timestamps compactly.
_COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_current_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)
_directory_by_df: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()
_observation_by_df: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def get_shared_directory(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    directory = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if directory:
        return directory.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tellsign-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_directory(spark)}/tellsign/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir`` if given, or else a unique shared path."""
    return f"{output_dir}/{name}" if output_dir else make_unique_path(spark, name)


def create_scratch_directory(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the application or enclosing scope ends."""
    return _create_managed_directory(spark).path


def materialize(df: DataFrame, *, packed: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and return a scan of the result.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives the
    planner accurate size statistics. The files have the same lifetime as a directory from
    :func:`create_scratch_directory`.

    Args:
        packed: Use stronger compression and record the :func:`row_count` during the write.
            Intended for copies of an entire input.
    """
    directory = _create_managed_directory(df.sparkSession)
    if packed:
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
    df.write.options(**(_COMPRESSION_OPTIONS if packed else {})).mode("append").parquet(
        directory.path
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(directory.path)
    _directory_by_df[materialized_df] = directory
    if packed:
        _observation_by_df[materialized_df] = observation
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether the DataFrame is a direct result of :func:`materialize`."""
    return df in _directory_by_df


def row_count(df: DataFrame) -> int:
    """Return the row count. ``packed`` results reuse the count from the write, avoiding a scan."""
    return (
        _observation_by_df[df].get["rows"] if df in _observation_by_df else df.count()
    )


def release(df: DataFrame) -> None:
    """Delete a :func:`materialize` result that is no longer needed. No-op for other DataFrames."""
    if directory := _directory_by_df.pop(df, None):
        directory.remove()


def checkpoint_sorted(df: DataFrame) -> DataFrame:
    """Checkpoint a sorted DataFrame. Unlike :func:`materialize`, this preserves partition order."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_directory(df.sparkSession))
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running streams don't leak them."""
    directories: list[ManagedDirectory] = []
    token = _current_scope.set(directories)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for directory in directories:
            directory.remove()


def _create_managed_directory(spark: SparkSession) -> ManagedDirectory:
    directory = ManagedDirectory(spark, make_unique_path(spark, "scratch"))
    if (scope_directories := _current_scope.get()) is not None:
        scope_directories.append(directory)
    return directory
