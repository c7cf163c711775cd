"""Helpers for running Arrow UDFs over text columns in size-bounded chunks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tellsign.llm.rows import text_or_empty

# Small enough that arrays with one element per byte fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers() -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Spark's default 64 MB batch is held in several off-heap copies, in both the JVM and Python.
    Arrow's default allocator retains freed memory in a pool separate from Python's and NumPy's, so
    workers use the system allocator instead. Existing session settings are not overridden.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    import_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def map_bytes(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``func`` to chunks of a binary column. It must return one value per input value."""
    prepare_workers()

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(batch)])

    return F.arrow_udf(process_batch, result_type)(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply :func:`map_bytes` to a text column's UTF-8 bytes, treating nulls as empty strings."""
    return map_bytes(func, text_or_empty(text).cast("binary"), result_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the value offsets plus end offset."""
    _, offset_buffer, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole values, up to ``CHUNK_BYTES``. A larger value gets its own chunk."""
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1,
            start + 1,
        )
        yield values[start:end]
        start = end


def iter_byte_windows(offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the start, end and per-byte value index of each ``CHUNK_BYTES`` window of flat data."""
    total_bytes = int(offsets[-1])
    for start in range(0, total_bytes, CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, total_bytes)
        lengths = np.diff(offsets.clip(start, end))
        yield start, end, np.repeat(np.arange(len(lengths)), lengths)
