"""SparkSession defaults tuned for the jobs. The library also works with any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries never evict state, so it must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BYTE_SIZE_PATTERN = re.compile(r"\s*(-?\d+)\s*([kmgtp]?)b?\s*", re.IGNORECASE)


def build_session(
    app_name: str, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and memory are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | dict(extra_conf or {}))
        .getOrCreate()
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``128m``, in bytes."""
    number, unit = _BYTE_SIZE_PATTERN.fullmatch(spark.conf.get(key)).groups()
    return int(number) * 1024 ** ("bkmgtp".index(unit.lower() or "b"))
