"""Base classes for streaming jobs, with exactly-once batch semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tellsign.functions.times import week_start
from tellsign.rules import Rules
from tellsign.sources import files
from tellsign.sources.limits import record_or_validate_limits
from tellsign.sources.store import Commit, TableStore, Table

CHECKPOINT_DIR = "_checkpoint"


class StreamJob(ABC):
    """A streaming job that stores both its output and its checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules | None = None):
        self.spark = spark
        self.path = path
        self.rules = rules

    @property
    def limits(self) -> dict[str, float]:
        """The thresholds that the output depends on. The job cannot resume if they change."""
        return asdict(self.rules) if self.rules else {}

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def sink(self, prepared_df: DataFrame) -> DataStreamWriter:
        """Return the writer for the prepared stream."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        checkpoint_path = f"{self.path}/{CHECKPOINT_DIR}"
        in_use = files.exists(self.spark, f"{checkpoint_path}/metadata")
        record_or_validate_limits(
            self.spark, checkpoint_path, self.limits, in_use=in_use
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(self.prepare(feed)).option(
            "checkpointLocation", checkpoint_path
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(feed).awaitTermination()


class AppendingJob(StreamJob):
    """An append-only job that writes to Spark's file sink, partitioned by week.

    Attributes:
        timed_by: The timestamp column whose week is the last partition column.
        divided_by: Additional partition columns, placed before the week.
    """

    columns: str
    timed_by = "timestamp"
    divided_by: Sequence[str] = ()

    def sink(self, prepared_df: DataFrame) -> DataStreamWriter:
        output_df = prepared_df.select(
            *self._names, week_start(self.timed_by).alias("week")
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            *self.divided_by, "week"
        )
        return writer.option("path", f"{self.path}/rows")

    def rows(self) -> DataFrame:
        """Return all rows written by committed batches."""
        reader = self.spark.read.schema(f"{self.columns}, week date")
        return reader.parquet(f"{self.path}/rows").select(*self._names)

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names


class UpsertJob(StreamJob):
    """A job that updates or deletes rows by committing its batches to a :class:`TableStore`.

    Spark replays the last batch after a restart. The store tracks batches by ID, so it reruns an
    interrupted batch and skips one that is already committed.
    """

    tables: Sequence[Table]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, rules: Rules | None = None):
        super().__init__(spark, path, rules)
        self.store = TableStore(spark, path, self.tables, rules)

    @abstractmethod
    def update(self, commit: Commit, batch: DataFrame) -> None:
        """Apply one micro-batch of the prepared stream to the tables."""

    def sink(self, prepared_df: DataFrame) -> DataStreamWriter:
        return prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.apply(
            f"batch-{batch_id}", lambda commit: self.update(commit, batch)
        ):
            # Consume the skipped batch anyway: Spark only saves streaming state while it is read.
            batch.write.format("noop").mode("overwrite").save()
