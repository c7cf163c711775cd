"""Parquet tables updated by sequential, atomic loads.

A load writes only its changed rows, as one partition per table, and then a commit marker. Readers
ignore partitions without a marker, so an interrupted load leaves the previous state readable and
can be retried. Loads are idempotent: a load name that is already committed is skipped. Only one
writer at a time is supported.

Within a commit, a table has one fixed partition column, either week or hash bucket, which Spark
prunes with an ordinary filter. Loads never rewrite each other's rows. Compaction runs as a separate
job; see :meth:`TableStore.compact`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellsign.functions.times import week_start
from tellsign.rules import Rules
from tellsign.sources import files
from tellsign.sources.limits import record_or_validate_limits
from tellsign.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

NUM_BUCKETS = 16

# A partition holds either one commit's delta or, if compacted, a full snapshot as of that commit.
_COMPACTED = "compacted"
_COMMIT_COL = "commit"
_BUCKET_COL = "bucket"
_WEEK_COL = "week"
# In a keyed table, true marks a delete and false an upsert.
_TOMBSTONE_COL = "removed"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition. Keyed tables hold the latest row per key; others are append-only.

    Attributes:
        found_by: SQL expression for the lookup key. Rows are partitioned by its hash bucket, so it
            must be the same for all versions of a key.
        timed_by: Timestamp column that each file is sorted by. Without ``found_by``, rows are
            partitioned by its week. It must never decrease from one version of a key to the next.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    found_by: str | None = None
    timed_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def partitions(self) -> dict[str, Column]:
        """The partition column name mapped to its expression, or empty if unpartitioned."""
        if self.found_by:
            return {_BUCKET_COL: hash_bucket(F.expr(self.found_by))}
        return {_WEEK_COL: week_start(self.timed_by)} if self.timed_by else {}


def hash_bucket(value: Column) -> Column:
    """Return the hash bucket for a lookup key value."""
    return F.pmod(F.xxhash64(value), NUM_BUCKETS).cast("int")


class TableStore:
    """A directory of tables that are committed together atomically.

    Args:
        rules: The thresholds used to compute the stored results. Loads with different thresholds
            are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[Table],
        rules: Rules | None = None,
    ):
        self.spark = spark
        self.path = path
        self.tables = tuple(tables)
        self._limits = asdict(rules) if rules else {}

    def commits(self) -> int:
        """Return the number of commits, using binary search to avoid listing them all."""
        low, high = 0, 1
        while self._load_of(high - 1):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._load_of(mid - 1) else (low, mid)
        return low

    def loads(self) -> list[str]:
        """Return the names of all committed loads, oldest first."""
        return [self._load_of(number) for number in range(self.commits())]

    def number_of(self, load_name: str) -> int | None:
        """Return the commit number of a load, or None if it has not been committed."""
        candidates = map(
            int,
            files.list_names(
                self.spark, f"{self.path}/_loads/{_load_file_name(load_name)}"
            ),
        )
        return next(
            (number for number in candidates if self._load_of(number) == load_name),
            None,
        )

    def read(self, table: Table, *, before: str | None = None) -> DataFrame:
        """Read a table's current state, or its state just before the load named by ``before``."""
        commit = (
            Commit(self, self.commits()) if before is None else self._commit_of(before)
        )
        return commit.before(table)

    def written_by(self, load_name: str, table: Table) -> DataFrame:
        """Return the rows that a load inserted or updated."""
        return self._commit_of(load_name).own_rows(table)

    def check_limits(self) -> None:
        """Raise if the stored rows were computed with different thresholds than this instance's."""
        in_use = files.exists(self.spark, f"{self.path}/_commits")
        record_or_validate_limits(self.spark, self.path, self._limits, in_use=in_use)

    def apply(self, load_name: str, write_fn: Callable[["Commit"], object]) -> bool:
        """Run ``write_fn`` and commit, unless the load is already committed. Return whether it ran."""
        self.check_limits()
        if self.number_of(load_name) is not None:
            logger.info("%s has %s already", self.path, load_name)
            return False
        commit = Commit(self, self.commits())
        with scratch_scope():
            write_fn(commit)
            for table in self.tables:
                if table not in commit.written:
                    commit.write(table, _create_empty_df(self.spark, table.schema))
        files.write_marker(
            self.spark,
            f"{self.path}/_loads/{_load_file_name(load_name)}/{commit.number}",
        )
        files.write_marker(
            self.spark,
            f"{self.path}/_commits/{commit.number}/{_load_file_name(load_name)}",
        )
        logger.info("committed %s to %s", load_name, self.path)
        return True

    def compact(
        self,
        get_cutoffs: Callable[
            ["Commit"], Mapping[Table, Column]
        ] = lambda last_commit: {},
    ) -> list[str]:
        """Write a full snapshot of each table, so that later reads can skip the existing deltas.

        Schedule this for stores that receive many loads. It can run concurrently with loads, and an
        interrupted run has no effect. Returns the superseded directories, which only reads of
        earlier versions still need and which a retention job may therefore delete.

        Args:
            get_cutoffs: Given the last commit, returns a retention cutoff per table. Older rows are
                excluded from the snapshot.
        """
        last_number = self.commits() - 1
        superseded = [
            directory
            for table in self.tables
            for directory in self.folders(table, last_number)
        ]
        if len(superseded) <= len(self.tables):
            return []
        cutoffs = get_cutoffs(Commit(self, last_number))
        next_commit = Commit(self, last_number + 1)
        for table in self.tables:
            snapshot_df = next_commit.before(
                table, since=cutoffs.get(table)
            ).withColumn(_TOMBSTONE_COL, F.lit(False))
            _write_parquet(
                snapshot_df, table, self.folder(table, last_number, compacted=True)
            )
        files.write_marker(self.spark, f"{self.path}/_compactions/{last_number}")
        return superseded

    def folder(
        self, table: Table, commit_number: int, *, compacted: bool = False
    ) -> str:
        """Return the directory of a table's delta for a commit, or its snapshot if ``compacted``."""
        return f"{self.path}/{table.name}/{_COMPACTED}={int(compacted)}/{_COMMIT_COL}={commit_number}"

    def folders(self, table: Table, last_number: int) -> list[str]:
        """Return a table's directories as of a commit: the latest snapshot and the later deltas."""
        compactions = map(
            int, files.list_names(self.spark, f"{self.path}/_compactions")
        )
        base_number = max(
            (number for number in compactions if number <= last_number), default=None
        )
        commit_numbers = range(base_number or 0, last_number + 1)
        return [
            self.folder(table, number, compacted=number == base_number)
            for number in commit_numbers
        ]

    def scan(self, table: Table, directories: Sequence[str]) -> DataFrame:
        """Read all row versions in the given directories, including their partition columns."""
        partition_ddl = f"{_BUCKET_COL} int" if table.found_by else f"{_WEEK_COL} date"
        schema_ddl = f"{table.columns}, {_TOMBSTONE_COL} boolean, {_COMMIT_COL} int, {partition_ddl}"
        if not directories:
            return _create_empty_df(self.spark, StructType.fromDDL(schema_ddl))
        reader = self.spark.read.schema(schema_ddl).option(
            "basePath", f"{self.path}/{table.name}"
        )
        return reader.parquet(*directories)

    def _load_of(self, commit_number: int) -> str | None:
        markers = files.list_names(self.spark, f"{self.path}/_commits/{commit_number}")
        return unquote(markers[0].removeprefix("load-")) if markers else None

    def _commit_of(self, load_name: str) -> "Commit":
        if (number := self.number_of(load_name)) is None:
            raise ValueError(f"{self.path} has no load {load_name}")
        return Commit(self, number)


class Commit:
    """The transaction through which one load reads from and writes to a store."""

    def __init__(self, store: TableStore, number: int):
        self.number = number
        self.written: set[Table] = set()
        self._store = store

    def before(
        self,
        table: Table,
        row_filter: RowFilter | None = None,
        *,
        near: DataFrame | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Read a table as it was before this load.

        Args:
            row_filter: Applied before versions are deduplicated, to keep irrelevant rows out of the
                shuffle. If it keeps one version of a key, it must keep all later versions.
            near: A single-column DataFrame of ``found_by`` values. Only their buckets are read.
            since: A constant timestamp. Only rows with ``timed_by`` at or after it are read.
        """
        directories = self._store.folders(table, self.number - 1)
        df = self._store.scan(table, directories)
        if directories and near is not None and _BUCKET_COL in table.partitions:
            (buckets,) = near.agg(F.collect_set(hash_bucket(near[0]))).first()
            df = df.filter(F.col(_BUCKET_COL).isin(buckets))
        if since is not None:
            df = df.filter(F.col(table.timed_by) >= since)
            if _WEEK_COL in table.partitions:
                df = df.filter(F.col(_WEEK_COL) >= week_start(since))
        df = df.select(*table.schema.names, _TOMBSTONE_COL, _COMMIT_COL)
        if row_filter:
            df = row_filter(df)
        if table.keys and len(directories) > 1:
            base_number = self.number - len(directories)
            df = (
                _get_latest_versions(df, table.keys)
                if row_filter
                else _merge_base_with_deltas(df, table.keys, base_number)
            )
        return df.filter(~F.col(_TOMBSTONE_COL)).drop(_TOMBSTONE_COL, _COMMIT_COL)

    def after(
        self, table: Table, row_filter: RowFilter | None = None, **filters
    ) -> DataFrame:
        """Read a table like :meth:`before`, but include this load's writes."""
        return Commit(self._store, self.number + 1).before(table, row_filter, **filters)

    def write(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the rows in ``df`` and delete those in ``removed``. Return the upserted rows.

        Keys must be unique across ``df`` and ``removed``. Tables without keys are appended to.
        """
        if table in self.written:
            raise ValueError(f"a load writes {table.name} only once")

        def with_tombstone_flag(source_df: DataFrame, is_delete: bool) -> DataFrame:
            conformed_df = source_df.select(*table.schema.names).to(table.schema)
            return conformed_df.withColumn(_TOMBSTONE_COL, F.lit(is_delete))

        changes = with_tombstone_flag(df, False)
        if removed is not None:
            changes = changes.unionByName(with_tombstone_flag(removed, True))
        _write_parquet(changes, table, self._store.folder(table, self.number))
        self.written.add(table)
        return self.own_rows(table)

    def own_rows(self, table: Table) -> DataFrame:
        """Return the rows that this load inserted or updated in a table."""
        changes = self._store.scan(table, [self._store.folder(table, self.number)])
        return changes.filter(~F.col(_TOMBSTONE_COL)).select(*table.schema.names)


def _load_file_name(load_name: str) -> str:
    return f"load-{quote(load_name, safe='')}"


def _write_parquet(df: DataFrame, table: Table, path: str) -> None:
    if partitions := table.partitions:
        # Unlike a plain repartition, the rebalance hint splits skewed partitions across tasks.
        df = df.withColumns(partitions).hint("rebalance", *partitions)
        df = df.sortWithinPartitions(
            *partitions, F.expr(table.timed_by or table.found_by)
        )
    writer = df.write.partitionBy(list(partitions)).option(
        "partitionOverwriteMode", "static"
    )
    writer.option("compression", "zstd").mode("overwrite").parquet(path)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(_COMMIT_COL))
    )
    return (
        versions.withColumn("_age", version_rank)
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def _merge_base_with_deltas(
    versions: DataFrame, keys: Sequence[str], base_number: int
) -> DataFrame:
    """Return the latest version per key, keeping the often large base commit out of the window."""
    deltas = versions.filter(F.col(_COMMIT_COL) > base_number)
    changed_keys = deltas.select(F.struct(*keys).alias("_key"))
    base_df = versions.filter(F.col(_COMMIT_COL) == base_number)
    unchanged_df = base_df.join(
        changed_keys, F.struct(*keys) == F.col("_key"), "left_anti"
    )
    return unchanged_df.unionByName(_get_latest_versions(deltas, keys))
