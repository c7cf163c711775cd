"""Locate and load the analysis input tables from CSV or Parquet."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.sources import files
from tellsign.sources.csv import read_csv_source, csv_sink
from tellsign.sources.parquet import read_table
from tellsign.sources.schemas import validate_schema, get_column_names, get_schema
from tellsign.sources.scratch import materialize, create_scratch_directory

# Fallback ordering column for login logs that have no row_id.
FILE_ORDER = "file_order"
# Surrogate key for logins parsed from CSV, whose source IDs may be duplicated or missing.
ROW_KEY = "_row_key"

# Staged files are sized so that every core has one to read, subject to this minimum row count.
_MIN_STAGED_ROWS = 10_000


@dataclass(frozen=True)
class InputCatalog:
    """A directory that stores each table as ``<table>/``, ``<table>.csv`` or ``<table>.parquet``.

    Attributes:
        paths: Path overrides for tables stored elsewhere or under a different name.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load and validate a table. CSV is parsed once, eagerly, so invalid values raise here."""
        path = self._find(spark, table)
        if path.rstrip("/").endswith(".parquet"):
            df = spark.read.parquet(path)
            validate_schema(df, table)
            return df
        df = read_csv_source(
            spark, path, get_schema(table), optional=["row_id"], order_column=FILE_ORDER
        )
        if is_login_log := "row_id" in get_column_names(table):
            df = df.withColumn(ROW_KEY, F.monotonically_increasing_id())
        needs_file_order = is_login_log and "row_id" not in df.columns
        return materialize(df if needs_file_order else df.drop(FILE_ORDER), packed=True)

    def _find(self, spark: SparkSession, table: str) -> str:
        if table in self.paths:
            return self.paths[table]
        for suffix in ("", ".csv", ".parquet"):
            if files.exists(spark, path := f"{self.folder}/{table}{suffix}"):
                return path
        raise FileNotFoundError(f"{self.folder} has no table {table}")


def get_login_order_columns(logins_df: DataFrame) -> list[str]:
    """Return the tie-breaker columns for logins with equal timestamps. Delivered rows sort last."""
    return [
        name for name in ("line_id", "row_id", FILE_ORDER) if name in logins_df.columns
    ]


def stage_as_csv(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> InputCatalog:
    """Validate Parquet input tables, then write them to a scratch directory as CSV."""
    validated_tables = {table: read_table(spark, data_dir, table) for table in tables}
    staging_dir = create_scratch_directory(spark)
    for table, df in validated_tables.items():
        rows_per_core = df.count() // spark.sparkContext.defaultParallelism + 1
        csv_sink(df, f"{staging_dir}/{table}", max(rows_per_core, _MIN_STAGED_ROWS))
    return InputCatalog(staging_dir)
