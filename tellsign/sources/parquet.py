"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.sources.schemas import validate_schema, get_column_names


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, allow_extra: bool = True
) -> DataFrame:
    """Read a table's declared columns, failing fast if any is missing or has the wrong type."""
    df = spark.read.parquet(get_table_path(data_dir, table))
    validate_schema(df, table, allow_extra=allow_extra)
    return df.select(*get_column_names(table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def with_source_row_id(source_df: DataFrame, column_name: str) -> DataFrame:
    """Add a row ID that distinguishes duplicate rows and is stable across reads."""
    return source_df.withColumn(
        column_name, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back, to avoid recomputation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
