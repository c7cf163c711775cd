"""Read and write CSV with headers. Round trips are lossless, except empty strings become null."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tellsign.functions.text import parse_or_fail
from tellsign.operators.tables import union_all
from tellsign.session import get_conf_bytes
from tellsign.sources import files
from tellsign.sources.csv_splits import (
    POSITION_COL,
    classify_files,
    source_position,
    reassemble_records,
)
from tellsign.sources.schemas import SchemaError

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is a literal character.
_CSV_OPTIONS = {"header": True, "escape": '"'}
_READ_OPTIONS = _CSV_OPTIONS | {"enforceSchema": False, "mode": "FAILFAST"}
_WRITE_OPTIONS = _CSV_OPTIONS | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Splitting a file with quoted line breaks requires a shuffle, so each file should fit in one task.
_MAX_ROWS_PER_FILE = 2_000_000
_MIN_ROWS_PER_FILE = 20_000
# Spark can only cap file size by row count. The average log line is far shorter than this.
_LONG_LINE_BYTES = 512
# Without this limit, an unclosed quote would turn the rest of the file into a single value.
MAX_VALUE_CHARS = 1_000_000
# Disables Spark's maxCharsPerColumn limit. Files written by this module have no unclosed quotes.
_UNLIMITED_LENGTH = -1


def _typed(string_df: DataFrame, schema: StructType) -> DataFrame:
    return string_df.withColumns(
        {
            field.name: parse_or_fail(field.name, field.dataType, field.name)
            for field in schema
            if field.name in string_df.columns and field.dataType != StringType()
        }
    )


def read_csv_source(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    optional: Sequence[str] = (),
    order_column: str | None = None,
    max_value_chars: int = MAX_VALUE_CHARS,
) -> DataFrame:
    """Read a CSV file or directory, matching columns to the schema by name.

    A missing column raises immediately; an unparsable value or a mismatched header fails the job
    that reads it. Columns not in the schema are kept as strings. Quoted values may contain line
    breaks and unquoted values may contain quotes; large files are still split across tasks, with
    identical results. Without a schema, types are inferred in an extra pass, and each file is read
    by a single task.

    Args:
        optional: Schema columns that may be missing from the files.
        order_column: Name of an extra column that sorts the rows in source file order.
        max_value_chars: Maximum value length. A longer value fails the job, regardless of file size.
    """
    if schema is None:
        return _create_reader(spark).csv(
            path, inferSchema=True, maxCharsPerColumn=max_value_chars
        )
    column_names = _create_reader(spark).csv(path).columns
    if missing_columns := [
        name for name in schema.names if name not in (*column_names, *optional)
    ]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    df = _typed(
        _read_string_columns(spark, path, column_names, max_value_chars), schema
    )
    return (
        df.withColumnRenamed(POSITION_COL, order_column)
        if order_column
        else df.drop(POSITION_COL)
    )


def csv_sink(
    df: DataFrame,
    path: str,
    rows_per_file: int = _MAX_ROWS_PER_FILE,
    *,
    compression: str = "none",
) -> DataFrame:
    """Overwrite a directory of CSV files and return a DataFrame that reads them back.

    A sorted DataFrame keeps its order when the files are read in name order. Each file is read by a
    single task, so files are sized to fit the session's ``spark.sql.files.maxPartitionBytes``. If
    lines may be very long, pass the result to :func:`repartition_large_files`.
    """
    string_df = df.select([df[f"`{name}`"].cast("string") for name in df.columns])
    max_records = min(rows_per_file, _estimate_rows_per_split(df.sparkSession))
    writer = string_df.write.option("maxRecordsPerFile", max_records)
    writer.options(**_WRITE_OPTIONS, compression=compression).mode("overwrite").csv(
        path
    )
    return _typed(
        _create_reader(df.sparkSession).csv(path, string_df.schema), df.schema
    )


def repartition_large_files(written_df: DataFrame, path: str) -> DataFrame:
    """Return the result of :func:`csv_sink` for a path, with large files split across tasks.

    Files are capped by row count, so very long lines can make them exceed the split size. Splitting
    them may create scratch tables, so consume the result before an enclosing ``scratch_scope`` exits.
    """
    spark = written_df.sparkSession
    if files.get_max_file_size(spark, path) <= get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    ):
        return written_df
    return _typed(
        _read_string_columns(spark, path, written_df.columns, _UNLIMITED_LENGTH),
        written_df.schema,
    ).drop(POSITION_COL)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the effect of a CSV round trip."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(df[f"`{name}`"], F.lit("")) for name in string_columns}
    )


def label_holdout_export(
    df: DataFrame,
    label_columns: Sequence[str],
    raw_path: str,
    labelled_path: str | None = None,
    *,
    attach_labels: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """Write a ``raw`` copy without ground-truth labels and, if given a path, a ``labelled`` copy.

    Detectors run on the raw copy and are then evaluated against the labelled copy. Returns the
    written DataFrames keyed by name.

    Args:
        attach_labels: Adds labels that are stored separately. Skipped for the raw copy.
    """
    raw_df = csv_sink(df.drop(*label_columns), raw_path)
    exports = {"raw": repartition_large_files(raw_df, raw_path)}
    if labelled_path is not None:
        labelled_df = csv_sink(attach_labels(df), labelled_path)
        exports["labelled"] = repartition_large_files(labelled_df, labelled_path)
    return exports


def _estimate_rows_per_split(spark: SparkSession) -> int:
    estimated_rows = (
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes") // _LONG_LINE_BYTES
    )
    return min(max(estimated_rows, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS, multiLine=True)


def _read_string_columns(
    spark: SparkSession, path: str, column_names: Sequence[str], max_chars: int
) -> DataFrame:
    """Read the columns as strings, plus ``POSITION_COL``, choosing a read strategy per file."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    file_groups = classify_files(spark, path)
    scans = [
        _create_reader(spark)
        .csv(paths, string_schema, multiLine=multiline, maxCharsPerColumn=max_chars)
        .select("*", source_position())
        for paths, multiline in (
            (file_groups.whole, True),
            (file_groups.by_line, False),
        )
        if paths
    ]
    if file_groups.by_quotes:
        # Worst case per serialized value: all escaped quotes, two enclosing quotes and a delimiter.
        max_record_chars = (
            sys.maxsize
            if max_chars == _UNLIMITED_LENGTH
            else len(column_names) * (2 * max_chars + 3)
        )
        records_df = reassemble_records(spark, file_groups.by_quotes, max_record_chars)
        scans.append(_parse_records(records_df, string_schema, max_chars))
    return union_all(scans)


def _parse_records(
    records_df: DataFrame, schema: StructType, max_chars: int
) -> DataFrame:
    options = {name: _READ_OPTIONS[name] for name in ("escape", "mode")}
    options["maxCharsPerColumn"] = max_chars
    header = F.from_csv(
        F.ltrim(F.col("record"), F.lit("\ufeff")), schema.toDDL(), options
    )
    header_matches = header == F.struct(
        *[F.lit(name).alias(name) for name in schema.names]
    )
    error_message = F.concat(
        F.col(POSITION_COL)["file"], F.lit(" has another header: "), "record"
    )
    header_check = F.assert_true(header_matches, error_message).isNotNull()
    data_df = records_df.filter(
        F.when(F.col("is_header"), header_check).otherwise(True)
    )
    fields = F.from_csv("record", schema.toDDL(), options).alias("fields")
    return data_df.select(fields, POSITION_COL).select("fields.*", POSITION_COL)
