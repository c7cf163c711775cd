"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellsign.operators.slices import MIN_ROWS_SETTING
from tellsign.sources.schemas import SCHEMAS

START = datetime(2025, 11, 3, 12)
NAN = float("nan")

# Forces small inputs through the large-data code paths: group slicing and salted shuffle joins.
LARGE_DATA_CONF = {MIN_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def _resolve_schema(table_or_ddl: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))


def _to_arrow_table(table_or_ddl: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    schema = to_arrow_schema(_resolve_schema(table_or_ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table_or_ddl: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with a named input table's schema or a DDL schema. Omitted values are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_or_ddl, rows), _resolve_schema(table_or_ddl)
    )


def write_rows(
    path: Path,
    table_or_ddl: str,
    rows: Sequence[Mapping | tuple],
    modified: int | None = None,
) -> None:
    """Write rows to one Parquet file. ``modified`` sets the mtime, which controls streaming read order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_or_ddl, rows), path)
    if modified is not None:
        os.utime(path, (START.timestamp() + modified,) * 2)


def write_tables(data_dir: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and any extra named Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(actual: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match."""
    actual_table = actual.toArrow()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema]
        for t in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(actual_table, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
