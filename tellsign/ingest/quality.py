"""Data quality checks for nulls, duplicates, orphaned foreign keys and invalid values.

The analyses would otherwise silently misinterpret such rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.numbers import is_finite, sum_where
from tellsign.operators.tables import record, union_all
from tellsign.rules import FAILED, READ_ACTIONS, SUCCESS, TRANSFER_ACTIONS

CHECKED_TABLES = (
    "auth_logs",
    "access_logs",
    "hr_roster",
    "transaction_history",
    "customer_profiles",
)

# Event tables, which may contain duplicate rows.
_DUPLICATE_CHECK_TABLES = ("auth_logs", "access_logs", "transaction_history")
# Each entry is (child table, foreign key column, parent table).
_FOREIGN_KEYS = (
    ("access_logs", "employee_id", "hr_roster"),
    ("transaction_history", "account_id", "customer_profiles"),
)
_INVALID_VALUE_PREDICATES = {
    "latitude": lambda degrees: ~degrees.between(-90, 90),
    "longitude": lambda degrees: ~degrees.between(-180, 180),
    "login_status": lambda status: ~status.isin(SUCCESS, FAILED),
    "action": lambda action: ~action.isin(*READ_ACTIONS, *TRANSFER_ACTIONS),
    "bytes_transferred": lambda size: size < 0,
    "shift_end_hour": lambda end: end <= F.col("shift_start_hour"),
    "amount_myr": lambda amount: ~is_finite(amount),
}


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check on the ``CHECKED_TABLES``, including checks that pass."""
    findings = [
        *[_check_values(name, tables[name]) for name in CHECKED_TABLES],
        *[_check_duplicates(name, tables[name]) for name in _DUPLICATE_CHECK_TABLES],
        *[
            _check_foreign_keys(name, tables[name], key, tables[parent])
            for name, key, parent in _FOREIGN_KEYS
        ],
    ]
    return union_all(findings).select(F.inline("findings"))


def _build_findings(
    table_name: str, total_rows: Column, bad_counts: Mapping[tuple[str, str], Column]
) -> Column:
    rows = [
        record(
            table_name=table_name,
            column_name=column,
            check_name=check,
            bad_rows=bad_count,
            total_rows=total_rows,
        )
        for (column, check), bad_count in bad_counts.items()
    ]
    return F.array(*rows).alias("findings")


def _check_values(table_name: str, df: DataFrame) -> DataFrame:
    violations = {(column, "null"): F.col(column).isNull() for column in df.columns}
    for column, is_invalid in _INVALID_VALUE_PREDICATES.items():
        if column in df.columns:
            violations[column, "invalid"] = is_invalid(F.col(column))
    counts = {check: F.count_if(condition) for check, condition in violations.items()}
    return df.agg(_build_findings(table_name, F.count("*"), counts))


def _check_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.drop("row_id").columns).count()
    return row_counts.agg(
        _build_findings(
            table_name,
            _total_row_count(),
            {("*", "repeat"): _total_row_count() - F.count("*")},
        )
    )


def _check_foreign_keys(
    table_name: str, df: DataFrame, key: str, parent_df: DataFrame
) -> DataFrame:
    parent_keys = parent_df.select(key, F.lit(True).alias("known")).distinct()
    orphan_count = sum_where(F.col(key).isNotNull() & F.col("known").isNull(), "count")
    key_counts = df.groupBy(key).count().join(parent_keys, key, "left")
    return key_counts.agg(
        _build_findings(
            table_name, _total_row_count(), {(key, "unknown"): orphan_count}
        )
    )


def _total_row_count() -> Column:
    return F.coalesce(F.sum("count"), F.lit(0))
