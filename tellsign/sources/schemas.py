"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LOGIN_FIELDS = (
    "timestamp timestamp_ntz, user_id string, ip_address string, latitude double, "
    "longitude double, country string, city string, user_agent string, login_status string"
)

SCHEMAS = {
    "auth_logs": f"row_id bigint, {LOGIN_FIELDS}",
    "login_labels": "row_id bigint, threat_type string",
    "drill_logins": (
        "drill_id bigint, scenario string, timestamp timestamp_ntz, user_id string, "
        "ip_address string, latitude double, longitude double, login_status string, "
        "threat_type string"
    ),
    "geoip_blocks": (
        "block_id bigint, ip_from bigint, ip_to bigint, latitude double, longitude double, "
        "country string, city string"
    ),
    "access_logs": (
        "timestamp timestamp_ntz, employee_id string, system_accessed string, action string, "
        "bytes_transferred bigint"
    ),
    "hr_roster": (
        "employee_id string, name string, department string, role string, "
        "shift_start_hour int, shift_end_hour int, risk_tier string"
    ),
    "department_scope": "department string, system_accessed string",
    "transaction_history": (
        "transaction_id string, account_id string, timestamp timestamp_ntz, "
        "transaction_type string, amount_myr double"
    ),
    "customer_profiles": (
        "account_id string, city string, acquisition_channel string, onboarding_date date"
    ),
    "account_labels": "account_id string, behavior string, reviewed_on date",
    "csv_lines": "line_id bigint, feed string, file_name string, line_no int, line_text string",
    "portal_logins": (
        "attempt_id bigint, timestamp timestamp_ntz, user_id string, ip_address string, "
        "user_agent string, login_status string"
    ),
    "feed_receipts": (
        "receipt_id bigint, feed string, sender string, event_time timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "login_arrivals": "row_id bigint, received_at timestamp_ntz",
}


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def get_column_names(table: str) -> list[str]:
    """Return the declared column names of an input table, in order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def validate_schema(df: DataFrame, table: str, *, allow_extra: bool = True) -> None:
    """Validate against the declared schema, raising :class:`SchemaError` with every mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in get_schema(table)
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
