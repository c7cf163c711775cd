"""Strict parsing of raw text into typed values.

Spark's casts and CSV reader accept padding, stray quotes and tokens such as ``nan``. A feed that
quarantines bad lines needs to detect those, so each value is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from tellsign.functions.logic import ColumnOrName, as_column

# One RFC 4180 field. The quantifiers are possessive, so long fields match in linear time.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"
_SHIFT_HOUR_PATTERN = r"0*(?:1?\d|2[0-4])"

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def _full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_valid_csv_record(line: ColumnOrName) -> Column:
    """Check whether a line is a sequence of RFC 4180 fields."""
    return _full_match(line, rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+")


def split_fields(line: ColumnOrName) -> Column:
    """Split a valid CSV line into an array of fields. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            ~field.isin("", '""'),
            F.when(field.startswith('"'), unescaped).otherwise(field),
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.transform(raw_fields, unquote)


def try_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional time of up to six fractional digits; null if invalid."""
    return F.when(
        _full_match(text, _TIMESTAMP_PATTERN), as_column(text).try_cast("timestamp_ntz")
    )


def try_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign and exponent as a double; null if invalid."""
    return F.when(
        _full_match(text, _DECIMAL_PATTERN), as_column(text).try_cast("double")
    )


def try_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer in plain digits with an optional sign; null if invalid."""
    return F.when(
        _full_match(text, _INTEGER_PATTERN), as_column(text).try_cast("bigint")
    )


def try_shift_hour(text: ColumnOrName) -> Column:
    """Parse an hour from 0 to 24 in plain digits; null if invalid."""
    return F.when(
        _full_match(text, _SHIFT_HOUR_PATTERN), as_column(text).try_cast("int")
    )


def parse_or_fail(text: ColumnOrName, data_type: DataType, column_name: str) -> Column:
    """Cast text to a type. Unparseable text fails the job, reporting the column and the value.

    Integers may be written as ``12.0``, which is how tools without nullable integers export them.
    Timestamps and dates must be in the format :func:`try_timestamp` accepts, because Spark's cast
    would treat a truncated date or a bare number as valid, and drop a time zone offset.
    """
    text = as_column(text)
    value = text.try_cast(data_type)
    if data_type.typeName() in ("timestamp_ntz", "date"):
        value = try_timestamp(text).cast(data_type)
    elif data_type.typeName() in ("integer", "long"):
        value = F.coalesce(
            value, F.regexp_replace(text, r"\.0*\z", "").try_cast(data_type)
        )
    error_message = F.concat(
        F.lit(f"unreadable {data_type.simpleString()} in column {column_name}: "), text
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(value, F.raise_error(error_message).cast(data_type)),
    )


def fingerprint(schema: StructType) -> Column:
    """Return a SHA-256 row hash of the schema's columns, which matches exactly when rows are equal."""
    # Adding zero normalises -0.0 to 0.0; the two compare equal but serialise differently.
    values = [
        (
            (F.col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in schema
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), LOSSLESS_JSON_OPTIONS), 256))
