"""Test column expressions on edge cases where a naive Spark built-in gives a different result."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellsign.functions import geo, network, numbers, predicates, robust, text, times
from tests.support import NAN, create_df, collect_rows

INF = float("inf")


def check(spark, schema: str, expression, cases: list[tuple]) -> None:
    """Assert the result of ``expression`` for each case, given as ``(*inputs, expected)``."""
    results = collect_rows(
        create_df(spark, schema, [case[:-1] for case in cases]).select(expression)
    )
    expected = [case[-1] for case in cases]
    approx_expected = [
        pytest.approx(v, abs=0.005) if isinstance(v, float) else v for v in expected
    ]
    assert [value for (value,) in results] == approx_expected


def test_elapsed_days_floors_to_whole_24_hour_periods(spark):
    evening = datetime(2025, 1, 1, 20)
    cases = [
        (evening, datetime(2025, 1, 16, 8), 14),
        (evening, evening + timedelta(days=1) - times.ONE_MICROSECOND, 0),
        (evening, evening + timedelta(days=1), 1),
        (evening, evening - times.ONE_MICROSECOND, -1),
        (datetime(2025, 3, 8, 12), datetime(2025, 3, 9, 12), 1),
        (None, evening, None),
    ]
    check(
        spark, "a timestamp_ntz, b timestamp_ntz", times.elapsed_days("a", "b"), cases
    )


def test_elapsed_days_treats_date_as_midnight(spark):
    cases = [(date(2025, 1, 1), datetime(2025, 1, 2, 23), 1)]
    check(spark, "a date, b timestamp_ntz", times.elapsed_days("a", "b"), cases)


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30)
    schema = "a timestamp_ntz, b timestamp_ntz"
    check(
        spark,
        schema,
        times.elapsed_hours("a", "b"),
        [(dst_gap, datetime(2025, 3, 9, 3), 0.5)],
    )
    check(
        spark,
        "a timestamp_ntz",
        times.add_days("a"),
        [(datetime(2025, 3, 8, 2, 30), dst_gap)],
    )


def test_time_buckets_have_equal_width_around_unix_epoch(spark):
    epoch = datetime(1970, 1, 1)
    width = timedelta(minutes=5)
    bucket_diff = times.time_bucket("b", width) - times.time_bucket("a", width)
    cases = [
        (epoch - times.ONE_MICROSECOND, epoch, 1),
        (epoch, epoch + width - times.ONE_MICROSECOND, 0),
    ]
    check(spark, "a timestamp_ntz, b timestamp_ntz", bucket_diff, cases)
    with pytest.raises(ValueError):
        times.time_bucket("a", timedelta(milliseconds=1500))


def test_haversine(spark):
    cases = [
        (3.139, 101.6869, 52.3676, 4.9041, 10190.04),
        (0.0, 179.5, 0.0, -179.5, 111.195),
        (10.0, 20.0, -10.0, -160.0, 20015.087),
        (100.0, 0.0, 80.0, 180.0, 0.0),
        (None, 0.0, 0.0, 0.0, None),
        (0.0, NAN, 0.0, 0.0, None),
        (0.0, 0.0, INF, 0.0, None),
    ]
    check(
        spark,
        "a double, b double, c double, d double",
        geo.haversine_km(*"abcd"),
        cases,
    )


def test_speed_is_finite_for_simultaneous_logins(spark):
    cases = [(0.2, 0.0, 2000.0), (100.0, 1.0, 99.99), (None, 1.0, None)]
    check(spark, "km double, hours double", geo.travel_speed_kmh("km", "hours"), cases)


def test_impossible_speed_excludes_threshold_nan_and_null(spark):
    cases = [(1000.0, False), (1000.001, True), (NAN, False), (None, False)]
    check(spark, "speed double", predicates.is_impossible_speed("speed"), cases)


def test_ipv4_to_long_only_accepts_canonical_dotted_decimal(spark):
    invalid = [
        "1.2.3",
        "1.2.3.4.5",
        "01.2.3.4",
        "1.2.3.256",
        " 1.2.3.4",
        "1.2.3.4\n",
        "::1",
        None,
    ]
    cases = [("0.0.0.0", 0), ("1.2.3.4", 16909060), ("255.255.255.255", 2**32 - 1)]
    check(
        spark,
        "ip string",
        network.ipv4_to_long("ip"),
        cases + [(ip, None) for ip in invalid],
    )


def test_to_money_rounds_to_cents_and_defaults_to_zero(spark):
    cases = [
        (1.236, Decimal("1.24")),
        (-0.1, Decimal("-0.10")),
        (NAN, 0),
        (-INF, 0),
        (None, 0),
    ]
    check(spark, "amount double", numbers.to_money("amount"), cases)


def test_robust_z_score_guards_against_zero_or_null_mad(spark):
    score = robust.robust_z_score("size", "median", robust.guard_mad("mad"))
    cases = [
        (850e6, 14e6, 2e6, 281.941),
        (5e9, 15e6, 0.0, 3.362),
        (0.0, 1e9, None, -0.6745),
    ]
    check(spark, "size double, median double, mad double", score, cases)


def test_out_of_hours_and_off_shift_predicates(spark):
    hour_cols = ("hour", "start", "end")
    flags = F.array(
        predicates.is_out_of_hours(*hour_cols), predicates.is_off_shift(*hour_cols)
    )
    cases = [
        (8, 9, 17, [True, True]),
        (9, 9, 17, [False, False]),
        (17, 9, 17, [True, True]),
        (23, 22, 6, [True, False]),
        (6, 22, 6, [True, True]),
        (20, None, 17, [True, False]),
        (None, 9, 17, [False, False]),
    ]
    check(spark, "hour int, start int, end int", flags, cases)


def test_splits_valid_csv_records_into_fields(spark):
    fields = F.when(text.is_valid_csv_record("line"), text.split_fields("line"))
    cases = [
        ('a,"b,""c""", d ,\\', ["a", 'b,"c"', " d ", "\\"]),
        (',"",None', [None, None, "None"]),
        ('"two\nlines"', ["two\nlines"]),
        ('"' + '""x' * 50_000 + '"', ['"x' * 50_000]),
        ("", [None]),
        ('"open', None),
        ("two\nrecords", None),
        ('a"b', None),
        ('"a"b', None),
    ]
    check(spark, "line string", fields, cases)


def test_strict_timestamp_parsing(spark):
    valid = [
        ("2026-01-02", datetime(2026, 1, 2)),
        ("2026-03-08T02:30:00.5", datetime(2026, 3, 8, 2, 30, 0, 500_000)),
    ]
    invalid = [
        "2026-02-30",
        "2026-1-2",
        "2026-01-02 24:00:00",
        "2026-01-02 10:00:00Z",
        " 2026-01-02",
    ]
    check(
        spark,
        "t string",
        text.try_timestamp("t"),
        valid + [(value, None) for value in invalid],
    )


def test_strict_number_parsing(spark):
    decimals = [
        ("5.", 5.0),
        ("-.5e1", -5.0),
        ("nan", None),
        ("1f", None),
        (".", None),
        (" 1", None),
    ]
    check(spark, "t string", text.try_decimal("t"), decimals)
    integers = [
        ("+07", 7),
        (str(-(2**63)), -(2**63)),
        (str(2**63), None),
        ("1.0", None),
    ]
    check(spark, "t string", text.try_integer("t"), integers)
    check(
        spark,
        "t string",
        text.try_shift_hour("t"),
        [("09", 9), ("24", 24), ("25", None), ("+1", None)],
    )


def test_fingerprints_match_only_for_equal_rows(spark):
    schema = "x double, a string, b string, t timestamp_ntz"
    timestamp = datetime(2025, 1, 1)
    equal_pairs = [(0.0, "a"), (-0.0, "a"), (NAN, "a"), (-NAN, "a")]
    distinct = [
        (None, "a"),
        (None, None, "a"),
        (None, "", "a"),
        (None, "a", None, timestamp),
    ]
    rows = [
        *equal_pairs,
        *distinct,
        (None, "a", None, timestamp + times.ONE_MICROSECOND),
    ]
    digests = create_df(spark, schema, rows).select(
        text.fingerprint(StructType.fromDDL(schema))
    )
    assert len(set(collect_rows(digests))) == len(rows) - 2
