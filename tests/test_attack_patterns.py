"""Tests for lookalike user ID detection and login period estimation on synthetic logins."""

import random
from functools import cache
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
from tellsign.logins.lookalikes import find_lookalike_targets
from tellsign.logins.rhythms import estimate_login_periods
from tellsign.operators.similarity import edit_distance_join
from tests.support import assert_rows, at, create_df, get_physical_plan, collect_rows


def logins(spark, columns: str, rows: list[tuple]):
    records = [
        {"row_id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(rows)
    ]
    return create_df(spark, "auth_logs", records)


@cache
def distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, distance(one[1:], other) + 1, distance(one, other[1:]) + 1
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(large_spark, max_edits):
    words = [
        "".join(chars) for size in range(6) for chars in product("aé🦉", repeat=size)
    ]
    left, right = words[::2], words[::3]
    result_df = edit_distance_join(
        create_df(large_spark, "one string", list(zip([*left, "a" * 100_000]))),
        create_df(large_spark, "other string", list(zip(right))),
        max_edits,
    )
    pairs = [(*pair, distance(*pair)) for pair in product(left, right)]
    assert_rows(result_df, [pair for pair in pairs if pair[2] <= max_edits])
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_lookalikes_distinguish_owner_typos_from_attempts_from_unknown_ips(spark):
    rows = [
        ("maria", "home", "Success"),
        ("mario", "office", "Success"),
        ("mario", "far", "Failed"),
        ("mari", "home", "Failed"),
        *[("Maria", address, "Failed") for address in ("far", "far", "farther", None)],
        ("maria ", "far", "Failed"),
        ("marai", "far", "Failed"),
        ("marie", "far", "Locked"),
    ]
    assert_rows(
        find_lookalike_targets(logins(spark, "user_id ip_address login_status", rows)),
        [
            ("mari", "maria", 1, "spelling", 1, 1, 0),
            ("mari", "mario", 1, "spelling", 1, 1, 1),
            ("Maria", "maria", 1, "case", 4, 2, 4),
            ("maria ", "maria", 1, "spacing", 1, 1, 1),
        ],
    )


def test_period_estimation_handles_jitter_pauses_and_boundary_values(spark):
    rng = random.Random(9)
    gaps_by_ip = {
        "script": [
            600 * rng.uniform(0.96, 1.04) if n % 10 else 9e4 + n for n in range(200)
        ],
        "human": [rng.expovariate(1 / 600) for _ in range(200)],
        "edge": [
            89.999999,
            90,
            100,
            110,
            110.000001,
            *[10.0**6 * 2**n for n in range(10)],
        ],
        "quiet": [60] * 14 + [0] * 5,
    }
    rows = [
        (ip, at(seconds=s))
        for ip, gaps in gaps_by_ip.items()
        for s in accumulate(gaps, initial=0)
    ]
    result_df = estimate_login_periods(logins(spark, "ip_address timestamp", rows))
    stats_by_ip = {ip: stats for ip, *stats in collect_rows(result_df)}
    assert stats_by_ip["script"] == [201, pytest.approx(600, rel=0.05), 180, 0.9, True]
    assert stats_by_ip["edge"] == [16, 100.0, 3, 0.2, False]
    assert stats_by_ip["human"][3] < 0.2 and "quiet" not in stats_by_ip
