"""Tests for autocorrelation and for detecting periodic scripted logins in synthetic traffic."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tellsign.logins.beats import PeriodSearchConfig, detect_periodic_sources
from tellsign.logins.rhythms import estimate_login_periods
from tellsign.operators.autocorrelation import (
    correlogram,
    build_occupancy_bitmaps,
    find_peaks,
)
from tests.support import assert_rows, at, create_df, get_physical_plan

SECONDS_PER_DAY = 86_400
EVENTS_SCHEMA = "series string, cell long"
LAGS_SCHEMA = "series string, lag long, pairs long"


def logins(spark, offsets_by_source: dict[tuple[str, str], list[float]]):
    rows = [
        {"ip_address": address, "user_id": user, "timestamp": at(seconds=offset)}
        for (address, user), offsets in offsets_by_source.items()
        for offset in offsets
    ]
    return create_df(
        spark, "auth_logs", [{"row_id": n, **row} for n, row in enumerate(rows)]
    )


def generate_office_hour_times(rng: random.Random, count: int) -> list[float]:
    return [
        rng.randrange(14) * SECONDS_PER_DAY + rng.uniform(0, SECONDS_PER_DAY / 2)
        for _ in range(count)
    ]


def script(
    rng: random.Random, period: int, jitter: float, lasting: int = 14 * SECONDS_PER_DAY
) -> list[float]:
    offsets = [
        offset + rng.uniform(-jitter, jitter) for offset in range(0, lasting, period)
    ]
    return [offset for offset in offsets if rng.random() < 0.9]


@pytest.mark.parametrize("max_lag", [1, 64, 65, 200])
def test_correlogram_matches_brute_force_pair_counts(large_spark, max_lag):
    rng = random.Random(max_lag)
    series = {
        "sparse": rng.choices(range(-2000, 2000), k=150),
        "full": [*range(-70, 200)] * 2,
        "word edges": [-65, -64, -1, 0, 63, 64, 127, 128, 2**60, 2**60 + 1],
        "alone": [63],
    }
    rows = [(name, cell) for name, cells in series.items() for cell in cells]
    events_df = create_df(
        large_spark, EVENTS_SCHEMA, [*rows, (None, 1), (None, 2), ("alone", None)]
    )
    pair_counts = Counter(
        (name, later - earlier)
        for name, cells in series.items()
        for earlier, later in combinations(sorted(set(cells)), 2)
        if later - earlier <= max_lag
    )
    result_df = correlogram(
        build_occupancy_bitmaps(events_df, ["series"], F.col("cell")),
        ["series"],
        max_lag,
    )
    assert_rows(result_df, [(*key, count) for key, count in pair_counts.items()])


def test_correlogram_counts_pairs_across_chunks_of_long_series_without_join(spark):
    cells = sorted(random.Random(6).sample(range(-50_000, 50_000), 1500))
    events_df = create_df(spark, EVENTS_SCHEMA, [("long", cell) for cell in cells])
    pair_counts = Counter(later - earlier for earlier, later in combinations(cells, 2))
    result_df = correlogram(
        build_occupancy_bitmaps(events_df, ["series"], F.col("cell")), ["series"], 1447
    )
    assert "Join" not in get_physical_plan(result_df)
    assert_rows(
        result_df,
        [("long", lag, count) for lag, count in pair_counts.items() if lag <= 1447],
    )


def test_peak_baseline_uses_higher_flank_and_narrows_at_short_lags(spark):
    counts_by_series = {
        "step": {19: 2, 20: 9, 21: 4, 22: 3, 23: 2, 24: 1},
        "short": {1: 50, 2: 3, 4: 20, 8: 20},
    }
    rows = [
        (name, *entry)
        for name, lag_counts in counts_by_series.items()
        for entry in lag_counts.items()
    ]
    expected = [("step", 20, 15, 6.0), ("short", 4, 20, 9.0), ("short", 8, 20, 20.0)]
    assert_rows(
        find_peaks(create_df(spark, LAGS_SCHEMA, rows), ["series"], jitter=1, flank=3),
        [
            (*row, 2 * (math.sqrt(row[2] + 0.375) - math.sqrt(row[3] + 0.375)))
            for row in expected
        ],
    )


def test_detects_script_behind_shared_gateway_missed_by_gap_analysis(large_spark):
    rng = random.Random(4)
    bursts = [
        start + 3 * n
        for start in generate_office_hour_times(rng, 12)
        for n in range(300)
    ]
    logins_df = logins(
        large_spark,
        {
            ("gateway", "script"): script(rng, 1020, 25),
            ("gateway", "staff"): generate_office_hour_times(rng, 2500),
            ("clean gateway", "staff"): generate_office_hour_times(rng, 2500),
            ("nightly", "backup"): script(
                rng, SECONDS_PER_DAY, 20, lasting=60 * SECONDS_PER_DAY
            ),
            ("bursts", "victim"): bursts,
        },
    )
    assert (
        estimate_login_periods(logins_df)
        .filter("periodic AND ip_address = 'gateway'")
        .isEmpty()
    )
    period = F.when(F.col("periodic"), F.col("period_seconds"))
    assert_rows(
        detect_periodic_sources(logins_df).select("ip_address", period),
        [
            ("gateway", 1020),
            ("nightly", SECONDS_PER_DAY),
            ("clean gateway", None),
            ("bursts", None),
        ],
    )
    by_account_df = detect_periodic_sources(
        logins_df, keys=["ip_address", "user_id"]
    ).filter("periodic")
    assert_rows(
        by_account_df.select("user_id", "period_seconds"),
        [("script", 1020), ("backup", SECONDS_PER_DAY)],
    )


def test_smaller_time_bins_detect_short_period_and_skip_low_volume_sources(spark):
    fast_offsets = script(random.Random(5), 45, 2, lasting=7200)
    logins_df = logins(
        spark, {("fast", "a"): fast_offsets, ("quiet", "b"): fast_offsets[:15] * 3}
    )
    config = PeriodSearchConfig(
        cell=timedelta(seconds=5), longest=timedelta(minutes=10)
    )
    result_df = detect_periodic_sources(logins_df, config).select(
        "ip_address", "period_seconds", "periodic"
    )
    assert_rows(result_df, [("fast", 45, True)])


def test_rejects_invalid_max_lag_and_flank(spark):
    with pytest.raises(ValueError, match="longest lag"):
        correlogram(
            create_df(spark, "series string, word long, bits long", []), ["series"], 0
        )
    with pytest.raises(ValueError, match="flank"):
        find_peaks(create_df(spark, LAGS_SCHEMA, []), ["series"], jitter=1, flank=0)
