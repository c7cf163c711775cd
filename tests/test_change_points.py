"""Tests for CUSUM detection of sustained leaks that a median baseline misses, at any history length."""

import math
import random
from itertools import accumulate
from statistics import geometric_mean

import pytest
from pyspark.sql import functions as F

from tellsign.insiders.change_points import compute_cusum_scores, detect_upward_shifts
from tellsign.insiders.detection import detect_slow_leak
from tellsign.operators.scans import Scan, running_max, lowest, total
from tellsign.sources.limits import OtherLimitsError
from tellsign.sources.replay import read_directory_stream
from tellsign.streaming.change_points import RUNS, ChangePointAlerts
from tests.support import assert_rows, at, create_df, get_physical_plan, write_rows


def make_downloads(employee: str, sizes: list[int]) -> list[tuple]:
    return [
        (at(days=day), employee, "crm", "Download", size)
        for day, size in enumerate(sizes)
    ]


def test_detects_sustained_leak_that_dominates_the_median(spark):
    normal_sizes = [10**7 + n for n in range(8)]
    sizes = [*normal_sizes, *[850_000_000] * 20, *normal_sizes]
    ignored_rows = [
        (None, "E", "crm", "Export", 10**12),
        (at(), "E", "crm", "View", 10**12),
    ]
    rows = [*make_downloads("E", sizes), *make_downloads("E", [0, -1]), *ignored_rows]
    accesses_df = create_df(
        spark, "access_logs", [*rows, *make_downloads("steady", [850_000_000] * 36)]
    )
    assert (
        detect_slow_leak(accesses_df.dropna())
        .filter("flagged_threat <> 'None'")
        .isEmpty()
    )
    baseline = geometric_mean(sizes)
    increment = math.log(850_000_000 / baseline) - 0.5
    assert 3 * increment < 5 < 4 * increment
    expected_shift = (
        "E",
        at(days=8),
        at(days=11),
        at(days=27),
        baseline,
        20 * increment,
        20,
        17 * 10**9,
    )
    assert_rows(detect_upward_shifts(accesses_df), [expected_shift])


def test_partitioned_cusum_scores_match_sequential_recurrence(large_spark):
    rng = random.Random(4)
    sizes = [
        int(rng.lognormvariate(19 if day // 150 % 4 == 1 else 16, 1))
        for day in range(2000)
    ]
    baseline = geometric_mean(sizes)
    score = 0.0
    expected = []
    for day, size in enumerate(sizes):
        score = max(0.0, score + math.log(size / baseline) - 0.5)
        expected.append((at(days=day), score))
    scores_df = compute_cusum_scores(
        create_df(large_spark, "access_logs", make_downloads("E", sizes))
    )
    assert "_piece" in get_physical_plan(scores_df)
    assert_rows(scores_df.select("timestamp", "score"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_chained_running_aggregates_carry_across_partition_boundaries(
    large_spark, keys
):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, None, "a", str(n)]), n, rng.randint(-9, 9))
        for n in range(900)
    ]
    scan = Scan.of(
        create_df(large_spark, "key string, n int, value int", rows), keys, ["n"]
    )
    scan = scan.add({"sum": total("value"), "earlier": total("value").before()})
    scan = scan.add({"low": lowest("sum"), "high": running_max(F.col("sum")).before()})
    expected = []
    for key in {row[0] for row in rows} if keys else [None]:
        group = [row for row in rows if not keys or row[0] == key]
        sums = list(accumulate(value for *_, value in group))
        expected += [
            (
                *row,
                sums[n],
                sums[n] - row[2],
                min(sums[: n + 1]),
                max(sums[:n], default=None),
            )
            for n, row in enumerate(group)
        ]
    assert scan.cuts.count > 10
    assert_rows(scan.rows, expected)


def reference_shifts(transfers: list[tuple], baseline: float) -> list[tuple]:
    """Compute the expected shifts for employee E by processing transfers sequentially."""
    score, runs = 0.0, [[]]
    for timestamp, *_, size in sorted(row for row in transfers if row[1] == "E"):
        if score := max(0.0, score + math.log(size / baseline) - 0.5):
            runs[-1].append((score, timestamp, size))
        else:
            runs.append([])
    shifts = []
    for scores, timestamps, sizes in (
        zip(*run) for run in runs if run and max(run)[0] > 5
    ):
        count = scores.index(max(scores)) + 1
        alarm_at = next(
            timestamp for score, timestamp in zip(scores, timestamps) if score > 5
        )
        shift_times = timestamps[0], alarm_at, timestamps[count - 1]
        shifts.append(
            ("E", *shift_times, baseline, max(scores), count, sum(sizes[:count]))
        )
    return shifts


def live_shifts(spark, base_dir, **settings) -> ChangePointAlerts:
    baselines_df = create_df(
        spark, "employee_id string, mean_log double", [("E", math.log(1e6))]
    )
    return ChangePointAlerts(spark, str(base_dir / "job"), baselines_df, **settings)


def process_batch(
    job: ChangePointAlerts, base_dir, batch_id: int, rows: list[tuple]
) -> None:
    write_rows(
        base_dir / "feed" / f"{batch_id}.parquet",
        "access_logs",
        rows,
        modified=batch_id,
    )
    job.catch_up(
        read_directory_stream(job.spark, str(base_dir / "feed"), "access_logs")
    )


def test_streaming_shifts_match_reference_with_late_tied_and_duplicate_rows(
    large_spark, tmp_path
):
    rng, all_rows = random.Random(9), []
    for batch_id, days in enumerate([range(60), range(35, 90)]):
        rows = [
            (
                at(days=rng.choice(days)),
                employee,
                "crm",
                "Export",
                10 ** rng.randint(4, 8),
            )
            for employee in ["E"] * 200 + ["no baseline"] * 20
        ]
        process_batch(
            job := live_shifts(large_spark, tmp_path), tmp_path, batch_id, rows
        )
        all_rows += rows
        assert len(expected := reference_shifts(all_rows, 1e6)) > 3
        assert_rows(job.shifts(), expected)


def test_open_run_alerts_in_later_batch_and_late_transfer_retracts_alert(
    spark, tmp_path
):
    job = live_shifts(spark, tmp_path)
    rows = make_downloads("E", [10**7, 1] * 30 + [10**8] * 2)
    process_batch(job, tmp_path, 0, rows[:-1])
    assert_rows(job.shifts(), [])
    process_batch(job, tmp_path, 1, rows[-1:])
    assert_rows(
        job.shifts().select("started", "alarm_at"), [(at(days=60), at(days=61))]
    )
    assert job.store.written_by("batch-1", RUNS).count() == 1
    process_batch(job, tmp_path, 2, [(at(days=60.5), "E", "crm", "Export", 1)])
    assert_rows(job.shifts(), [])
    with pytest.raises(OtherLimitsError, match="alarm"):
        process_batch(live_shifts(spark, tmp_path, alarm=3.0), tmp_path, 3, [])
