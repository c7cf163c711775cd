"""Skew-aware operators return exact results and spread hot keys evenly across tasks."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellsign.functions.logic import nulls_last
from tellsign.operators import slices
from tellsign.operators.groups import with_group_totals
from tellsign.operators.joins import lookup_join, bloom_lookup_join
from tellsign.operators.ordered import (
    sort_with_totals,
    with_lag_columns,
    with_running_total,
)
from tellsign.operators.quantiles import (
    quantiles,
    compute_robust_baselines,
    compute_trailing_baselines,
)
from tellsign.operators.slices import PIECE, compute_group_boundaries
from tests.support import NAN, assert_rows, create_df, get_physical_plan, collect_rows

TEST_SCHEMA = "id bigint, key string, value double"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return rows with three hot keys (one null, one with many tied values) and many rare keys."""
    rng = random.Random(3)
    value_generators = {
        "hot": lambda: round(rng.lognormvariate(3, 1), 1),
        None: lambda: rng.choice([-1, 1]) * (1000.0 + rng.randrange(50)),
        "tied": lambda: 7.0 if rng.random() < 0.45 else float(rng.randrange(100)),
    }
    keys = [
        rng.choice(["hot", "hot", None, "tied", f"k{rng.randrange(150)}"])
        for _ in range(3000)
    ]
    return [
        (
            index,
            key,
            None if rng.random() < 0.05 else value_generators.get(key, rng.random)(),
        )
        for index, key in enumerate(keys)
    ]


def group_rows_by_key(rows: list[tuple]) -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is None, row[2], row[0])):
        groups[row[1]].append(row)
    return groups


def valid_values_by_key(rows: list[tuple]) -> dict[str | None, list[float]]:
    groups = group_rows_by_key([row for row in rows if row[2] is not None])
    return {key: [row[2] for row in group_rows] for key, group_rows in groups.items()}


def reference_baseline(values: list[float]) -> tuple:
    median_value = median(values)
    return (
        len(values),
        median_value,
        median(abs(value - median_value) for value in values),
    )


def create_skewed_df(spark, rows: int = 600_000):
    is_hot = F.col("id") % 3 == 0
    return spark.range(0, rows, 1, 16).select(
        "id", F.when(is_hot, -1).otherwise(F.col("id")).alias("key")
    )


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_rows(
            df.groupBy(F.spark_partition_id()).agg(F.count("result"))
        )
    ]
    return max(sizes) / sum(sizes)


def session_with_task_row_limit(spark, rows: int):
    session = spark.newSession()
    session.conf.set(slices.MIN_ROWS_SETTING, "1")
    session.conf.set("spark.tellsign.taskRows", str(rows))
    return session


def test_hot_key_detection_scans_once_and_leaves_nothing_cached(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = create_skewed_df(spark)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    assert compute_group_boundaries(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"]
    ).count
    assert rows_read.value == df.count() and set(get_cached_rdds()) <= cached_before


def test_large_table_increases_slice_size_not_slice_count(spark):
    df = create_skewed_df(spark, rows=12_000_000)
    total_slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert compute_group_boundaries(df, ["key"], ["id"]).count == pytest.approx(
        total_slices / 3, abs=3
    )


def test_sample_size_is_bounded_and_selective_filter_triggers_resampling(
    large_spark, tmp_path, monkeypatch
):
    sample_sizes = []
    original_sample_points = slices._sample_points

    def sample_points_spy(*args):
        sample_sizes.append((sample := original_sample_points(*args)).count())
        return sample

    monkeypatch.setattr(slices, "_sample_points", sample_points_spy)
    for num_rows in (200_000, 2_000_000):
        path = str(tmp_path / str(num_rows))
        create_skewed_df(large_spark, num_rows).withColumn(
            "noise", F.rand(0)
        ).write.parquet(path)
        parquet_df = large_spark.read.parquet(path)
        assert compute_group_boundaries(
            parquet_df, ["key"], ["id"]
        ).count == pytest.approx(32 / 3, abs=3)
    assert len(sample_sizes) == 2 and sample_sizes[1] < 1.2 * sample_sizes[0]
    assert (
        compute_group_boundaries(parquet_df.filter("id < 3000"), ["key"], ["id"]).count
        > 7
        and len(sample_sizes) == 4
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_group_totals_over_multiple_key_hierarchies(spark, skewed, broadcast_limit):
    session = spark.newSession()
    session.conf.set(slices.MIN_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [(n, key, n % 7 or None, n // 3 if n % 3 else -1) for n, key, _ in skewed]
    df = create_df(session, "id long, key string, part int, other int", rows)
    key_funcs = [lambda row: row[1], lambda row: row[1:3], lambda row: row[3]]
    counters = [Counter(map(key_func, rows)) for key_func in key_funcs]
    totals_df = with_group_totals(
        df, [("key", "part"), ("other",)], {"rows": F.lit(1)}, "id"
    )
    assert_rows(
        totals_df.select(*df.columns, "key_rows", "part_rows", "other_rows"),
        [
            (
                *row,
                *(
                    counter[key_func(row)]
                    for key_func, counter in zip(key_funcs, counters)
                ),
            )
            for row in rows
        ],
    )


def test_large_table_increases_sort_task_count_not_task_size(spark):
    session = session_with_task_row_limit(spark, 1000)
    num_rows = 4000 * spark.sparkContext.defaultParallelism
    df = create_skewed_df(session, num_rows).withColumn("part", F.col("id") % 5)
    totals_df = with_group_totals(df, [("key", "part")], {"rows": F.lit(1)}, "id")
    sorted_twice = totals_df.withColumn(
        "result", F.when(F.col("key_rows") >= F.col("part_rows"), 1)
    )
    assert max_partition_fraction(sorted_twice) * num_rows < 1000
    lagged_df = with_lag_columns(df, ["key"], ["id"], {"before": "id"})
    sorted_once = lagged_df.withColumn(
        "result", F.when(F.zeroifnull("before") <= F.col("id"), 1)
    )
    assert max_partition_fraction(sorted_once) * num_rows < 6000


def test_running_total_sizes_partitions_for_downstream_sorts(spark):
    session = session_with_task_row_limit(spark, 1000)
    num_rows = 1000 * spark.sparkContext.defaultParallelism
    df = create_skewed_df(session, num_rows)
    numbered_df = with_running_total(df, ["key"], ["id"], "place", F.lit(1), sorts=3)
    actual = collect_rows(numbered_df.select("id", "place", F.spark_partition_id()))
    expected = [(n, 1 if n % 3 else n // 3 + 1) for n in range(num_rows)]
    assert sorted(row[:2] for row in actual) == expected
    assert len({partition_id for _, _, partition_id in actual}) >= 3 * num_rows // 1000


def test_splits_only_hot_key_into_balanced_slices(spark):
    df = create_skewed_df(spark)
    boundaries = compute_group_boundaries(df, ["key"], ["id"])
    slice_sizes = collect_rows(
        boundaries.place(df.filter(boundaries.is_cut)).groupBy("key", PIECE).count()
    )
    assert {key for key, _, _ in slice_sizes} == {-1}
    assert max(size for _, _, size in slice_sizes) < 45_000


def test_hot_key_is_spread_across_partitions(large_spark):
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = create_skewed_df(session)
    lookup_df = session.range(-1, 600_000).select(
        F.col("id").alias("key"), F.lit(1).alias("result")
    )
    assert max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(lookup_join(df.drop("id"), lookup_df, ["key"])) < 0.17
    assert (
        max_partition_fraction(
            with_lag_columns(df, ["key"], ["id"], {"result": "id"}).fillna(0)
        )
        < 0.17
    )
    assert (
        max_partition_fraction(
            with_running_total(df, ["key"], ["id"], "result", F.lit(1))
        )
        < 0.17
    )
    assert (
        max_partition_fraction(
            sort_with_totals(df, ["key", "id"], {"result": F.lit(1)})
        )
        < 0.17
    )


def test_lag_columns(any_spark, skewed):
    order_by = [*nulls_last("value"), "id"]
    lag_columns = {"prior_id": "id", "prior_value": "value"}
    expected = [
        (*row, prev_row[0], prev_row[2])
        for group_rows in group_rows_by_key(skewed).values()
        for prev_row, row in zip([(None,) * 3, *group_rows], group_rows)
    ]
    assert_rows(
        with_lag_columns(
            create_df(any_spark, TEST_SCHEMA, skewed), ["key"], order_by, lag_columns
        ),
        expected,
    )


def test_lag_preserves_special_values_across_slice_boundaries(large_spark):
    values = [
        NAN,
        None,
        float("inf"),
        -float("inf"),
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
    ] * 3
    rows = [(index, '"\\\n🦉', value) for index, value in enumerate(values)]
    lagged_df = with_lag_columns(
        create_df(large_spark, TEST_SCHEMA, rows), ["key"], ["id"], {"prior": "value"}
    )
    actual = [
        repr(prior)
        for _, prior in sorted(collect_rows(lagged_df.select("id", "prior")))
    ]
    assert actual == [repr(value) for value in [None, *values[:-1]]]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_lag_preserves_extreme_timestamps_across_slice_boundaries(large_spark, kind):
    # Start before year 1 and step by about 900 years, using an odd number of microseconds.
    micros = (F.col("id") - 4) * 28_401_234_567_890_123
    df = large_spark.range(20).select(
        "id", F.timestamp_micros(micros).cast(kind).alias("moment")
    )
    lagged_df = with_lag_columns(df, [], ["moment"], {"prior": "moment"})
    actual = sorted(
        collect_rows(lagged_df.selectExpr("id", "string(moment)", "string(prior)"))
    )
    assert [prior for _, _, prior in actual] == [None] + [
        timestamp for _, timestamp, _ in actual[:-1]
    ]


def test_running_totals(any_spark, skewed):
    df = create_df(any_spark, TEST_SCHEMA, skewed)
    expected = [
        (*row, total)
        for group_rows in group_rows_by_key(skewed).values()
        for row, total in zip(group_rows, accumulate(row[0] for row in group_rows))
    ]
    order_by = [*nulls_last("value"), "id"]
    assert_rows(
        with_running_total(df, ["key"], order_by, "total", F.col("id")), expected
    )


def test_sort_with_totals_returns_ordered_rows_with_row_numbers(large_spark, skewed):
    numbered_df = sort_with_totals(
        create_df(large_spark, TEST_SCHEMA, skewed),
        [*nulls_last("value"), "id"],
        {"place": F.lit(1)},
        keys=["key"],
        group_totals={"place_in_group": F.lit(1)},
    )
    groups = sorted(group_rows_by_key(skewed).items(), key=lambda group: group[0] or "")
    ranked_rows = [
        (row, rank)
        for _, group_rows in groups
        for rank, row in enumerate(group_rows, 1)
    ]
    assert collect_rows(numbered_df) == [
        (*row, row_number, rank)
        for row_number, (row, rank) in enumerate(ranked_rows, 1)
    ]


def test_median_and_median_absolute_deviation(any_spark, skewed):
    expected = [
        (key, *reference_baseline(values))
        for key, values in valid_values_by_key(skewed).items()
    ]
    assert_rows(
        compute_robust_baselines(
            create_df(any_spark, TEST_SCHEMA, skewed), ["key"], "value"
        ),
        expected,
    )


def test_interpolated_quantiles(any_spark, skewed):
    fractions = [0.0, 0.25, 0.5, 0.99, 1.0]
    expected = [
        (key, fraction, float(np.quantile(values, fraction)), len(values))
        for key, values in valid_values_by_key(skewed).items()
        for fraction in fractions
    ]
    assert_rows(
        quantiles(
            create_df(any_spark, TEST_SCHEMA, skewed), ["key"], "value", fractions
        ),
        expected,
    )


def test_discrete_quantiles_without_grouping_keys(any_spark, skewed):
    values = sorted(row[2] for row in skewed if row[2] is not None)
    expected = [
        (n / 5, values[math.ceil(len(values) * n / 5) - 1], len(values))
        for n in (1, 3, 5)
    ]
    quantiles_df = quantiles(
        create_df(any_spark, TEST_SCHEMA, skewed),
        [],
        "value",
        [0.2, 0.6, 1.0],
        interpolate=False,
    )
    assert_rows(quantiles_df, expected)


def test_trailing_baselines(any_spark, skewed):
    dated_rows = [
        (key, date(2025, 1, 1) + timedelta(index % 40), value, index % 7 == 0)
        for index, key, value in skewed
        if key is not None and value is not None
    ]
    expected = []
    for key, as_of in {
        (key, day) for key, day, _, needs_baseline in dated_rows if needs_baseline
    }:
        window_values = [
            row[2]
            for row in dated_rows
            if row[0] == key and 1 <= (as_of - row[1]).days <= 10
        ]
        if window_values:
            expected.append((key, as_of, *reference_baseline(window_values)))
    df = create_df(
        any_spark, "key string, day date, value double, wanted boolean", dated_rows
    )
    assert_rows(
        compute_trailing_baselines(
            df, ["key"], "value", F.col("day"), F.col("wanted"), 10
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(large_spark, skewed, how):
    df = create_df(large_spark, TEST_SCHEMA, skewed).select("key", "id")
    lookup_df = create_df(
        large_spark,
        "key string, fact int",
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)],
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows(salted_df, collect_rows(df.join(lookup_df, "key", how)))


def test_bloom_lookup_join_matches_plain_join(any_spark):
    df = create_df(
        any_spark, "id long, key long", [(n, n // 2 or None) for n in range(2000)]
    )
    lookup_rows = [
        (None, "none"),
        (10, "again"),
        *[(key, "fact") for key in range(10, 1200, 10)],
    ]
    lookup_df = create_df(any_spark, "key int, fact string", lookup_rows)
    expected_df = df.join(lookup_df, "key", "left").select("id", "key", "fact")
    assert_rows(bloom_lookup_join(df, lookup_df, "key"), collect_rows(expected_df))


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    df = spark.range(1000).toDF("key")
    assert "Broadcast" in get_physical_plan(
        lookup_join(df, spark.range(1000).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, spark.range(10**9).toDF("key"), ["key"])
    )
    with pytest.raises(ValueError):
        lookup_join(df, df, ["key"], "full")
