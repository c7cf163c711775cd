"""Tests for min-cost flow transfer planning and the files produced by resharding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellsign.llm.flow import FlowNetwork
from tellsign.llm.jobs import rebalance_shards
from tellsign.llm.sharding import open_shards, reshard, write_shards
from tellsign.llm.transfers import Transfer, plan_transfers
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow from each source (row) to each target (column), with all pairs connected."""
    network = FlowNetwork()
    edges = np.zeros_like(cost)
    for row, amount in enumerate(supply):
        network.connect("from", ("row", row), amount)
    for column, amount in enumerate(capacity):
        network.connect(("column", column), "to", amount)
    for (row, column), unit_cost in np.ndenumerate(cost):
        edges[row, column] = network.connect(
            ("row", row), ("column", column), supply[row], unit_cost
        )
    assert network.send("from", "to") == supply.sum()
    return np.vectorize(network.flow)(edges)


def assert_contiguous_slots(corpus) -> None:
    shard_slots = sorted(collect_rows(corpus.rows().select("shard", "slot")))
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def assert_within_capacity(plan: list[Transfer], sizes: dict, capacities: dict) -> None:
    sent, received = Counter(), Counter()
    for source, target, size in plan:
        assert size > 0
        sent[source] += size
        received[target] += size
    assert sent == Counter(sizes) and received <= Counter(capacities)


@pytest.mark.parametrize("seed", range(30))
def test_flow_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    sources = rng.choices(range(3), k=5)
    targets = rng.choices(range(4), k=6)
    cost = np.array([rng.choices(range(6), k=4) for _ in range(3)])
    supply = np.bincount(sources, minlength=3)
    capacity = np.bincount(targets, minlength=4)
    flow = min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * cost).sum() == min(
        cost[sources, assignment].sum() for assignment in permutations(targets, 5)
    )


def test_plan_moves_only_excess_and_prefers_cheap_routes():
    def cost(source: int, target: int) -> int:
        return 1 if source % 2 == target % 2 else 5

    plan = plan_transfers({0: 100, 1: 100}, {0: 60, 1: 60, 3: 40, 4: 40}, cost)
    assert plan == [
        Transfer(0, 0, 60),
        Transfer(0, 4, 40),
        Transfer(1, 1, 60),
        Transfer(1, 3, 40),
    ]
    with pytest.raises(ValueError, match="room for 99"):
        plan_transfers({0: 100}, {0: 99})
    with pytest.raises(ValueError, match="whole number"):
        plan_transfers({0: 100}, {1: 100}, lambda source, target: 0.1)
    assert plan_transfers({}, {}) == []


def test_site_level_plan_cost_matches_shard_level_min_cost_flow():
    rng = random.Random(0)
    for _ in range(300):
        sizes = rng.choices(range(20), k=7)
        capacities = rng.choices(range(20), k=9)
        capacities[rng.randrange(9)] += max(sum(sizes) - sum(capacities), 0)
        site_costs = np.array([rng.choices(range(1, 12), k=3) for _ in range(3)])
        cost = np.tile(site_costs, (3, 3))[:7] * (1 - np.eye(7, 9, dtype=int))
        size_by_shard = dict(enumerate(sizes))
        capacity_by_shard = dict(enumerate(capacities))
        plan = plan_transfers(
            size_by_shard,
            capacity_by_shard,
            site_costs.item,
            site_of=lambda shard: shard % 3,
        )
        assert_within_capacity(plan, size_by_shard, capacity_by_shard)
        min_cost = (
            min_cost_flow(np.array(sizes), np.array(capacities), cost) * cost
        ).sum()
        assert (
            sum(size * cost[source, target] for source, target, size in plan)
            == min_cost
        )


def test_plan_for_50k_shards_moves_only_excess():
    rng = random.Random(0)
    sizes = {shard: rng.randrange(10**9, 3 * 10**9) for shard in range(50_000)}
    capacities = dict.fromkeys(range(60_000), sum(sizes.values()) // 60_000 + 1)
    plan = plan_transfers(sizes, capacities)
    assert_within_capacity(plan, sizes, capacities)
    moved_sizes = [size for source, target, size in plan if source != target]
    assert sum(moved_sizes) == (Counter(sizes) - Counter(capacities)).total()
    assert len(moved_sizes) < len(capacities)


def test_adding_shard_minimizes_data_movement_and_reuses_files(spark, tmp_path):
    rows = [(n, generate_text(n % 900, 20 + n % 900 % 40)) for n in range(1200)]
    original = write_shards(documents(spark, rows), str(tmp_path / "old one"), 3)
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(tmp_path).rglob("*.parquet")
    }
    resharded = reshard(
        original, str(tmp_path / "new"), capacities := original.even_capacities(4)
    )

    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes
    assert len(set(original.files) & set(resharded.files)) > len(original.files) / 2
    assert open_shards(spark, str(tmp_path / "new")).files == resharded.files
    assert all(
        abs(size / capacities[0] - 1) < 0.02 for size in resharded.sizes().values()
    )
    assert_rows(resharded.rows().select("doc_id", "text"), rows)
    assert_contiguous_slots(resharded)

    original_shards = dict(collect_rows(original.rows().select("doc_id", "shard")))
    resharded_rows = collect_rows(
        resharded.rows().select("doc_id", "shard", "size", "text")
    )
    moved_bytes = sum(
        size
        for doc_id, shard, size, _ in resharded_rows
        if shard != original_shards[doc_id]
    )
    excess_bytes = sum(
        max(size - capacities[shard], 0) for shard, size in original.sizes().items()
    )
    assert moved_bytes < 1.02 * excess_bytes
    shards_by_text = defaultdict(set)
    for _, shard, _, text in resharded_rows:
        shards_by_text[text].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_splits_skewed_group_and_supports_removing_shard(spark, tmp_path):
    rows = [(n, generate_text(n if n % 2 else 0, 30)) for n in range(800)]
    original = write_shards(documents(spark, rows), str(tmp_path / "old"), 3)
    total = original.sizes().total()
    assert max(file.size for file in original.files) < total / 10
    resharded = reshard(
        original, str(tmp_path / "new"), {0: total // 4, 2: total - total // 4}
    )
    assert (
        resharded.sizes().keys() == {0, 2}
        and abs(resharded.sizes()[0] / total - 0.25) < 0.01
    )


def test_rebalance_job_keeps_multi_file_group_in_one_shard(spark, tmp_path):
    rows = [(n, generate_text(n if n % 12 else 0, 30)) for n in range(1200)] + [
        (None, None)
    ]
    original = write_shards(
        documents(spark, rows), str(tmp_path / "old"), 3, file_bytes=5000
    )
    assert sum(bool(file.group) for file in original.files) > 2
    assignments = collect_rows(rebalance_shards(original, str(tmp_path / "new"), 4))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    sizes = Counter()
    shards_by_checksum = defaultdict(set)
    for _, size, checksum, _, shard, *_ in assignments:
        sizes[shard] += size
        shards_by_checksum[checksum].add(shard)
    assert {len(shards) for shards in shards_by_checksum.values()} == {1}
    assert len(sizes) == 4 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_slot_assignment_is_independent_of_input_order(spark, tmp_path):
    def assign_slots(docs, name: str) -> list[tuple]:
        original = write_shards(docs, str(tmp_path / name / "old"), 2)
        resharded = reshard(
            original, str(tmp_path / name / "new"), original.even_capacities(3)
        )
        return sorted(collect_rows(resharded.rows().select("doc_id", "shard", "slot")))

    rows = [(n, generate_text(n % 250, 10)) for n in range(300)]
    reordered_df = documents(spark, rows[::-1]).repartition(5)
    assert assign_slots(documents(spark, rows), "first") == assign_slots(
        reordered_df, "second"
    )


def test_preserves_edge_case_rows_and_their_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    docs = docs.withColumns(
        dict.fromkeys(["Shard", "slot", "size", "_metadata"], F.lit("own"))
    )
    original = write_shards(docs, str(tmp_path / "old"), 2)
    resharded = reshard(original, str(tmp_path / "new"), original.even_capacities(3))
    expected = [
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(resharded.rows().select("doc_id", "text", "size"), expected)
    assert set(CONFLICTING_COLUMNS) < set(resharded.rows().columns)
    assert_contiguous_slots(resharded)


def test_empty_input_writes_no_files(spark, tmp_path):
    original = write_shards(documents(spark, []), str(tmp_path / "old"), 2)
    resharded = reshard(original, str(tmp_path / "new"), original.even_capacities(3))
    assert not resharded.files and resharded.rows().isEmpty()
