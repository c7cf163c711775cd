"""Match 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``d`` bits,
some segment starts a chain whose first ``j`` segments differ in at most ``j * d / m`` bits, for
every ``j`` (Qin and Xiao, 2018). A chain's prefix has such a small error budget that most of its
segments must match exactly, and those form the bucket key. Within a bucket the rest of the chain
prunes candidates, and the remaining pairs get the full Hamming distance check.

With the defaults a key has 32 bits, versus 16 for plain pigeonhole blocking, so unrelated
fingerprints rarely collide even among billions. No match is lost: oversized buckets are split
rather than truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.llm.rows import shuffle_partitions
from tellsign.llm.workers import prepare_workers
from tellsign.operators.joins import SkewAwareJoiner
from tellsign.operators.tables import record, union_all
from tellsign.sources.scratch import materialize

_BUCKET_KEYS = ["start", "mask", "key"]


@dataclass(frozen=True)
class PigeonringConfig:
    """Match threshold and search tuning parameters. Only ``max_distance`` affects results.

    Attributes:
        max_distance: Maximum Hamming distance at which two fingerprints match.
        segments: Number of segments in the ring.
        keyed_segments: Length of the chain prefix used for bucket keys. Larger values give longer
            keys, but more of them.
        max_bucket: Maximum bucket size. Larger buckets are split before any comparisons.
    """

    max_distance: int = 3
    segments: int = 8
    keyed_segments: int = 5
    max_bucket: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "the ring needs more segments than the distance, and at most 64"
            )
        if not 1 <= self.keyed_segments <= self.segments:
            raise ValueError("the head of a chain must lie within the ring")
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "buckets of up to 2 ** max_distance fingerprints cannot be divided"
            )

    def budget(self, length: int) -> int:
        """Return how many bits may differ in the first ``length`` segments of a chain."""
        return length * self.max_distance // self.segments

    def chain(self, start: int) -> list[int]:
        """Return the bit masks of all segments in ring order, beginning at ``start``."""
        boundaries = [
            1 << (64 * index // self.segments) for index in range(self.segments + 1)
        ]
        masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
        return masks[start:] + masks[:start]

    def key_masks(self, start: int) -> list[int]:
        """Return a mask of the bits that must match for each way a prefix can use its budget."""
        prefix = self.chain(start)[: self.keyed_segments]
        return [
            sum(prefix) - sum(prefix[index] for index in mismatched)
            for mismatched in combinations(range(len(prefix)), self.budget(len(prefix)))
            if all(
                num_errors <= self.budget(index + 1)
                for num_errors, index in enumerate(mismatched, 1)
            )
        ]

    def checks(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, budget)`` for each budget's longest chain, with one mask per start.

        The last check covers the entire ring and is the full Hamming distance check.
        """
        max_length_by_budget = {
            self.budget(length): length for length in range(1, self.segments + 1)
        }
        chains = [self.chain(start) for start in range(self.segments)]
        return [
            (np.array([sum(chain[:length]) for chain in chains], np.uint64), budget)
            for budget, length in max_length_by_budget.items()
        ]


def find_spanning_edges(
    fingerprints: DataFrame, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return ``source`` and ``target`` edges with the same connected components as the match graph.

    Each bucket emits at most one edge per member, regardless of how many of its pairs match.

    Args:
        fingerprints: A materialized table of distinct, non-null ``bits``.
    """
    key_specs = [
        record(start=start, mask=F.lit(_to_signed_int64(mask)).cast("long"))
        for start in range(ring.segments)
        for mask in ring.key_masks(start)
    ]
    # Each 8-byte fingerprint explodes into many rows, so file splits would give too few tasks.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "bits"
    )
    members = _with_bucket_key(
        repartitioned.select("bits", F.inline(F.array(*key_specs)))
    )
    bounded_dfs = []
    while not (
        oversized := materialize(_find_oversized_buckets(members, ring))
    ).isEmpty():
        joiner = SkewAwareJoiner(members, _BUCKET_KEYS)
        bounded_dfs.append(joiner.join(oversized, "left_anti"))
        split_members = joiner.join(oversized, "inner").withColumn(
            "mask", F.explode("finer")
        )
        members = _with_bucket_key(
            materialize(split_members.select("bits", "start", "mask").distinct())
        )
    prepare_workers()
    return (
        union_all([*bounded_dfs, members])
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions("key", "mask", "start")
        .mapInArrow(partial(_find_edges_in_batches, ring), "source long, target long")
        .distinct()
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _with_bucket_key(members: DataFrame) -> DataFrame:
    return members.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))


def _find_oversized_buckets(members: DataFrame, ring: PigeonringConfig) -> DataFrame:
    """Return the oversized buckets, each with the ``finer`` masks that replace its current mask.

    The bits that vary within a bucket are assigned round-robin to ``max_distance + 1`` groups.
    Matching members agree on at least one group, so they still share a bucket, and every new
    bucket is smaller.
    """
    num_groups = ring.max_distance + 1
    varying_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("varying", bit) == 1
    )

    def set_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    def refine_mask(group: Column) -> Column:
        group_bits = F.filter(
            varying_bits, lambda _, index: index % num_groups == group
        )
        return F.aggregate(group_bits, "mask", set_bit)

    return (
        members.groupBy(*_BUCKET_KEYS)
        .agg(
            F.count("*").alias("members"),
            F.bit_or("bits").bitwiseXOR(F.bit_and("bits")).alias("varying"),
        )
        .filter(F.col("members") > ring.max_bucket)
        .select(
            *_BUCKET_KEYS,
            F.transform(F.sequence(F.lit(0), F.lit(num_groups - 1)), refine_mask).alias(
                "finer"
            ),
        )
    )


def _find_edges_in_batches(
    ring: PigeonringConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by bucket.

    The last bucket of each batch is buffered, because it may continue in the next batch.
    """
    checks = ring.checks()
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        batch_members = np.array(
            [batch[name].to_numpy() for name in (*_BUCKET_KEYS, "bits")], np.int64
        )
        members = np.hstack([buffered, batch_members])
        in_last_bucket = (members[:3] == members[:3, -1:]).all(axis=0)
        buffered = members[:, in_last_bucket]
        yield _find_bucket_edges(members[:, ~in_last_bucket], checks)
    yield _find_bucket_edges(buffered, checks)


def _find_bucket_edges(
    members: np.ndarray, checks: list[tuple[np.ndarray, int]]
) -> pa.RecordBatch:
    """Return spanning edges by comparing members at increasing offsets, in all buckets at once."""
    starts, bits = members[0], members[3]
    has_next = np.append((members[:3, 1:] == members[:3, :-1]).all(axis=0), False)
    nodes, node_ids = np.unique(bits, return_inverse=True)
    roots = np.arange(len(nodes))
    candidates, offset = np.flatnonzero(has_next), 1
    while len(candidates):
        left = candidates
        for chain_masks, budget in checks:
            diff_bits = (bits[left] ^ bits[left + offset]).view(
                np.uint64
            ) & chain_masks[starts[left]]
            left = left[np.bitwise_count(diff_bits) <= budget]
        roots = _union_roots(roots, node_ids[left], node_ids[left + offset])
        candidates = candidates[has_next[candidates + offset]]
        offset = offset + 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each node's root, with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
