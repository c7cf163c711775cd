"""Tests for SimHash fingerprints and pigeonring search against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tellsign.llm import jobs
from tellsign.llm.pigeonring import PigeonringConfig, find_spanning_edges
from tellsign.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, get_sample_data_dir

MASK_64_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_edges(fingerprints, max_distance: int = 3):
    pairs = combinations(set(fingerprints), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct = {bits for _, bits in fingerprints}
    components = reference_components(distinct, brute_force_edges(distinct))
    canonical_ids = {}
    for doc_id, bits in sorted(pair for pair in fingerprints if pair[0] is not None):
        canonical_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, f"{bits:016x}", canonical_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate fingerprints a few bits from random cluster centers, only some of them near-duplicates."""
    rng, fingerprints = random.Random(seed), set()
    for cluster_size in (200, 30, 30, 5, 5):
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 3)))
            )
    return [bits - (bits >> 63 << 64) for bits in fingerprints]


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 6, 3),
        PigeonringConfig(3, 4, 1),
        PigeonringConfig(2, 7, 7),
        PigeonringConfig(0),
    ],
)
def test_every_difference_within_max_distance_has_matching_key_and_viable_chain(ring):
    checks = [(masks.tolist(), threshold) for masks, threshold in ring.checks()]
    keys = [ring.key_masks(start) for start in range(ring.segments)]
    for flipped_bits in combinations(range(64), ring.max_distance):
        diff_mask = sum(1 << bit for bit in flipped_bits)
        assert any(
            all(
                (diff_mask & masks[start]).bit_count() <= threshold
                for masks, threshold in checks
            )
            and any(not diff_mask & key for key in keys[start])
            for start in range(ring.segments)
        )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(max_bucket=12),
        PigeonringConfig(max_distance=4),
    ],
)
def test_connected_components_match_brute_force_even_with_split_buckets(spark, ring):
    session = spark.newSession()
    fingerprints = generate_clustered_fingerprints(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    edges = collect_rows(
        find_spanning_edges(
            create_df(session, "bits long", [(bits,) for bits in fingerprints]), ring
        )
    )
    expected = reference_components(
        fingerprints, brute_force_edges(fingerprints, ring.max_distance)
    )
    assert reference_components(fingerprints, edges) == expected
    assert 5 < len(set(expected.values())) < len(fingerprints)


def test_job_matches_brute_force(spark):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in load_sample_rows("sf0.01")]
    )
    assert_rows(jobs.near_duplicates(spark, get_sample_data_dir("sf0.01")), expected)
    assert sum(doc_id != canonical_id for doc_id, _, canonical_id in expected) > 50


def test_handles_edge_case_rows_and_large_near_duplicate_group(large_spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + n, f"{generate_text(1, 300)} {generate_text(n, 6)}")
            for n in range(120)
        ],
    ]
    docs = with_conflicting_columns(documents(large_spark, rows))
    assert_rows(group_near_duplicates(docs), brute_force(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    near_duplicates = [(20 + n, f"{generate_text(2, 3000)} {n}") for n in range(3)]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS[:-2], *near_duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 4, 5, 6, 7, 7, None, 20)],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_config_with_too_few_segments():
    with pytest.raises(ValueError, match="more segments"):
        PigeonringConfig(max_distance=8)
