"""Tests for the multiset hash: its definition and its additive properties."""

import struct
from hashlib import sha256, shake_128

import numpy as np
from pyspark.sql import functions as F

from tellsign.llm.fingerprints import (
    FINGERPRINT_DIMENSIONS,
    apply_edits,
    fingerprint,
    fingerprint_similarity,
    sum_fingerprints,
    with_fingerprints,
)
from tellsign.llm.jobs import compute_edit_similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows


def plain_fingerprint(text: str | None) -> list[int]:
    totals = [0] * FINGERPRINT_DIMENSIONS
    for paragraph in filter(None, (text or "").encode().splitlines()):
        vector = struct.unpack(
            f"{FINGERPRINT_DIMENSIONS}b",
            shake_128(paragraph).digest(FINGERPRINT_DIMENSIONS),
        )
        totals = [total + 2 * value + 1 for total, value in zip(totals, vector)]
    return totals


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    texts_df = create_df(spark, "one string, other string", pairs)
    fingerprints_df = texts_df.select(
        *[fingerprint(name).alias(name) for name in texts_df.columns]
    )
    return [
        value
        for (value,) in collect_rows(
            fingerprints_df.select(fingerprint_similarity("one", "other"))
        )
    ]


def test_fingerprint_is_sum_of_paragraph_hashes_for_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "fingerprint", F.lit("old")
    )
    fingerprints_df = with_fingerprints(docs_df)
    assert fingerprints_df.columns == docs_df.columns
    expected = [
        (doc_id, plain_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(fingerprints_df.select("doc_id", "fingerprint"), expected)


def test_edit_similarity_matches_reference_cosine_similarity(spark):
    def cosine_similarity(left: list[int], right: list[int]) -> float:
        norm_product = np.linalg.norm(left) * np.linalg.norm(right)
        return float(
            left == right
            or (norm_product and max(np.dot(left, right) / norm_product, 0))
        )

    rows = [
        (n, text, text and text[: -len(text) // 4], "one")
        for n, text, *_ in EDGE_CASE_ROWS
    ]
    expected = []
    for doc_id, text, edited_text, next_text in rows:
        original_vector, edited_vector, next_vector = map(
            plain_fingerprint, (text, edited_text, next_text)
        )
        digest = sha256((edited_text or "").encode()).hexdigest()
        serialized_vectors = [
            ",".join(map(str, vector)) for vector in (original_vector, edited_vector)
        ]
        similarities = cosine_similarity(
            original_vector, edited_vector
        ), cosine_similarity(original_vector, next_vector)
        expected.append(
            (doc_id, len(text or ""), digest, *serialized_vectors, *similarities)
        )
    versions_df = create_df(
        spark, "doc_id long, text string, edited string, next_text string", rows
    )
    assert_rows(
        compute_edit_similarity(with_conflicting_columns(versions_df)), expected
    )


def test_similarity_ignores_order_and_blank_lines_but_not_duplicates(spark):
    pairs = [("a\nb\nc", "c\r\n\na\nb\n"), (None, ""), ("", "a"), ("a\nb", "a\nb\nb")]
    reordered, both_empty, one_empty, duplicated = compute_similarities(spark, pairs)
    assert (reordered, both_empty, one_empty) == (1.0, 1.0, 0.0)
    assert 0.8 < duplicated < 1


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    original = generate_text(1, 1200).split("\n")
    unrelated = generate_text(2, 1200).split("\n")
    overlap_percentages = (0, 25, 50, 75, 95)
    pairs = [
        ("\n".join(original), "\n".join(original[:overlap] + unrelated[overlap:]))
        for overlap in overlap_percentages
    ]
    for overlap, similarity in zip(
        overlap_percentages, compute_similarities(spark, pairs)
    ):
        assert abs(similarity - overlap / 100) < 0.2


def test_apply_edits_updates_fingerprints_without_reading_text(spark):
    fingerprints_df = with_fingerprints(
        documents(spark, [(1, "a\nb\nc"), (2, "x"), (3, "y")])
    ).drop("text")
    edits = [
        (1, "d\ne", "b"),
        (1, None, "e"),
        (2, None, "x"),
        (4, "new", None),
        (None, "n", None),
    ]
    schema = "doc_id long, inserted string, deleted string"
    edited_df = apply_edits(fingerprints_df, create_df(spark, schema, edits))
    expected_texts = {1: "a\nc\nd", 2: "", 3: "y", 4: "new", None: "n"}
    assert_rows(
        edited_df,
        [(doc_id, plain_fingerprint(text)) for doc_id, text in expected_texts.items()],
    )


def test_sum_wraps_on_overflow_and_is_zero_for_empty_input(spark):
    fingerprints_df = create_df(
        spark,
        "fingerprint array<int>",
        [([2**31 - 1] * FINGERPRINT_DIMENSIONS,), ([2] * FINGERPRINT_DIMENSIONS,)],
    )
    assert_rows(
        sum_fingerprints(fingerprints_df), [([1 - 2**31] * FINGERPRINT_DIMENSIONS,)]
    )
    assert_rows(
        sum_fingerprints(with_fingerprints(documents(spark, []))),
        [([0] * FINGERPRINT_DIMENSIONS,)],
    )
