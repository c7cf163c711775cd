"""Test text statistics, gradient-boosted trees and the quality classifier built on them."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs
from tellsign.llm.boosting import BoostingConfig, fit_forest
from tellsign.llm.quality import drop_low_quality, score_quality, train_quality_model
from tellsign.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    get_sample_data_dir,
    write_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Even IDs are prose; odd IDs are synthetic spam.
EXAMPLES = [
    (n, "BUY!! " * (20 + n) if n % 2 else generate_text(n, 30 + n)) for n in range(80)
]
LABEL_ROWS = [(n, 1 - n % 2) for n in range(80)]


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array([b"go go go Now!\n\ngo go go Now!", b"", b"Now! 12"])
    )
    expected = {
        "bytes": [28, 0, 7],
        "words": [8, 0, 2],
        "lines": [2, 0, 1],
        "upper_share": [2 / 28, 0, 1 / 7],
        "digit_share": [0, 0, 2 / 7],
        "mean_word_bytes": [2.5, 0, 3],
        "stutter_share": [4 / 8, 0, 0],
        "repeated_word_share": [6 / 8, 0, 0],
        "top_word_share": [6 / 8, 0, 1 / 2],
        "repeated_pair_share": [4 / 8, 0, 0],
        "repeated_line_share": [1 / 2, 0, 0],
    }
    assert {name: stats[name].tolist() for name in expected} == expected


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.2)).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingConfig(trees=30, depth=3))
    assert ((forest.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        is_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if is_right else 1))

    odds = [
        np.exp(forest.bias + sum(traverse(row, tree) for tree in range(30)))
        for row in rows[:50]
    ]
    assert forest.probability(rows[:50]) == pytest.approx([x / (1 + x) for x in odds])


def test_histogram_splits_and_leaves_match_exhaustive_search():
    rng = np.random.default_rng(2)
    config = BoostingConfig(trees=5, depth=2)
    rows = rng.integers(0, 9, (900, 3)).astype(float)
    labels = (rows[:, 0] * rows[:, 1] + 9 * rng.normal(size=900) > 15).astype(float)
    forest = fit_forest(rows, labels, config)
    log_odds = np.full(len(rows), forest.bias)
    for tree in range(config.trees):
        probs = 1 / (1 + np.exp(-log_odds))

        def score_node(mask: np.ndarray, power: int = 1) -> float:
            hessian_sum = (probs * (1 - probs))[mask].sum()
            return (labels - probs)[mask].sum() ** power / (hessian_sum + config.l2)

        node_masks = [np.ones(len(rows), bool)]
        for node in range(3):
            candidate_splits = [
                [
                    node_masks[node] & ((rows[:, feature] > threshold) == is_right)
                    for is_right in (False, True)
                ]
                for feature in range(3)
                for threshold in range(9)
            ]
            node_masks += max(
                candidate_splits,
                key=lambda split: sum(score_node(mask, 2) for mask in split),
            )
        leaves = [config.learning_rate * score_node(mask) for mask in node_masks[3:]]
        assert forest.leaves[tree] == pytest.approx(leaves)
        log_odds += np.dot(leaves, node_masks[3:])
    assert forest.probability(rows) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_job_is_accurate_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in load_sample_rows("sf0.1", "labels")
    }
    scored = collect_rows(jobs.quality_scores(spark, get_sample_data_dir("sf0.1")))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert len(correct) > 500 and sum(correct) / len(correct) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def run_job(name: str, labels: list[tuple]) -> list[tuple]:
        write_rows(
            tmp_path / name / "documents.parquet", "doc_id long, text string", EXAMPLES
        )
        write_rows(tmp_path / name / "labels.parquet", LABELS_SCHEMA, labels)
        return sorted(collect_rows(jobs.quality_scores(spark, str(tmp_path / name))))

    baseline = run_job("honest", LABEL_ROWS)
    flipped_labels = [
        (n, 1 - label if baseline[n][1] else label) for n, label in LABEL_ROWS
    ]
    assert run_job("flipped", flipped_labels) == baseline


def test_scoring_handles_edge_case_rows_and_labels_without_shuffle(spark):
    rows = [*[(100 + n, text) for n, text in EXAMPLES], *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    edge_case_labels = [(1, 0), (2, None), (None, 1), (7, 1), (7, 0), (999, 1)]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*[(100 + n, label) for n, label in LABEL_ROWS], *edge_case_labels],
    )
    model = train_quality_model(docs, labels, max_rows=60)
    scored = score_quality(docs, model)
    assert scored.columns == [
        *docs.columns,
        "predicted",
    ] and "Exchange" not in get_physical_plan(scored)
    scores = collect_rows(scored.select("doc_id", "score"))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = drop_low_quality(docs, model).filter("doc_id >= 100").select("doc_id")
    assert_rows(filtered_df, [(100 + n,) for n, label in LABEL_ROWS if label])


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows(
        score_quality(documents(spark, [(1, "x")]), model).select("score"), [(0.5,)]
    )
    assert drop_low_quality(documents(spark, []), model).isEmpty()
