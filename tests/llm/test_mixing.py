"""Test fair queueing against a plain sort, and source targets against a reference redistribution."""

from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs, mixing
from tellsign.llm.mixing import plan_mix
from tellsign.llm.rows import IDENTITY
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, get_sample_data_dir

WEIGHTS_SCHEMA = "source string, weight double"
SOURCES = ["hot"] * 6 + ["mid", "mid", None, "tiny"]
ROWS = [
    (n, generate_text(n, 2 if n % 10 == 9 else 5 + n % 13), "en", SOURCES[n % 10])
    for n in range(400)
]
TARGET_WEIGHTS = {"hot": 1.0, "mid": 2.0, None: 1.0, "tiny": 3.0}


def redistribute_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        rate = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            capped := {
                source
                for source in uncapped
                if rate * weights[source] > 3 * sizes[source]
            }
        ):
            return targets | {source: rate * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def test_schedule_matches_sorted_finish_times_within_budget(any_spark):
    mix = plan_mix(
        documents(any_spark, ROWS),
        create_df(any_spark, WEIGHTS_SCHEMA, list(TARGET_WEIGHTS.items())),
    )
    epoch_hashes = F.posexplode(
        F.array(*[F.xxhash64(F.lit(0), F.lit(n), IDENTITY) for n in range(3)])
    )
    candidates = sorted(
        collect_rows(mix.members.select(epoch_hashes, "member", "queue.source", "size"))
    )
    queued_words, finish_times = Counter(), []
    for epoch, _, member, source, size in candidates:
        queued_words[source] += size
        finish_times.append(
            (
                queued_words[source] / TARGET_WEIGHTS[source],
                source or "",
                member,
                epoch,
                size,
            )
        )
    remaining_budget = queued_words.total() / 3
    expected = []
    for _, _, member, epoch, size in sorted(finish_times):
        if (remaining_budget := remaining_budget - size) >= 0:
            expected.append((member, epoch, len(expected)))
    assert_rows(mix.schedule.select("member", "epoch", "position"), expected)

    sizes = {source: words / 3 for source, words in queued_words.items()}
    targets = redistribute_targets(sizes, TARGET_WEIGHTS, sum(sizes.values()))
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert_rows(mix.sources.select("queue.source", "target"), list(targets.items()))


def test_document_order_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(docs, seed: int) -> list[tuple]:
        mix = plan_mix(
            docs,
            create_df(spark, WEIGHTS_SCHEMA, list(TARGET_WEIGHTS.items())),
            budget=900,
            seed=seed,
        )
        return collect_rows(
            mix.documents(numbered=True).select("position", "doc_id", "text")
        )

    baseline = collect_mix(documents(spark, ROWS), seed=0)
    assert [position for position, *_ in baseline] == list(range(len(baseline)))
    assert 880 < sum(len(text.split()) for *_, text in baseline) <= 900
    assert collect_mix(documents(spark, ROWS[::-1]).repartition(5), seed=0) == baseline
    assert collect_mix(documents(spark, ROWS), seed=1) != baseline


def test_small_mix_filters_most_unselected_texts_before_shuffle(spark, monkeypatch):
    one_per_spy = Mock(wraps=mixing.one_per)
    monkeypatch.setattr(mixing, "one_per", one_per_spy)
    mix = plan_mix(
        documents(spark, ROWS),
        create_df(spark, WEIGHTS_SCHEMA, list(TARGET_WEIGHTS.items())),
        budget=400,
    )
    selected_ids = collect_rows(mix.documents().select("doc_id"))
    assert len(selected_ids) == mix.schedule.count() > len(set(selected_ids))
    assert (
        one_per_spy.call_args.args[0].count()
        < len(set(selected_ids)) + 5
        < len(ROWS) / 4
    )


def test_job_samples_each_source_close_to_its_target(spark):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in load_sample_rows("sf0.01")
    }
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, get_sample_data_dir("sf0.01")).collect():
        assert row.size == word_counts.pop(row.doc_id) and row.taken in range(
            0, 4 * row.size, row.size
        )
        rows_by_source[row.source].append(row)
    assert not word_counts
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted(sizes))}
    targets = redistribute_targets(sizes, weights, sum(sizes.values()))
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in rows) - targets[source]) < max(
            row.size for row in rows
        )


def test_edge_case_rows_and_weights_with_budget_exceeding_available_data(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "position", F.lit("own")
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 2.0),
        ("c", None),
        (None, 1.0),
        ("unused", 9.0),
    ]
    mix = plan_mix(
        docs, create_df(spark, WEIGHTS_SCHEMA, weights), budget=10**9, max_epochs=2
    )
    sizes = [
        (row[0], len((row[1] or "").encode().split()), row[3]) for row in EDGE_CASE_ROWS
    ]
    expected_usage = [
        (doc_id, size, 0 if source == "c" else 2 * size)
        for doc_id, size, source in sizes
    ]
    assert_rows(mix.usage().select("doc_id", "size", "taken"), expected_usage)
    assert mix.documents().dtypes == docs.dtypes
    assert_rows(
        mix.documents().select("doc_id"),
        [(doc_id,) for doc_id, _, words in expected_usage if words] * 2,
    )


def test_round_robin_weights_order_sources_by_code_point_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "", source) for source in ("é", None, "b", "B", "a", "b")]
    )
    assert_rows(
        jobs.round_robin_weights(docs),
        [("B", 1), ("a", 2), ("b", 3), ("é", 1), (None, 2)],
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), create_df(spark, WEIGHTS_SCHEMA, []))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
