"""Test ranked search over groups of identical bags of words against brute-force per-document scoring."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs, jobs_sql
from tellsign.llm.search import group_identical_bags, rank_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    assert_tables_equal,
    create_df,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    bags = [(doc_id, bag) for doc_id, text, *_ in rows if (bag := Counter(terms(text)))]
    total_length = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(t for _, bag in bags for t in bag)

    def score(bag: Counter, query_terms: list[bytes]) -> int:
        length_norm = 75 + 25 * bag.total() * len(bags) // total_length
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm))
            for term in query_terms
        )

    hits = []
    for item_id, text in items:
        scores = [(doc_id, score(bag, terms(text))) for doc_id, bag in bags]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:top], 1)
            if hit[1] > 0
        ]
    return hits


def test_job_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    table_names = ("documents", "benchmark")
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").toArrow()
        for name in table_names
    }
    expected = run_sql(data_dir, jobs_sql.BENCHMARK_MATCHES, **tables)
    assert expected.num_rows == 20 * tables["benchmark"].num_rows
    assert_tables_equal(jobs.benchmark_matches(spark, data_dir), expected)


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, "ONE one, two-words"),
        (2, None),
        (3, " ?! "),
        (4, "unknown"),
        (5, "ünï Ünï 字 🙂\xa0x"),
        (6, "a repeated row"),
        (6, "a repeated row"),
        (None, generate_text(4, 3000)),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "score", F.lit("x")
    )
    items_df = with_conflicting_columns(
        create_df(spark, ITEMS_SCHEMA, items)
    ).withColumn("doc_id", F.lit("x"))
    assert_rows(rank_documents(docs, items_df), brute_force(EDGE_CASE_ROWS, items))


@pytest.mark.parametrize(("top", "block_bytes"), [(20, 1 << 20), (3, 30)])
def test_skewed_and_tied_groups_match_brute_force_across_block_sizes(
    large_spark, top, block_bytes
):
    rng = random.Random(top)
    texts = [
        " ".join(rng.choices("abcdexyz", k=rng.randint(1, 6))) for _ in range(1200)
    ]
    texts += [f"a b other{n}" for n in range(600)]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 5)))) for n in range(10)
    ]
    result = rank_documents(
        documents(large_spark, rows).repartition(5),
        create_df(large_spark, ITEMS_SCHEMA, items),
        top=top,
        block_bytes=block_bytes,
    )
    assert_rows(result, brute_force(rows, items, top))


def test_bag_grouping_handles_hash_collisions_and_limits_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.col("m") * 0)
    rows = [(n, [1, 2], [1, 1], 80) for n in range(100)]
    rows += [
        (200, [1, 2], [1, 2], 80),
        (201, [1, 3], [1, 1], 80),
        (202, [1, 2], [1, 1], 81),
    ]
    bags = create_df(
        spark, "doc_id long, terms array<int>, counts array<int>, m long", rows
    )
    groups = group_identical_bags(bags, top=3)
    expected_members = [[0, 1, 2], [200], [201], [202]]
    assert_rows(groups.select(F.sort_array("members")), list(zip(expected_members)))
    plan = get_physical_plan(groups)
    assert re.search("WindowGroupLimit .*Partial", plan) and plan.count("Exchange") == 1


def test_supports_string_ids_and_custom_column_names(spark):
    docs = create_df(
        spark, "`my.url` string, body string", [("b", "x y"), ("a", "y x"), ("c", "z")]
    )
    items = create_df(spark, "name string, question string", [("q", "X")])
    column_names = {"id_col": "my.url", "text_col": "body", "item_id_col": "name"}
    result = rank_documents(docs, items, item_text_col="question", **column_names)
    assert_rows(result.drop("score"), [("q", 1, "a"), ("q", 2, "b")])


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_empty_documents_or_items_return_no_rows(spark, rows, items):
    result = rank_documents(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert result.isEmpty() and result.columns == ["item_id", "rank", "doc_id", "score"]
