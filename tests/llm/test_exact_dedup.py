"""Tests for exact deduplication and its Bloom filter prefilter."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs, jobs_sql
from tellsign.llm.bloom import split_possible_members, split_possible_repeats
from tellsign.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import (
    assert_rows,
    assert_tables_equal,
    get_physical_plan,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized_text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized_text.encode()).hexdigest()].append(
            doc_id
        )
    marked_rows = []
    for digest, ids in ids_by_digest.items():
        canonical_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        marked_rows += [
            (member_id, canonical_id, len(ids), member_id == canonical_id, digest)
            for member_id in ids
        ]
    return marked_rows


def test_exact_duplicates_job_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    corpus = jobs.read_documents(spark, data_dir).toArrow()
    expected = run_sql(data_dir, jobs_sql.EXACT_DUPLICATES, documents=corpus)
    assert_tables_equal(jobs.exact_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_marks_edge_case_rows_and_hot_key_regardless_of_filter_size(
    spark, filter_words
):
    rows = [
        *EDGE_CASE_ROWS,
        (10, " one"),
        (11, "ONE"),
        *[(100 + n, "hot \n copy") for n in range(300)],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        mark_exact_duplicates(docs_df, max_filter_words=filter_words), brute_force(rows)
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 5, 6, 7, None, -8, 9)],
    )
    assert collect_rows(deduplicated_df.where("doc_id = -8").select("text")) == [
        ("a repeated\trow",)
    ]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(20_000).select((F.col("id") % 19_500).alias("key"))
    candidates_df, unique_df = split_possible_repeats(keys_df, "key")
    assert candidates_df.where("key < 500").count() == 1000
    assert (
        candidates_df.count() < 1020
        and candidates_df.count() + unique_df.count() == 20_000
    )


def test_bloom_filter_flags_all_members_with_few_false_positives(spark):
    candidates_df, non_members_df = split_possible_members(
        spark.range(20_000), "id", spark.range(500)
    )
    assert (
        non_members_df.where("id < 500").isEmpty()
        and 500 <= candidates_df.count() < 600
    )


def test_plan_skips_shuffle_for_unique_rows_and_has_no_python_udfs(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(
            jobs.read_documents(spark, get_sample_data_dir("sf0.001"))
        )
    )
    unique_plan, candidates_plan = plan.split("Window", 1)
    assert (
        "Exchange hashpartitioning" not in unique_plan
        and "Exchange hashpartitioning" in candidates_plan
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_input_returns_empty_output(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
