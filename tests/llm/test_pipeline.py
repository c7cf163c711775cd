"""Test the corpus pipeline end to end: the rows each stage removes, and resuming a run."""

from collections import Counter

import pytest

import corpus_pipeline
from tellsign.llm.bpe import codec_for, load_vocabulary
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, write_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_removes_expected_rows_and_rerun_skips_completed_stages(
    spark, tmp_path
):
    clean_rows = [(n, generate_text(n, 1500), "en", "ab"[n % 2]) for n in range(40)]
    # Synthetic spam documents.
    spam_rows = [(100 + n, "WIN!! " * (900 + 30 * n), "en", "a") for n in range(40)]
    duplicate = (200, clean_rows[0][1].replace("\n", " \n"), "en", "a")
    near_duplicate = (201, clean_rows[1][1] + " tamo", "en", "b")
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [*clean_rows, *spam_rows, duplicate, near_duplicate],
    )
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, *_ in clean_rows[:30] + spam_rows[:30]
    ]
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)

    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids = [
        sorted(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))
        for df in stage_outputs
    ]
    assert ids[:3] == [[*range(40), 200, 201], [*range(40), 201], [*range(40)]]
    assert (
        Counter(doc_id % 2 for doc_id in ids[3]) == {0: 13, 1: 27} and ids[4] == ids[3]
    )
    codec = codec_for(load_vocabulary())
    for doc_id, token_ids in collect_rows(tokens.select("doc_id", "token_ids")):
        assert codec.decode(token_ids) == clean_rows[doc_id][1]

    rerun_tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert rerun_tokens.inputFiles() == tokens.inputFiles()
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, labels[1:])
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    quality_count, exact_dedup_count, near_dedup_count, mixed_count, encoded_count = (
        result.toArrow().num_rows for result in results
    )
    assert (quality_count, exact_dedup_count, near_dedup_count, encoded_count) == (
        len(EDGE_CASE_ROWS),
        9,
        8,
        len(EDGE_CASE_ROWS),
    )
    # Eight short rows are sampled three times each. One more is included if it is scheduled before the very long row.
    assert mixed_count in (24, 25)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_rows(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
