"""Test code lengths against a reference PPM, and language identification on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs
from tellsign.llm.language import (
    LanguageModel,
    ModelTooLargeError,
    count_contexts,
    identify_language,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, get_sample_data_dir

NORTH_SYLLABLES = ("ök", "sva", "rn", "ta", "hj")
TRAINING_ROWS = [
    *[(n, generate_text(n, 60), "south") for n in range(6)],
    *[(n, generate_text(n, 60, NORTH_SYLLABLES), "north") for n in range(6)],
]


def iter_contexts(text: bytes, order: int):
    padded = b"\xff" * order + text
    for pos in range(order, len(padded)):
        yield padded[pos], [padded[pos - depth : pos] for depth in range(order, -1, -1)]


def reference_bits(training_texts: list[bytes], text: bytes, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for byte, contexts in iter_contexts(example, order):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_ppm_with_exclusion(spark, monkeypatch, order):
    model = train_language_model(documents(spark, TRAINING_ROWS), order=order)
    texts = [generate_text(50, 40).encode(), b"", b"t", "tarnök ЖЖ moli".encode()]
    monkeypatch.setattr("tellsign.llm.workers.CHUNK_BYTES", 7)
    actual = model.code_lengths(pa.array(texts))
    for column, language in enumerate(["north", "south"]):
        training_texts = [
            text.encode() for _, text, lang in TRAINING_ROWS if lang == language
        ]
        expected = [reference_bits(training_texts, text, order) for text in texts]
        assert actual[:, column] == pytest.approx(expected)


def test_pruned_model_stays_normalized_and_identifies_languages(spark):
    model = train_language_model(documents(spark, TRAINING_ROWS), max_nodes=120)
    for context in (b" ta", b"ren", b"zzz"):
        ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
        assert np.exp2(
            -model.trees["south"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)
    assert (
        identify_language(documents(spark, TRAINING_ROWS), model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_rare_languages_use_only_the_node_budget_they_need(spark):
    docs = documents(
        spark, [*TRAINING_ROWS, *[(n, "x", f"stray{n}") for n in range(30)]]
    )
    unpruned = collect_rows(count_contexts(docs))
    assert_rows(count_contexts(docs, max_nodes=len(unpruned)), unpruned)
    pruned = collect_rows(count_contexts(docs, max_nodes=len(unpruned) - 1))
    ((largest_lang, _),) = Counter(lang for lang, *_ in unpruned).most_common(1)
    assert {lang for lang, *_ in set(unpruned) - set(pruned)} == {largest_lang}


def test_multi_script_corpus_trains_on_bounded_sample_and_scores_all_rows(spark):
    # Synthetic texts of random letters. Per script: (first code point, alphabet size, number of texts).
    scripts = {
        "han": (0x4E00, 5000, 3000),
        "hangul": (0xAC00, 2000, 900),
        "greek": (0x3B1, 24, 2),
    }
    rng = np.random.default_rng(0)
    rows = [
        (
            n,
            "".join(map(chr, first_code_point + rng.integers(0, alphabet_size, 100))),
            name,
        )
        for name, (first_code_point, alphabet_size, num_texts) in scripts.items()
        for n in range(num_texts)
    ]
    docs = documents(spark, rows)
    counts = count_contexts(docs, max_rows=50)
    training_bytes = dict(
        collect_rows(counts.filter("depth = 0").groupBy("lang").sum("times"))
    )
    assert training_bytes.pop("greek") == 400
    assert all(25 * 300 < size < 75 * 300 for size in training_bytes.values())
    identified = identify_language(docs, LanguageModel.from_counts(counts))
    assert identified.filter("lang = lang_pred").count() == len(rows)
    with pytest.raises(ModelTooLargeError):
        LanguageModel.from_counts(counts, node_limit=1000)


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows("sf0.01")}
    predictions = collect_rows(
        jobs.language_predictions(spark, get_sample_data_dir("sf0.01"))
    )
    for doc_id, held_out, _, score in predictions:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(labels) and sum(correct) / len(correct) > 0.95


def test_training_and_identification_handle_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (10, "12 + 3", "xx"), (11, "", "yy")])
    docs = with_conflicting_columns(docs).withColumns(
        {"verdict": F.lit(1), "Score": F.lit("old")}
    )
    identified = identify_language(docs, model := train_language_model(docs))
    assert list(model.trees) == ["en", "fr", "xx"]
    assert identified.columns == [*docs.columns[:-1], "lang_pred", "score"]
    predictions = collect_rows(identified.select("doc_id", "lang_pred", "score"))
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and (9, "en", 1.0) in predictions
    assert {row for row in predictions if "und" in row} == {
        (n, "und", 0.0) for n in (1, 2, 3, 10, 11)
    }


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    empty_df = documents(spark, [])
    for training_df, expected in ((docs, ("a", 0.5)), (empty_df, ("und", 0.0))):
        model = train_language_model(training_df)
        assert_rows(
            identify_language(docs, model).select("lang_pred", "score"), [expected] * 2
        )
        assert identify_language(empty_df, model).isEmpty()
