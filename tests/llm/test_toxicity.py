"""Tests for the abuse grammar and the toxicity model. All insults and threats are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tellsign.llm import jobs
from tellsign.llm.abuse_grammar import AbuseGrammar, Symbol
from tellsign.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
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
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Maps each text to its expected clause matches and their weights under the default grammar.
CLAUSES = {
    "The idiot left.": {"The idiot left.": 1},
    "You are an idiot.": {"You are an idiot.": 2},
    "Héllo 🙂. YOU’RE a total moron! Bye": {"YOU’RE a total moron!": 3},
    "You are not an idiot.": {"You are not an idiot.": 0.1},
    "No, you are an idiot": {"No, you are an idiot": 2},
    "It is not far but you are stupid": {"you are stupid": 2},
    "He called you an idiot.": {"He called you an idiot.": 0.2},
    "She said: “Go. You moron.” Loser": {"You moron.": 0.2, "” Loser": 1},
    '"You moron"': {'"You moron"': 2},
    'He said "wait\nYou moron': {"You moron": 2},
    "You 1d10t. Total l0ooser": {"You 1d10t.": 2, "Total l0ooser": 1.5},
    "You are not STUUUPID": {"You are not STUUUPID": 0.1},
    "Your b4by is sooo sweet, and your belt is looser.": {},
    "I will kill you.": {"I will kill you.": 4},
    "Hang yourself": {"Hang yourself": 4},
    "I will never ever hurt any of you": {"I will never ever hurt any of you": 0.2},
    "I am not going to hurt you.": {"I am not going to hurt you.": 0.2},
    "He threatened he will shoot you": {"He threatened he will shoot you": 0.4},
    "I told you I will kill you.": {"I told you I will kill you.": 4},
    "We have already said you are stupid": {"We have already said you are stupid": 2},
    'I said "you moron"': {'I said "you moron"': 2},
    "I was called an idiot.": {"I was called an idiot.": 0.1},
    "She claims I called you an idiot": {"She claims I called you an idiot": 0.2},
    "If you don't pay I will hurt you.": {"If you don't pay I will hurt you.": 4},
    "If it is not here we'll shoot you": {"If it is not here we'll shoot you": 4},
    "If you stay I will not hurt you": {"If you stay I will not hurt you": 0.2},
    "If you stay I am not going to hurt you": {
        "If you stay I am not going to hurt you": 0.2
    },
    "I don't think I will hurt you": {"I don't think I will hurt you": 0.2},
    "I will kill the process. You wait.": {},
    "Cheap shoes often hurt your feet.": {},
}


def test_composed_transducer_matches_sequential_stages():
    grammar, rng = AbuseGrammar(), random.Random(0)
    input_alphabet = [symbol for symbol in Symbol if symbol < Symbol.MENACE]
    tape = symbols = rng.choices(
        [*input_alphabet, *[Symbol.WORD] * 3, Symbol.TARGET], k=50_000
    )
    weights = [1.0] * len(symbols)
    for stage in grammar.stages():
        state, outputs = stage.start, []
        for position, symbol in enumerate(tape):
            state, output, weight = stage.step(state, symbol)
            outputs.append(output)
            weights[position] *= weight
        tape = outputs
    transitions, state = grammar.composed().table(), 0
    for symbol, output, weight in zip(symbols, tape, weights):
        state, actual_weight = transitions[state][symbol]
        assert actual_weight == weight * (output == Symbol.ATTACK)
    assert {row[Symbol.LINE_END][0] for row in transitions} == {0}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored_df = score_toxicity(documents(spark, list(enumerate(CLAUSES))))
    for text, clauses, predicted in collect_rows(
        scored_df.select("text", "clauses", "predicted")
    ):
        actual = {
            text[clause["start"] : clause["end"]]: clause["weight"]
            for clause in clauses
        }
        assert actual == pytest.approx(CLAUSES[text]), text
        assert predicted == (max(actual.values(), default=0) >= 2), text


def test_predicts_held_out_labels_on_sample_data(spark):
    results = {
        row[0]: row[1:]
        for row in collect_rows(
            jobs.toxicity_scores(spark, get_sample_data_dir("sf0.1"))
        )
    }
    assert len(results) == len(load_sample_rows("sf0.1"))
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = [
        row for row in load_sample_rows("sf0.1", "labels") if results[row["doc_id"]][0]
    ]
    toxic, clean = (
        [results[r["doc_id"]][2] for r in labels if r["toxic"] == y] for y in (1, 0)
    )
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_learns_insult_stems_in_any_language_and_ignores_incidental_words(
    large_spark, tmp_path
):
    suffixes = ["a", "en", "ik", "os", "ul"]
    toxic = [
        f"Grümp{suffixes[n % 5]} {generate_text(n, 40)} zorg {generate_text(n, 9)}"
        for n in range(30)
    ]
    near_duplicates = [f"{toxic[0]} bystander {n}" for n in range(8)]
    clean = [f"grüne {generate_text(100 + n, 50)}" for n in range(120)]
    rows = list(enumerate([*clean, *toxic, *near_duplicates, *[toxic[1]] * 80]))
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows]
    labels += [(0, None), (1, 0), (None, 1), (9999, 1)]
    docs = documents(large_spark, rows)
    model = train_toxicity_model(
        with_conflicting_columns(docs), create_df(large_spark, LABELS_SCHEMA, labels)
    )
    assert model.lexicon.keys() == {"grümp*", "zorg"}

    model.to_table(large_spark).write.parquet(str(tmp_path / "model"))
    assert (
        ToxicityModel.from_table(large_spark.read.parquet(str(tmp_path / "model")))
        == model
    )
    unseen = ["GRÜMPISH zorg", "never zorg grümpish", "grüne zorgish bystander"]
    scored_df = score_toxicity(documents(large_spark, list(enumerate(unseen))), model)
    assert_rows(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0), (2, 0)])


def test_edge_case_rows_are_not_flagged_and_long_text_is_not_truncated(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{VERY_LONG_TEXT} You stupid idiot, I will kill you"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", F.lit("own")
    )
    scored_df = score_toxicity(docs)
    assert scored_df.columns == [*docs.columns[:-1], "clauses", "score", "predicted"]
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(r[0], int(r[0] == 10)) for r in rows]
    )
    filtered_df = drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(row[0], "own") for row in EDGE_CASE_ROWS],
    )


def test_scores_invalid_utf8(spark):
    docs = spark.sql("SELECT concat(CAST(X'FFC3' AS STRING), ' you idiot') AS text")
    assert_rows(score_toxicity(docs).select("predicted"), [(1,)])


def test_empty_labels_return_default_model_and_empty_input_returns_no_rows(spark):
    model = train_toxicity_model(
        documents(spark, EDGE_CASE_ROWS[:5]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, []), model).isEmpty()
