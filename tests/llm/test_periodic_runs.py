"""Test grammar-based periodic run detection against a brute-force search over every period."""

import hashlib
import random
import re
from itertools import groupby, product

import numpy as np
import pytest

from tellsign.llm.jobs import summarize_periodic_runs
from tellsign.llm.periodic_runs import collapse_runs, find_runs
from tellsign.llm.repair import re_pair
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words: list[str], min_words: int = 12) -> tuple[list[tuple], str]:
    """Return the (start, length, period) of each run, and the collapsed text."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_words, 2 * period)
        for run in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            min_periods.setdefault(run, period)
    runs = sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda r: (r[0], r[2]),
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def expected_digests(words: list[str]) -> tuple:
    """Return the expected :func:`summarize_periodic_runs` output for one text, without its ID."""
    runs, collapsed = brute_force(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed
    return (
        len(runs),
        *longest_stats,
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )


def collect_periodic_runs(spark, texts: list[str], **options) -> list[tuple]:
    result = find_runs(documents(spark, list(enumerate(texts))), **options).orderBy(
        "doc_id"
    )
    rows = collect_rows(result.select("runs", "collapsed"))
    return [
        ([tuple(run.values()) for run in runs], collapsed) for runs, collapsed in rows
    ]


def generate_repetitive_words(rng: random.Random, depth: int) -> list[str]:
    """Generate random words with nested repetitions, most of which end mid-period."""
    if not depth:
        return rng.choices("abcdefgh"[: rng.choice([2, 3, 8])], k=rng.randint(1, 7))
    unit = generate_repetitive_words(rng, depth - 1)
    repeated = (unit * 4)[: rng.randint(len(unit), 4 * len(unit))]
    return [
        *generate_repetitive_words(rng, 0),
        *repeated,
        *generate_repetitive_words(rng, rng.randrange(depth)),
    ]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_short_texts_over_two_word_vocabulary_match_brute_force(spark, min_words):
    texts = [
        " ".join(words)
        for size in (*range(9), 13)
        for words in product("ab", repeat=size)
    ]
    expected = [brute_force(split_words(text), min_words) for text in texts]
    assert collect_periodic_runs(spark, texts, min_words=min_words) == expected


def test_nested_overlapping_and_two_period_runs_match_brute_force(spark):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    distinct_words = [f"w{n}" for n in range(40)]
    texts = [
        *[generate_repetitive_words(rng, rng.randint(1, 4)) for _ in range(400)],
        *[distinct_words[:size] * 2 for size in (5, 6, 7, 40)],
        (distinct_words * 2)[:-1],
        fibonacci[-1],
        [str(n.bit_count() % 2) for n in range(2048)],
        rng.choices("ab", k=3000),
    ]
    texts = [" ".join(words) for words in texts]
    assert collect_periodic_runs(spark, texts) == [
        brute_force(split_words(text)) for text in texts
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    assert (
        collect_periodic_runs(spark, ["x " * 11] * 50)
        == [([], " ".join("x" * 11))] * 50
    )


def test_very_long_texts_are_not_truncated(spark):
    num_words = len(split_words(VERY_LONG_TEXT))
    unit = " ".join(f"w{n}" for n in range(70_000))
    texts = [VERY_LONG_TEXT + " a b" * 9, f"{unit}\n{unit}", "a " * 700_000]
    trailing_run, long_period_run, single_word_run = collect_periodic_runs(spark, texts)
    assert trailing_run == (
        [(num_words, 18, 2)],
        " ".join([*split_words(VERY_LONG_TEXT), "a", "b"]),
    )
    assert long_period_run == ([(0, 140_000, 70_000)], unit)
    assert single_word_run == ([(0, 700_000, 1)], "a")


def test_grammar_of_periodic_input_is_small_and_replaces_most_frequent_pair_first():
    ids = np.array([7, 8, 1, 7, 8, 2, 7, 8, 3] * 10_000)
    grammar = re_pair(ids, np.arange(len(ids)) == 0)
    assert len(grammar.spans) < 60 and len(grammar.uses) == len(ids) - 1
    assert grammar.spans[0].tolist() == [0, 1, 2] and grammar.use_counts[0] == 30_000
    uses = zip(
        np.repeat(np.arange(len(grammar.spans)), grammar.use_counts), grammar.uses
    )
    for rule, rule_uses in groupby(uses, key=lambda use: use[0]):
        start, _, end = grammar.spans[rule]
        expansions = {ids[pos : pos + end - start].tobytes() for _, pos in rule_uses}
        assert expansions == {ids[start:end].tobytes()}


def test_summary_handles_edge_case_rows_and_tied_runs(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (10, "x\t" * 12 + "- " + "é\xa0 字\n" * 6),
        (10, "A a " * 8 + "A"),
    ]
    expected = [
        (doc_id, *expected_digests(split_words(text))) for doc_id, text, *_ in rows
    ]
    assert expected[-2][:6] == (10, 2, 0, 12, 1, 12_000)
    assert_rows(
        summarize_periodic_runs(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_collapse_runs_changes_only_texts_with_runs_and_avoids_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (10, "Menu:\n" + "Home | " * 20 + "end", "en", "a")]
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumns({"runs": docs.doc_id, "found": docs.doc_id})
    collapsed = collapse_runs(docs)
    assert collapsed.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        collapsed
    )
    expected = [*[row[:2] for row in EDGE_CASE_ROWS], (10, "Menu: Home | end")]
    assert_rows(collapsed.select("doc_id", "text"), expected)
    assert find_runs(docs).columns == [*docs.drop("runs").columns, "runs", "collapsed"]


def test_empty_input_and_non_repetitive_text_have_no_runs(spark):
    assert summarize_periodic_runs(documents(spark, [])).isEmpty()
    assert (
        collect_periodic_runs(spark, [None])
        == collect_periodic_runs(spark, [""])
        == [([], "")]
    )
    assert not collect_periodic_runs(spark, [generate_text(3, 5000)])[0][0]
