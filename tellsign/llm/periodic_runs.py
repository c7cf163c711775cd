"""Detect and collapse periodic repetition in text, such as crawled menus or degenerate generations.

Texts are split into words on ASCII whitespace. Words are indexed from 0 and compared exactly.
A *run* is a maximal sequence of at least ``min_words`` words that repeats with some smallest
period and spans at least two periods. Runs with different periods may nest and overlap.

Runs are derived from a Re-Pair grammar of the word ids (:mod:`tellsign.llm.repair`). This happens
within each partition, so there is no shuffle, and a task holds one chunk of texts at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.llm.repair import find_runs_from_grammar, re_pair
from tellsign.llm.rows import ROW, unpack_rows, pack_rows
from tellsign.llm.words import (
    build_byte_classes,
    group_into_lists,
    sizes_to_offsets,
    split_words,
)
from tellsign.llm.workers import map_texts

MIN_WORDS = 12

_WHITESPACE_BYTE_CLASSES = build_byte_classes(gaps=b" \t\n\v\f\r")
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def find_runs(
    docs: DataFrame, *, text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row, replacing existing columns with those names.

    ``runs`` lists each run's ``start``, ``length`` and ``period`` in words, sorted by start and
    then period. ``collapsed`` drops the words after the first period of every run and joins the
    rest with single spaces. A null or blank text has no runs and collapses to an empty string.
    Texts are never truncated, duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    with_runs = pack_rows(docs, found=_runs_column(text_col, min_words)).select(
        ROW, "found.runs", F.col("found.collapsed").cast("string").alias("collapsed")
    )
    return unpack_rows(with_runs, "runs", "collapsed")


def collapse_runs(
    docs: DataFrame, *, text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Replace each text that contains a run with its collapsed form, keeping all rows and columns.

    Other texts are unchanged, including their whitespace, and nulls stay null.
    """
    with_runs = pack_rows(docs, found=_runs_column(text_col, min_words))
    collapsed = F.when(
        F.size("found.runs") > 0, F.col("found.collapsed").cast("string")
    )
    output_cols = {name: F.col(ROW)[name] for name in docs.columns}
    output_cols[text_col] = collapsed.otherwise(output_cols[text_col])
    return with_runs.select(
        [column.alias(name) for name, column in output_cols.items()]
    )


def longest_run(runs: Column | str) -> Column:
    """Return the longest run, breaking ties by start and then period, or null if there is none."""
    lengths = F.transform(runs, lambda run: run["length"])
    return F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )


def _runs_column(text_col: str, min_words: int) -> Column:
    if min_words < 2:
        raise ValueError("a run has at least two words")
    return map_texts(partial(_find_runs_in_chunk, min_words), text_col, _RESULT_SCHEMA)


def _find_runs_in_chunk(min_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, _WHITESPACE_BYTE_CLASSES)
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    text_indices = words.owners
    positions, is_passage_start = _find_candidate_passages(
        word_ids, text_indices, min_words
    )
    first, end, period = find_runs_from_grammar(
        word_ids[positions], re_pair(word_ids[positions], is_passage_start), min_words
    ).T
    start, length = positions[first], end - first
    fields = [start - words.bounds[text_indices[start]], length, period]
    runs = pa.StructArray.from_arrays(list(map(pa.array, fields)), _RUN_FIELDS)

    count_by_position = partial(np.bincount, minlength=len(word_ids) + 1)
    keep_mask = (
        np.cumsum(
            count_by_position(start + period) - count_by_position(start + length)
        )[:-1]
        == 0
    )
    kept_offsets = sizes_to_offsets(keep_mask)[words.bounds]
    words_by_text = pa.LargeListArray.from_arrays(
        kept_offsets, words.values.filter(keep_mask)
    )
    collapsed = pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
    return pa.StructArray.from_arrays(
        [group_into_lists(runs, text_indices[start], len(texts)), collapsed],
        ["runs", "collapsed"],
    )


def _find_candidate_passages(
    word_ids: np.ndarray, text_indices: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words to build the grammar from, and a mask of passage starts.

    Every bigram in a run occurs more than once in its text, except for the middle bigram of a run
    of exactly two periods. Words outside a long enough chain of repeated bigrams cannot be in a
    run, and filtering them out removes most of a typical text from the grammar's input.
    """
    vocab_size = int(word_ids.max(initial=0)) + 1
    bigram_keys = pa.array(
        (text_indices[1:] * vocab_size + word_ids[:-1]) * vocab_size + word_ids[1:]
    )
    bigram_ids = bigram_keys.dictionary_encode().indices.to_numpy()
    same_text = text_indices[1:] == text_indices[:-1]
    in_long_chain = (
        _chain_lengths(same_text & (np.bincount(bigram_ids)[bigram_ids] > 1))[
            : len(word_ids)
        ]
        * 2
        >= min_words
    )
    linked_to_next = same_text & in_long_chain[1:] & in_long_chain[:-1]
    positions = np.flatnonzero(_chain_lengths(linked_to_next) >= min_words)
    return positions, ~np.append(False, linked_to_next)[positions]


def _chain_lengths(linked_to_next: np.ndarray) -> np.ndarray:
    """Return the length of each word's chain, given a mask of the words linked to the next one."""
    lengths = np.diff(
        np.flatnonzero(~linked_to_next), prepend=-1, append=len(linked_to_next)
    )
    return np.repeat(lengths, lengths)
