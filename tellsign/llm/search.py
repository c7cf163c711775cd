"""Ranked lexical search: the top-matching documents for each query item, using integer BM25.

Used to find training documents that resemble benchmark items. A document's score depends only on
the query terms and its length, so each document is reduced to a bag of words: its counts of those
terms and its length factor. Documents with identical bags are grouped and scored once. Duplicates,
and texts that differ only in non-query terms, therefore cost a single row.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Given N
documents with at least one term and L terms in total, a document with n terms scores::

    m = 75 + (25 * n * N) div L
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    w * ((10**9 * tf) div (1000 * tf + 12 * m)), summed over the item's terms, including repeats

This is BM25 with k1 = 1.2 and b = 0.25. Integer scores keep ties exact under any partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellsign.llm.rows import named, text_or_empty
from tellsign.llm.words import (
    build_byte_classes,
    group_into_lists,
    sizes_to_offsets,
    slice_by_budget,
    split_words,
    expand_ranges,
)
from tellsign.llm.workers import map_texts
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import top_n_per_group, sort_with_totals
from tellsign.operators.tables import union_all
from tellsign.sources.scratch import materialize, release

_TERM_BYTE_CLASSES = build_byte_classes(
    gaps=bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Limits the term-posting products and group-by-item scores that a task holds in memory at once.
_MAX_CELLS_PER_BATCH = 1 << 19
_RANKING_SORT_KEYS = [
    ("item", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, scaled to integers.

    Attributes:
        k1_tenths: Term frequency saturation (k1), in tenths. Higher values saturate more slowly.
        b_percent: Strength of document length normalization (b), in percent.
    """

    k1_tenths: int = 12
    b_percent: int = 25


@dataclass(frozen=True)
class _Postings:
    """Posting lists in vocabulary order: the items containing each term, with term frequencies."""

    numbers: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    scoring: Bm25Params = Bm25Params(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each item's top documents.

    Ranks start at 1, and only positive scores are returned. Ties are broken by ascending id, nulls
    last. Every row is a separate document or item, even if it is a duplicate or has a null id.
    Null or empty text has no terms and never matches. Long texts are not truncated, other columns
    are ignored, and the result is empty if either input is empty.

    Args:
        top: Maximum number of documents to return per item.
        block_bytes: Approximate text size of each block of items. Each block takes one pass over
            the corpus. This bounds what is collected and broadcast, and does not affect results.
    """
    queries_df = items.select(
        named(item_id_col).alias("item_id"),
        text_or_empty(item_text_col).cast("binary").alias("text"),
    )
    running_totals = {"item": F.lit(1), "reach": F.length("text") + 1}
    numbered_df = materialize(
        sort_with_totals(queries_df, [F.xxhash64("item_id", "text")], running_totals)
    )
    numbered_df = numbered_df.withColumn("block", F.floor(F.col("reach") / block_bytes))
    corpus_df = docs.select(
        named(id_col).alias("doc_id"), named(text_col).alias("text")
    )
    (blocks,) = numbered_df.agg(F.collect_set("block")).first()
    hits_df = union_all(
        _search_block(
            corpus_df, numbered_df.filter(F.col("block") == block), top, scoring
        )
        for block in blocks or [0]
    )
    hits_with_ids_df = lookup_join(
        hits_df, numbered_df.select("item", "item_id"), ["item"]
    )
    return hits_with_ids_df.select("item_id", "rank", "doc_id", "score")


def group_identical_bags(bags_df: DataFrame, top: int) -> DataFrame:
    """Return one row per distinct ``terms``, ``counts`` and ``m``, with its lowest ids as ``members``.

    Bags are sorted by hash and compared in full when hashes match. Members of a group tie on every
    score, so only its ``top`` lowest ids can be ranked. Each task selects those before the shuffle,
    so a group can safely contain any fraction of the corpus.
    """
    bag_cols = ["terms", "counts", "m"]
    hashed_df = bags_df.filter(F.size("terms") > 0).select(
        F.xxhash64(*bag_cols).alias("hash"), *bag_cols, "doc_id"
    )
    candidates_df = top_n_per_group(
        hashed_df, ["hash", *bag_cols], [F.asc_nulls_last("doc_id")], top, "place"
    )
    members = F.collect_list(F.struct("doc_id"))["doc_id"]
    return (
        candidates_df.groupBy("hash", *bag_cols)
        .agg(members.alias("members"))
        .drop("hash")
    )


def _search_block(
    corpus_df: DataFrame, items: DataFrame, top: int, scoring: Bm25Params
) -> DataFrame:
    sc = corpus_df.sparkSession.sparkContext
    vocabulary, postings = _build_inverted_index(items.select("item", "text").toArrow())
    broadcast_vocabulary = sc.broadcast(vocabulary)
    bag = map_texts(
        partial(_build_bags_of_words, broadcast_vocabulary),
        "text",
        "n long, terms array<int>, counts array<int>",
    )
    bags_df = materialize(
        corpus_df.select("doc_id", bag.alias("bag")).select("doc_id", "bag.*")
    )
    num_docs, total_terms = bags_df.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    scaled_length = F.col("n").cast("decimal(18,0)") * scoring.b_percent * num_docs
    length_norm = (
        100
        - scoring.b_percent
        + F.call_function("div", scaled_length, F.lit(total_terms or 1))
    )
    scorer = sc.broadcast((postings, _term_weights(bags_df, num_docs, len(vocabulary))))
    hit_schema = StructType.fromDDL("item long, score long").add(
        "doc_id", bags_df.schema["doc_id"].dataType
    )
    hits_df = group_identical_bags(
        bags_df.withColumn("m", length_norm), top
    ).mapInArrow(partial(_top_k_per_partition, scorer, top, scoring), hit_schema)
    rank_order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked_df = materialize(top_n_per_group(hits_df, ["item"], rank_order, top, "rank"))
    release(bags_df)
    broadcast_vocabulary.unpersist()
    scorer.unpersist()
    return ranked_df


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning all terms and the index of each term's source text."""
    words = split_words(texts, _TERM_BYTE_CLASSES)
    lowercased = pc.ascii_lower(words.values.view(pa.large_string()))
    return lowercased.view(pa.large_binary()), words.owners


def _build_inverted_index(items: pa.Table) -> tuple[pa.Array, _Postings]:
    terms, item_idx = _extract_terms(items["text"].combine_chunks())
    encoded = terms.dictionary_encode()
    term_item_keys, counts = np.unique_counts(
        encoded.indices.to_numpy().astype(np.int64) << 32 | item_idx
    )
    offsets = np.searchsorted(
        term_item_keys >> 32, np.arange(len(encoded.dictionary) + 1)
    )
    return encoded.dictionary, _Postings(
        items["item"].to_numpy(), offsets, term_item_keys % 2**32, counts
    )


def _build_bags_of_words(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    terms, doc_idx = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary.value).fill_null(-1).to_numpy()
    doc_term_keys, counts = np.unique_counts((doc_idx << 32 | term_ids)[term_ids >= 0])
    list_arrays = [
        group_into_lists(pa.array(values, pa.int32()), doc_term_keys >> 32, len(texts))
        for values in (doc_term_keys % 2**32, counts)
    ]
    doc_lengths = pa.array(np.bincount(doc_idx, minlength=len(texts)))
    return pa.StructArray.from_arrays(
        [doc_lengths, *list_arrays], ["n", "terms", "counts"]
    )


def _term_weights(
    bags_df: DataFrame, num_docs: int, vocabulary_size: int
) -> np.ndarray:
    """Compute each term's IDF weight. Collects at most one row per term to the driver."""
    doc_frequencies_df = (
        bags_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf = F.floor(1000 * F.log((2 * num_docs + 2) / (2 * F.col("count") + 1)))
    idf_table = doc_frequencies_df.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _top_k_per_partition(
    scorer: Broadcast, top: int, scoring: Bm25Params, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top documents among the bag groups in one partition."""
    postings, weights = scorer.value
    top_hits = []
    min_scores = np.ones(len(postings.numbers), np.int64)
    for bag_groups in _split_batches(batches, postings):
        scores = _score_bag_groups(bag_groups, postings, weights, scoring)
        if len(bag_groups) > top:
            min_scores = np.maximum(
                min_scores, np.partition(scores, -top, axis=0)[-top]
            )
        group_idx, item_idx = np.nonzero(scores >= min_scores)
        members = bag_groups["members"].take(group_idx)
        parent_idx = members.value_parent_indices().to_numpy()
        hits = {
            "item": item_idx[parent_idx],
            "score": scores[group_idx, item_idx][parent_idx],
            "doc_id": members.flatten(),
        }
        ranked = pa.concat_tables([*top_hits, pa.table(hits)]).sort_by(
            _RANKING_SORT_KEYS
        )
        item_idx = ranked["item"].to_numpy()
        rank = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx)
        min_scores[item_idx[rank == top - 1]] = ranked["score"].to_numpy()[
            rank == top - 1
        ]
        top_hits = [ranked.filter(rank < top)]
    for table in top_hits:
        item_numbers = pa.array(postings.numbers[table["item"].to_numpy()])
        yield from table.set_column(0, "item", item_numbers).to_batches()


def _split_batches(
    batches: Iterator[pa.RecordBatch], postings: _Postings
) -> Iterator[pa.RecordBatch]:
    posting_counts = np.diff(postings.bounds)
    for batch in batches:
        terms = batch["terms"]
        product_offsets = sizes_to_offsets(posting_counts[terms.flatten().to_numpy()])
        costs = np.diff(
            product_offsets[sizes_to_offsets(terms.value_lengths().to_numpy())]
        )
        for batch_slice in slice_by_budget(
            costs + len(postings.numbers), _MAX_CELLS_PER_BATCH
        ):
            yield batch[batch_slice]


def _score_bag_groups(
    bag_groups: pa.RecordBatch,
    postings: _Postings,
    weights: np.ndarray,
    scoring: Bm25Params,
) -> np.ndarray:
    """Return the BM25 score matrix, with one row per bag group and one column per item."""
    term_ids = bag_groups["terms"].flatten().to_numpy()
    tf = bag_groups["counts"].flatten().to_numpy().astype(np.int64)
    group_idx = np.repeat(
        np.arange(len(bag_groups)), bag_groups["terms"].value_lengths().to_numpy()
    )
    saturation = scoring.k1_tenths * bag_groups["m"].to_numpy()[group_idx]
    term_scores = weights[term_ids] * (10**9 * tf // (1000 * tf + saturation))
    posting_starts = postings.bounds[term_ids]
    parent_idx, posting_idx = expand_ranges(
        posting_starts, postings.bounds[term_ids + 1] - posting_starts
    )
    scores = np.zeros((len(bag_groups), len(postings.numbers)), np.int64)
    flat_idx = (group_idx * len(postings.numbers))[parent_idx] + postings.items[
        posting_idx
    ]
    np.add.at(
        scores.reshape(-1),
        flat_idx,
        term_scores[parent_idx] * postings.repeats[posting_idx],
    )
    return scores
