"""Compression-based language identification: predict the language with the shortest code length.

Training counts byte contexts over full labelled texts. Only counts are shuffled, pre-aggregated
per batch, so training tolerates any skew between languages. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.llm.ppm import MAX_ORDER, ContextTree, byte_mask, iter_ngrams
from tellsign.llm.rows import named, text_or_empty, unpack_rows, pack_rows
from tellsign.llm.workers import iter_chunks, map_texts, prepare_workers
from tellsign.operators.joins import lookup_join
from tellsign.operators.tables import filter_not_null, record
from tellsign.sources.scratch import materialize

UNDETERMINED = "und"

_BANDS_PER_DOUBLING = 4


class ModelTooLargeError(ValueError):
    """Raised when a model has too many nodes to broadcast."""


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def from_counts(
        cls, counts: DataFrame, node_limit: int = 20_000_000
    ) -> "LanguageModel":
        """Build a model from :func:`count_contexts` output, raising if it exceeds ``node_limit``."""
        if (size := counts.count()) > node_limit:
            raise ModelTooLargeError(
                f"{size} nodes are too many; lower max_rows or set max_nodes"
            )
        nodes = counts.toArrow()
        order = pc.max(nodes["depth"]).as_py() or 0
        languages = sorted(nodes["lang"].unique().to_pylist())
        trees = {
            lang: _build_context_tree(nodes.filter(pc.field("lang") == lang), order)
            for lang in languages
        }
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, text_indices in iter_ngrams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_ids = encoded.indices.to_numpy().astype(np.intp)
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for lang_index, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_grams).take(gram_ids)
                bits[text_indices[text_starts], lang_index] += np.add.reduceat(
                    bits_per_byte, text_starts
                )
        return bits


def train_language_model(docs: DataFrame, **options) -> LanguageModel:
    """Train a model on labelled documents, forwarding ``options`` to :func:`count_contexts`."""
    return LanguageModel.from_counts(count_contexts(docs, **options))


def count_contexts(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    max_rows: int = 200_000,
    max_nodes: int | None = None,
) -> DataFrame:
    """Return a model as a persistable table of ``lang``, ``depth``, ``gram`` and ``times``.

    Only rows with a non-null language and non-empty text are used. Duplicate rows all count.

    Args:
        order: Maximum context length, in bytes.
        max_rows: Languages with more rows are downsampled to roughly this many, using a hash of
            the text. This keeps the model from growing with the corpus.
        max_nodes: Size limit for the model, which is broadcast. If unset, or if all nodes fit,
            nothing is pruned. Otherwise small languages are kept in full and the others split the
            remaining budget equally: their rarest n-grams are dropped, and those bytes fall back
            to shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    prepare_workers()
    examples = docs.select(
        named(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    row_counts = materialize(filter_not_null(examples, "lang").groupBy("lang").count())
    is_sampled = F.xxhash64("text") / 2.0**64 + 0.5 <= max_rows / F.col("count")
    suffixes = [
        record(depth=depth, gram=F.col("gram").bitwiseAND(byte_mask(depth + 1)))
        for depth in range(order + 1)
    ]
    nodes = materialize(
        lookup_join(examples, row_counts, ["lang"], "inner")
        .filter(is_sampled)
        .mapInArrow(partial(_count_grams, order), "gram long, times long, lang string")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .select("lang", "times", F.inline(F.array(*suffixes)))
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("times").alias("times"))
    )
    node_budget = (
        None if max_nodes is None else _per_language_node_budget(nodes, max_nodes)
    )
    return nodes if node_budget is None else _prune_by_frequency(nodes, node_budget)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing existing columns with those names.

    The score is the posterior probability of the predicted language given the full text, under a
    uniform prior. Ties are broken by language name. A text that is null or has no letters gets
    ``und`` with a score of 0, as does every text if the model has no languages. Duplicate rows
    and other columns are preserved, and empty input produces empty output.
    """
    prediction = record(lang_pred=UNDETERMINED, score=0.0)
    if model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        best_match = map_texts(
            partial(_predict_language, broadcast_model),
            text_col,
            "lang_pred string, score double",
        )
        prediction = F.when(
            text_or_empty(text_col).rlike(r"\p{L}"), best_match
        ).otherwise(prediction)
    return unpack_rows(
        pack_rows(docs, verdict=prediction).select("*", "verdict.*"),
        "lang_pred",
        "score",
    )


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            partial_counts = [
                pa.table(dict(zip(("gram", "times"), np.unique_counts(grams))))
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for grams, _ in iter_ngrams(texts, order)
            ]
            if partial_counts:
                by_gram = pa.concat_tables(partial_counts).group_by(
                    "gram", use_threads=False
                )
                totals = by_gram.aggregate([("times", "sum")]).rename_columns(
                    {"times_sum": "times"}
                )
                yield from totals.append_column(
                    "lang", pa.repeat(language, len(totals))
                ).to_batches()


def _per_language_node_budget(nodes: DataFrame, remaining_budget: int) -> int | None:
    """Return each large language's node budget after allocating the small ones; None if all fit."""
    node_counts = sorted(
        node_count for _, node_count in nodes.groupBy("lang").count().collect()
    )
    for num_allocated, node_count in enumerate(node_counts):
        if node_count > (
            fair_share := remaining_budget // (len(node_counts) - num_allocated)
        ):
            return fair_share
        remaining_budget -= node_count
    return None


def _prune_by_frequency(nodes: DataFrame, node_budget: int) -> DataFrame:
    """Keep each language's most frequent nodes, using the lowest count threshold within budget.

    A suffix is at least as frequent as its n-gram, so the result is still a tree. The threshold
    comes from a log-scale histogram of the counts, with at most a few hundred rows per language.
    """
    band = F.floor(F.log2("times") * _BANDS_PER_DOUBLING).alias("band")
    histogram = nodes.groupBy("lang", band).agg(
        F.count("*").alias("size"), F.min("times").alias("low")
    )
    cumulative_nodes = F.sum("size").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    retained_bands = histogram.withColumn(
        "fits", cumulative_nodes <= node_budget
    ).filter("fits")
    thresholds = materialize(
        retained_bands.groupBy("lang").agg(F.min("low").alias("floor"))
    )
    return (
        lookup_join(nodes, thresholds, ["lang"], "inner")
        .filter("times >= floor")
        .drop("floor")
    )


def _build_context_tree(nodes: pa.Table, order: int) -> ContextTree:
    depths, grams, counts = (
        nodes[name].to_numpy() for name in ("depth", "gram", "times")
    )
    return ContextTree(
        [
            (grams[depths == depth], counts[depths == depth])
            for depth in range(order + 1)
        ]
    )


def _predict_language(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = shared.value
    bits = model.code_lengths(texts)
    languages = pa.array(list(model.trees), pa.string()).take(bits.argmin(axis=1))
    probabilities = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
    return pa.StructArray.from_arrays(
        [languages, pa.array(probabilities)], ["lang_pred", "score"]
    )
