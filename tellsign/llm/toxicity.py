"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

:mod:`tellsign.llm.abuse_grammar` assigns each clause a weight, and logistic regression converts a
text's clause weights into a probability. Training on labels learns the insult lexicon and the
regression coefficients. The default model covers common English insults and threats.

Scoring requires no shuffle. Null texts are scored as empty strings, long texts are never truncated,
and identical texts get identical scores. Other columns pass through, duplicate rows are preserved,
and empty input produces empty output.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.llm.abuse_grammar import END_SYMBOLS, AbuseGrammar, Symbol
from tellsign.llm.abuse_lexicon import (
    LexiconInductionConfig,
    classify_tokens,
    learn_lexicon,
    tokenise,
    sanitize_text,
)
from tellsign.llm.rows import ROW, named, one_per, unpack_rows, pack_rows
from tellsign.llm.words import TokenizedTexts, group_into_lists
from tellsign.llm.workers import flatten_bytes, map_texts
from tellsign.sources.scratch import materialize, scratch_scope

MIN_TOXIC_SCORE = 0.5

# Added to the token count when computing density, so one word cannot dominate a very short text.
_TOKEN_COUNT_SMOOTHING = 50
# Strength of the L2 regularization towards the default coefficients.
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 100
_MATCHES_SCHEMA = (
    "tokens long, clauses array<struct<start: long, end: long, weight: double>>"
)
_MODEL_SCHEMA = (
    "lexicon map<string, double>, coefficients array<double>, arcs array<double>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the toxicity classifier.

    Attributes:
        lexicon: Weights of insults that are not built into the grammar.
        coefficients: Logistic regression intercept, followed by the coefficients for a text's
            total clause weight, maximum clause weight and weight per token.
    """

    lexicon: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-5.0, 1.5, 2.0, 1.5)
    grammar: AbuseGrammar = AbuseGrammar()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be saved wherever Spark can write."""
        row = dict(self.lexicon), self.coefficients, astuple(self.grammar)
        return spark.createDataFrame([row], _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "ToxicityModel":
        """Load a model serialized by :meth:`to_table`."""
        row = table.first()
        return cls(row.lexicon, tuple(row.coefficients), AbuseGrammar(*row.arcs))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 50_000,
    grammar: AbuseGrammar = AbuseGrammar(),
    induction: LexiconInductionConfig = LexiconInductionConfig(),
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Null labels and labels without a matching document are ignored. An id with multiple labels is
    toxic if at least half of them are toxic. Examples are deduplicated by text and label. Returns
    the default model if there are no training examples.

    Args:
        max_rows: Maximum number of labelled documents to train on, sampled by a hash of the id.
            This bounds the size of the broadcast labels and of the features collected to the driver.
    """
    labels_df = labels.select(
        named(id_col).alias("id"), named(label_col).cast("double").alias("label")
    )
    majority_labels = (
        labels_df.dropna().groupBy("id").agg((F.avg("label") >= 0.5).alias("toxic"))
    )
    sampled_labels = majority_labels.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    labelled_df = texts.join(F.broadcast(sampled_labels), "id").withColumn(
        "id", F.xxhash64("text", "toxic")
    )
    with scratch_scope():
        examples = materialize(one_per(labelled_df, "id"))
        model = ToxicityModel(learn_lexicon(examples, induction), grammar=grammar)
        matches_df = examples.select(
            "id", "toxic", _clause_matches_column("text", model).alias("found")
        )
        features_df = matches_df.select(
            "id", F.col("toxic").cast("double"), *_feature_columns(F.col("found"))
        )
        _, targets, *features = (
            features_df.orderBy("id").limit(max_rows).toArrow().columns
        )
    coefficients = _fit_logistic_regression(
        np.column_stack(features), targets.to_numpy(), np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text_col: str = "text",
    min_score: float = MIN_TOXIC_SCORE,
) -> DataFrame:
    """Add ``clauses``, ``score`` and ``predicted`` columns, replacing any with the same names.

    ``clauses`` lists the ``start``, ``end`` and ``weight`` of each matched clause. Offsets are in
    code points, with ``end`` exclusive. ``score`` is the probability that the text is toxic, and
    ``predicted`` is 1 if the score is at least ``min_score`` and 0 otherwise.
    """
    scored_df = _score_documents(docs, model, text_col).withColumns(
        {
            "clauses": F.col("found.clauses"),
            "predicted": (F.col("score") >= min_score).cast("int"),
        }
    )
    return unpack_rows(scored_df, "clauses", "score", "predicted")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text_col: str = "text",
    min_score: float = MIN_TOXIC_SCORE,
) -> DataFrame:
    """Return the rows that score below ``min_score``, unchanged and including duplicates."""
    return unpack_rows(
        _score_documents(docs, model, text_col).filter(F.col("score") < min_score)
    )


def _score_documents(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    features = _feature_columns(F.col("found"))
    logit = sum(
        coef * feature
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    matches_df = pack_rows(docs, found=_clause_matches_column(text_col, model))
    return matches_df.select(ROW, "found", (1 / (1 + F.exp(-logit))).alias("score"))


def _clause_matches_column(text_col: str, model: ToxicityModel) -> Column:
    match_fn = partial(_match_clauses, model.lexicon, model.grammar.composed().table())
    return map_texts(match_fn, sanitize_text(text_col), _MATCHES_SCHEMA)


def _feature_columns(matches: Column) -> list[Column]:
    weights = matches["clauses"]["weight"]
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return [
        F.lit(1.0).alias("constant"),
        F.log1p(total).alias("total"),
        F.log1p(F.coalesce(F.array_max(weights), F.lit(0.0))).alias("heaviest"),
        F.log1p(100 * total / (matches["tokens"] + _TOKEN_COUNT_SMOOTHING)).alias(
            "density"
        ),
    ]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards ``prior``, using clipped Newton steps."""
    coefficients = prior
    penalty = _PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (targets - probs) - penalty @ (coefficients - prior)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + penalty, gradient
        )
        coefficients = coefficients + step / max(np.linalg.norm(step), 1)
    return coefficients


def _match_clauses(
    lexicon: Mapping[str, float], table: list[list], texts: pa.Array
) -> pa.Array:
    normalized_texts, tokens, encoded_tokens = tokenise(texts)
    codes = encoded_tokens.indices.to_numpy()
    symbols, weights = (
        values[codes] for values in classify_tokens(encoded_tokens.dictionary, lexicon)
    )
    # Only lines containing an insult or a harm verb can match, and the state resets on each line.
    line_offsets = _segment_offsets(symbols == Symbol.LINE_END, tokens)
    trigger_indices = np.flatnonzero(
        (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
    )
    arc_weights = np.zeros(len(symbols))
    for line in np.unique(np.searchsorted(line_offsets, trigger_indices, "right") - 1):
        state, (start, end) = 0, line_offsets[line : line + 2]
        for index, symbol in enumerate(symbols[start:end].tolist(), start):
            state, arc_weights[index] = table[state][symbol]
    clause_offsets = _segment_offsets(np.isin(symbols, END_SYMBOLS), tokens)
    clause_weights = np.add.reduceat(arc_weights * weights, clause_offsets[:-1])
    matched = np.flatnonzero(clause_weights)
    spans = _build_clause_spans(
        normalized_texts,
        tokens,
        clause_offsets[matched],
        clause_offsets[matched + 1] - 1,
        clause_weights[matched],
    )
    token_counts = pa.array(np.diff(tokens.bounds))
    return pa.StructArray.from_arrays([token_counts, spans], ["tokens", "clauses"])


def _segment_offsets(is_terminator: np.ndarray, tokens: TokenizedTexts) -> np.ndarray:
    """Return the token offsets of segments that end at a terminator or at the end of a text."""
    is_boundary = np.append(True, is_terminator)
    is_boundary[tokens.bounds] = True
    return np.flatnonzero(is_boundary)


def _build_clause_spans(
    texts: pa.Array,
    tokens: TokenizedTexts,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    weights: np.ndarray,
) -> pa.Array:
    """Build each text's list of clause spans from the clauses' first and last token indices."""
    data, text_offsets = flatten_bytes(texts)
    _, token_offsets = flatten_bytes(tokens.values)
    text_indices = np.searchsorted(tokens.bounds, first_idx, "right") - 1
    end = (
        tokens.starts[last_idx] + token_offsets[last_idx + 1] - token_offsets[last_idx]
    )
    byte_offsets = np.array([text_offsets[text_indices], tokens.starts[first_idx], end])
    # Convert to code point offsets by subtracting UTF-8 continuation bytes (leading bits 10).
    text_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(data >> 6 == 2), byte_offsets
    )
    fields = map(pa.array, (start - text_start, end - text_start, weights))
    spans = pa.StructArray.from_arrays(list(fields), ["start", "end", "weight"])
    return group_into_lists(spans, text_indices, len(texts))
