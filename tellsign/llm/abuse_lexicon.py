"""Tokenise texts into abuse grammar symbols, and learn an insult lexicon from labelled data.

A lexicon maps entries to weights from 0 to 1. An entry is a lowercase word, or a stem followed
by ``*``, which matches every word with that prefix.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.llm.abuse_grammar import CLASS_TOKENS, Symbol
from tellsign.llm.rows import text_or_empty
from tellsign.llm.words import (
    TokenizedTexts,
    build_byte_classes,
    group_into_lists,
    split_words,
)
from tellsign.llm.workers import map_texts
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import top_n_per_group
from tellsign.sources.scratch import materialize

STEM_WILDCARD = "*"

_TOKEN_TO_SYMBOL = {
    token: symbol for symbol, tokens in CLASS_TOKENS.items() for token in tokens
}
_BYTE_ROLES = build_byte_classes(
    gaps=bytes(
        byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != "'"
    ),
    marks="".join(
        token for token in _TOKEN_TO_SYMBOL if not token[0].isalpha()
    ).encode(),
)
# Map typographic punctuation to ASCII; any other non-ASCII symbol becomes a word separator. Each
# replacement is one character for one, so character offsets are preserved.
_NORMALIZATION_RULES = {
    "[“”„«»]": '"',
    "’": "'",
    "[。！？…]": ".",
    r"[^\x00-\x7f\pL\pM\pN]": " ",
}
# Map leetspeak digits, used to evade filters, back to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
# A word counts as obfuscated if it has a leetspeak digit next to a letter, or a tripled letter.
_OBFUSCATION_PATTERN = "|".join(
    ["[a-z][013457]", "[013457][a-z]", *(3 * letter for letter in ascii_lowercase)]
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


@dataclass(frozen=True)
class LexiconInductionConfig:
    """Settings for learning the insult lexicon.

    Attributes:
        stem_lengths: The lengths of candidate stems.
        min_forms: The minimum number of distinct words in toxic texts that a stem must match.
        doubt: The smoothing pseudocount of non-toxic occurrences added to every entry.
        min_weight: The minimum fraction of an entry's occurrences that must be in toxic texts.
        votes: The number of highest-weighted words that each toxic text votes for.
        min_votes: The minimum number of texts that must vote for an entry.
        max_entries: The maximum size of the lexicon, which is collected and sent to every task.
    """

    stem_lengths: range = range(3, 9)
    min_forms: int = 3
    doubt: float = 4.0
    min_weight: float = 0.5
    votes: int = 2
    min_votes: int = 2
    max_entries: int = 20_000


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the tokeniser: replace null with an empty string and fix invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty(text))


def tokenise(texts: pa.Array) -> tuple[pa.Array, TokenizedTexts, pa.DictionaryArray]:
    """Return the normalised lowercase texts, their tokens, and the dictionary-encoded tokens."""
    normalized = pc.utf8_lower(texts.cast(pa.string()))
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    tokens = split_words(normalized, _BYTE_ROLES)
    encoded = tokens.values.view(pa.large_string()).dictionary_encode()
    vocabulary = pc.utf8_trim(encoded.dictionary, "'")
    return (
        normalized,
        tokens,
        pa.DictionaryArray.from_arrays(encoded.indices, vocabulary),
    )


def classify_tokens(
    tokens: pa.Array, lexicon: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and weight of each token.

    In order of precedence, tokens match built-in grammar words, lexicon words, the longest lexicon
    stem, and obfuscated spellings of whole insults, such as ``1d10t`` and ``stuuupid``.
    """
    symbols = np.full(len(tokens), Symbol.WORD, np.int8)
    weights = np.ones(len(tokens))

    def assign_matches(
        keys: pa.Array, entries: Mapping[str, tuple[Symbol, float]]
    ) -> None:
        indices = (
            pc.index_in(keys, pa.array(list(entries), keys.type))
            .fill_null(-1)
            .to_numpy()
        )
        entry_values = np.reshape(list(entries.values()), (-1, 2))
        symbols[indices >= 0], weights[indices >= 0] = entry_values[
            indices[indices >= 0]
        ].T

    insults = {entry: (Symbol.INSULT, weight) for entry, weight in lexicon.items()}
    stems = {
        entry[:-1]: value
        for entry, value in insults.items()
        if entry.endswith(STEM_WILDCARD)
    }
    if pc.any(
        is_obfuscated := pc.match_substring_regex(tokens, _OBFUSCATION_PATTERN)
    ).as_py():
        all_insults = insults | dict.fromkeys(
            CLASS_TOKENS[Symbol.INSULT], (Symbol.INSULT, 1.0)
        )
        normalized = pa.array(
            map(_normalize_spelling, tokens.filter(is_obfuscated).to_pylist()),
            tokens.type,
        )
        lookup_keys = pc.replace_with_mask(
            pa.nulls(len(tokens), tokens.type), is_obfuscated, normalized
        )
        assign_matches(
            lookup_keys,
            {
                _normalize_spelling(word): value
                for word, value in sorted(all_insults.items())
            },
        )
    for length in sorted(set(map(len, stems))):
        stems_of_length = {
            stem: value for stem, value in stems.items() if len(stem) == length
        }
        assign_matches(pc.utf8_slice_codeunits(tokens, 0, length), stems_of_length)
    assign_matches(
        tokens,
        insults | {token: (symbol, 1.0) for token, symbol in _TOKEN_TO_SYMBOL.items()},
    )
    return symbols, weights


def learn_lexicon(
    examples_df: DataFrame, config: LexiconInductionConfig = LexiconInductionConfig()
) -> dict[str, float]:
    """Return the words and stems that best predict the ``toxic`` label, with their weights.

    An entry's weight is the smoothed fraction of its occurrences that are in toxic texts. That
    alone would admit every rare word of a toxic text with near-duplicates. Each toxic text therefore
    votes for its top-weighted words, so words that only co-occur with stronger ones get no votes.

    Args:
        examples_df: A materialised DataFrame with a unique ``id``, ``text`` and boolean ``toxic``.
    """
    words = map_texts(_extract_distinct_words, sanitize_text("text"), "array<string>")
    occurrences_df = examples_df.select("id", "toxic", F.explode(words).alias("word"))
    counts_df = materialize(
        occurrences_df.groupBy("word").agg(
            F.count_if("toxic").alias("hits"), F.count("*").alias("seen")
        )
    )
    candidates_df = materialize(_select_best_entries(counts_df, config))
    matched_df = lookup_join(
        materialize(occurrences_df.filter("toxic")), candidates_df, ["word"], "inner"
    )
    votes_df = top_n_per_group(
        matched_df, ["id"], [F.desc("weight"), "word"], config.votes, "place"
    )
    lexicon_df = (
        votes_df.groupBy("entry", "weight")
        .agg(F.count_distinct("id").alias("votes"))
        .filter(F.col("votes") >= config.min_votes)
        .orderBy(F.desc("votes"), "entry")
        .limit(config.max_entries)
    )
    return {entry: weight for entry, weight, _ in lexicon_df.collect()}


def _normalize_spelling(word: str) -> str:
    """Replace leetspeak digits with letters and collapse runs of repeated characters."""
    return _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))


def _select_best_entries(
    counts_df: DataFrame, config: LexiconInductionConfig
) -> DataFrame:
    """Return each candidate ``word`` with the matching ``entry`` of the highest ``weight``."""
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(F.left(word, F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in config.stem_lengths
    ]
    word_entries_df = counts_df.withColumn(
        "entry", F.explode(F.array_compact(F.array(word, *stems)))
    )
    entries_df = (
        word_entries_df.groupBy("entry")
        .agg(
            (F.sum("hits") / (F.sum("seen") + config.doubt)).alias("weight"),
            F.count_if(F.col("hits") > 0).alias("forms"),
        )
        .filter(F.col("weight") >= config.min_weight)
        .filter(
            ~F.col("entry").endswith(STEM_WILDCARD)
            | (F.col("forms") >= config.min_forms)
        )
    )
    candidates_df = lookup_join(
        word_entries_df.filter(F.col("hits") > 0),
        materialize(entries_df),
        ["entry"],
        "inner",
    )
    best_entry = F.max(F.struct("weight", "entry")).alias("best")
    return candidates_df.groupBy("word").agg(best_entry).select("word", "best.*")


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words, keeping only those classified as WORD or INSULT."""
    _, tokens, encoded = tokenise(texts)
    symbols, _ = classify_tokens(encoded.dictionary, {})
    token_ids = encoded.indices.to_numpy()
    is_candidate = np.isin(symbols, (Symbol.WORD, Symbol.INSULT))
    packed_keys, _ = np.unique_counts(
        (tokens.owners << 32 | token_ids)[is_candidate[token_ids]]
    )
    words = encoded.dictionary.take(packed_keys % 2**32).cast(pa.string())
    return group_into_lists(words, packed_keys >> 32, len(texts))
