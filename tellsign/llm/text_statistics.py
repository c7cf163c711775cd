"""Language-agnostic text quality features: lengths, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellsign.llm.workers import flatten_bytes, iter_byte_windows

# Byte classes. Any byte not listed here counts as a control character.
_BYTE_KINDS = {
    "control": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                kind
                for kind, members in enumerate(_BYTE_KINDS.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named features for a batch of UTF-8 texts. Ratios with a zero denominator are 0."""
    kind_counts = _count_byte_kinds(texts)
    num_bytes = kind_counts.sum(axis=1)
    features = {"bytes": num_bytes.astype(float)}
    features |= {
        f"{name}_share": _share(counts, num_bytes)
        for name, counts in zip(_BYTE_KINDS, kind_counts.T)
    }
    return features | _word_features(texts) | _line_features(texts)


class _TextSegments:
    """The non-empty words or lines of a batch, each with its text index, size and dictionary code."""

    def __init__(self, segment_lists: pa.Array):
        segments = segment_lists.flatten()
        sizes = pc.binary_length(segments).to_numpy()
        non_empty = sizes > 0
        self.texts = len(segment_lists)
        self.size = sizes[non_empty]
        self.owner = pc.list_parent_indices(segment_lists).to_numpy()[non_empty]
        self.code = (
            segments.dictionary_encode().indices.to_numpy()[non_empty].astype(np.int64)
        )
        self.count = np.bincount(self.owner, minlength=self.texts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return _share(np.bincount(self.owner, values, self.texts), self.count)

    def repetition(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of duplicate codes and fraction of its most frequent code."""
        keys, counts = np.unique(self.owner << 32 | codes, return_counts=True)
        max_counts = np.zeros(self.texts, np.int64)
        np.maximum.at(max_counts, keys >> 32, counts)
        duplicate_counts = np.bincount(keys >> 32, counts - 1, self.texts)
        return _share(duplicate_counts, self.count), _share(max_counts, self.count)


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TextSegments(
        pc.ascii_split_whitespace(texts.cast(pa.large_string(), safe=False))
    )
    previous_codes = np.where(
        np.diff(words.owner, prepend=-1) == 0, np.roll(words.code, 1), -1
    )
    bigram_codes = (
        pa.array(previous_codes << 32 | words.code)
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_word_share, top_word_share = words.repetition(words.code)
    repeated_bigram_share, top_bigram_share = words.repetition(bigram_codes)
    return {
        "words": words.count.astype(float),
        "mean_word_bytes": words.mean(words.size),
        "short_word_share": words.mean(words.size <= _SHORT_WORD_BYTES),
        "long_word_share": words.mean(words.size >= _LONG_WORD_BYTES),
        "stutter_share": words.mean(words.code == previous_codes),
        "repeated_word_share": repeated_word_share,
        "top_word_share": top_word_share,
        "repeated_pair_share": repeated_bigram_share,
        "top_pair_share": top_bigram_share,
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    return {
        "lines": lines.count.astype(float),
        "mean_line_bytes": lines.mean(lines.size),
        "repeated_line_share": lines.repetition(lines.code)[0],
    }


def _count_byte_kinds(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    counts = np.zeros(len(texts) * len(_BYTE_KINDS), np.int64)
    for start, end, text_indices in iter_byte_windows(offsets):
        bins = text_indices * len(_BYTE_KINDS) + _KIND_OF_BYTE.take(data[start:end])
        counts += np.bincount(bins, minlength=len(counts))
    return counts.reshape(len(texts), len(_BYTE_KINDS))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
