"""Byte-level prediction by partial matching (PPM method C, with exclusion) using a static model.

A *gram* is a byte n-gram: a byte and its preceding context, packed into an integer with the oldest
byte most significant. A context followed ``n`` times by ``d`` distinct bytes assigns probability
``c / (n + d)`` to a byte seen ``c`` times. With probability ``d / (n + d)`` it escapes to the next
shorter context, excluding the bytes it could have encoded itself. After an escape from the empty
context, all remaining bytes are equally likely.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tellsign.llm.workers import flatten_bytes, iter_byte_windows

# A packed n-gram must fit in a signed 64-bit integer.
MAX_ORDER = 6


def byte_mask(length: int) -> int:
    """Return the bit mask that selects the last ``length`` bytes of an n-gram."""
    return (1 << 8 * length) - 1


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the index of its text, in bounded-size chunks.

    Each text is left-padded with the byte 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_bytes(texts)
    for start, end, text_indices in iter_byte_windows(offsets):
        padded = np.pad(
            data[max(start - order, 0) : end], (max(order - start, 0) + 7 - order, 0)
        )
        # View the buffer as overlapping big-endian 64-bit integers, one ending at each byte.
        windows = np.ndarray(end - start, ">i8", padded, strides=(1,))
        grams = windows.astype(np.int64) & byte_mask(order + 1)
        for depth in range(order):
            positions = (offsets[:-1] + depth)[np.diff(offsets) > depth]
            positions = positions[(start <= positions) & (positions < end)]
            grams[positions - start] |= byte_mask(order + 1) - byte_mask(depth + 1)
        yield grams, text_indices


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one depth, with n-gram code lengths and context escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """The contexts of all lengths for one PPM model.

    Any byte seen after a context was also seen after its suffix. Exclusion therefore only rescales
    the next shorter context, by a factor that is precomputed and included in the escape cost.

    Args:
        counts_by_depth: Distinct n-grams and their counts for each context length, starting at 0.
            Each n-gram's suffix must appear at the previous length, and there must be at least
            one n-gram.
    """

    def __init__(self, counts_by_depth: Sequence[tuple[np.ndarray, np.ndarray]]):
        self._levels: list[_TreeLevel] = []
        for grams, counts in counts_by_depth:
            if len(grams):
                sort_order = np.argsort(grams)
                self._levels.append(
                    self._next_level(grams[sort_order], counts[sort_order])
                )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = grams[pending] & byte_mask(depth + 1)
            gram_found, indices = _find(level.grams, suffixes)
            bits[pending[gram_found]] += level.gram_bits[indices]
            pending = pending[~gram_found]
            context_found, indices = _find(level.contexts, suffixes[~gram_found] >> 8)
            bits[pending[context_found]] += level.escape_bits[indices]
        return bits

    def _next_level(self, grams: np.ndarray, counts: np.ndarray) -> _TreeLevel:
        contexts, context_ids, num_distinct = np.unique(grams >> 8, False, True, True)
        total = np.bincount(context_ids, counts) + num_distinct
        if self._levels:
            parent_level = self._levels[-1]
            suffix_indices = np.searchsorted(
                parent_level.grams, grams & byte_mask(len(self._levels))
            )
            remaining_mass = 1 - np.bincount(
                context_ids, np.exp2(-parent_level.gram_bits[suffix_indices])
            )
        else:
            remaining_mass = np.maximum(256 - num_distinct, 1)
        gram_bits = np.log2(total[context_ids] / counts)
        return _TreeLevel(
            grams, gram_bits, contexts, np.log2(total / num_distinct * remaining_mass)
        )


def _find(
    sorted_nodes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for ``values``, returning a mask of those found and their node indices."""
    indices = np.searchsorted(sorted_nodes, values).clip(max=len(sorted_nodes) - 1)
    found = sorted_nodes[indices] == values
    return found, indices[found]
