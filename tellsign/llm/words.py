"""Cutting a chunk of texts into words inside a task, without a Python object for any word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tellsign.llm.workers import flatten_bytes

# What a byte can be: between words, part of a word, or a token of its own.
GAP, LETTER, MARK = range(3)


class TokenizedTexts(NamedTuple):
    """The words of some texts, end to end.

    Attributes:
        bounds: The number of each text's first word, and then the number of all words.
        starts: The byte at which each word begins, counted through all the texts.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def build_byte_classes(gaps: bytes, marks: bytes = b"") -> bytes:
    """The role of each of the 256 bytes. Those that are not named are letters."""
    return bytes(
        MARK if byte in marks else GAP if byte in gaps else LETTER
        for byte in range(256)
    )


def split_words(texts: pa.Array, roles: bytes) -> TokenizedTexts:
    """The runs of letters and the single marks of binary texts that are not null."""
    data, text_bounds = flatten_bytes(texts)
    role = np.frombuffer(data.tobytes().translate(roles), np.uint8)
    kept, letter = role != GAP, role == LETTER
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = letter[1:] & letter[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(kept & ~continues[:-1])
    ends = np.flatnonzero(kept & ~continues[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[kept]),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return TokenizedTexts(values, np.searchsorted(starts, text_bounds), starts)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    firsts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of numbers, end to end: the range that each number is from, and the number."""
    source = np.repeat(np.arange(len(sizes)), sizes)
    return source, np.arange(len(source)) + np.repeat(
        firsts - sizes_to_offsets(sizes)[:-1], sizes
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Runs of items whose costs add up to at most the budget. A dearer item comes alone."""
    spent, start = sizes_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            int(np.searchsorted(spent, spent[start] + budget, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def group_into_lists(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are sorted by owner."""
    bounds = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
