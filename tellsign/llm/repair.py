"""Re-Pair grammar compression over word ids, and detection of periodic runs from the grammar.

Every substring is contained in a smallest rule of the derivation and crosses the boundary between
that rule's two children. It is therefore enough to search for runs across each rule's boundary,
once per rule however often it occurs (Main and Lorentz, 1984; Larsson and Moffat, 2000).
"""

from typing import NamedTuple

import numpy as np

from tellsign.llm.words import sizes_to_offsets, slice_by_budget, expand_ranges

_PERIOD_BATCH_SIZE = 1 << 18


class Grammar(NamedTuple):
    """Binary production rules and their occurrences in the derivation.

    Attributes:
        spans: Start, boundary and end offsets of each rule's first occurrence.
        uses: Start offset of every occurrence, ordered by rule.
        use_counts: Number of occurrences of each rule.
    """

    spans: np.ndarray
    uses: np.ndarray
    use_counts: np.ndarray


def re_pair(word_ids: np.ndarray, is_passage_start: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with rules until each passage is a single symbol.

    Each pass counts the pairs and replaces all that are more frequent than the pairs they overlap.
    This prioritizes the most frequent pair without needing one pass per rule. Once no pair repeats,
    the remaining symbols of each passage are merged into a balanced tree.

    Args:
        is_passage_start: Boolean mask of each passage's first word. Passages share rules, but no
            rule spans two passages.
    """
    symbols = word_ids.astype(np.int64)
    offsets = np.arange(len(word_ids) + 1)
    next_symbol = int(symbols.max(initial=0)) + 1
    has_repeats = True
    passes = [Grammar(np.empty((0, 3), np.int64), offsets[:0], offsets[:0])]
    while not (is_first := is_passage_start[offsets[:-1]]).all():
        if has_repeats:
            positions, pair_ids = _frequent_pairs(symbols, is_first, next_symbol)
            has_repeats = len(positions) > 0
        if not has_repeats:
            positions = pair_ids = np.flatnonzero(
                ~is_first[1:] & (_index_in_group(is_first)[:-1] % 2 == 0)
            )
        _, first_idx, rule_ids, counts = np.unique_all(pair_ids)
        spans = offsets[positions[first_idx, None] + np.arange(3)]
        passes.append(Grammar(spans, offsets[positions[np.argsort(rule_ids)]], counts))
        symbols[positions] = next_symbol + rule_ids
        next_symbol += len(counts)
        symbols = np.delete(symbols, positions + 1)
        offsets = np.delete(offsets, positions + 1)
    return Grammar(*map(np.concatenate, zip(*passes)))


def find_runs_from_grammar(
    word_ids: np.ndarray, grammar: Grammar, min_length: int
) -> np.ndarray:
    """Return the start, end and smallest period of each maximal run, sorted by start, then period."""
    lengths = grammar.spans[:, 2] - grammar.spans[:, 0]
    rules = np.flatnonzero(lengths >= min_length)
    block_ids = _build_block_ids(word_ids, int(lengths.max(initial=0)))
    run_batches = [
        _find_crossing_runs(block_ids, grammar.spans, rules[batch_slice], min_length)
        for batch_slice in slice_by_budget(lengths[rules], _PERIOD_BATCH_SIZE)
    ]
    rule_ids, start, end, period = np.concatenate(
        [np.empty((0, 4), np.int64), *run_batches]
    ).T
    run_idx, use_idx = expand_ranges(
        sizes_to_offsets(grammar.use_counts)[rule_ids], grammar.use_counts[rule_ids]
    )
    return _merge_maximal_runs(
        grammar.uses[use_idx] + start[run_idx],
        grammar.uses[use_idx] + end[run_idx],
        period[run_idx],
    )


def _index_in_group(is_first: np.ndarray) -> np.ndarray:
    positions = np.arange(len(is_first))
    return positions - np.maximum.accumulate(np.where(is_first, positions, 0))


def _frequent_pairs(
    symbols: np.ndarray, is_first: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace in one pass, and the pair id at each."""
    equals_next = ~is_first[1:] & (symbols[1:] == symbols[:-1])
    # Pairs overlap within a run of identical symbols, so count only every second one.
    overlaps = equals_next & (
        _index_in_group(np.append(True, ~equals_next))[:-1] % 2 == 1
    )
    positions = np.flatnonzero(~is_first[1:] & ~overlaps)
    _, pair_ids = np.unique_inverse(
        symbols[positions] * alphabet_size + symbols[positions + 1]
    )
    counts = np.bincount(pair_ids)
    # Break ties randomly so that a repeated passage shrinks by a fraction of its length each pass.
    pair_priority = counts * len(counts) + np.random.default_rng(0).permutation(
        len(counts)
    )
    priority = np.zeros(len(symbols), np.int64)
    priority[positions] = pair_priority[pair_ids]
    is_selected = (priority[positions] > priority[positions - 1]) & (
        priority[positions] > priority[positions + 1]
    )
    is_selected &= (
        np.bincount(pair_ids[is_selected], minlength=len(counts))[pair_ids] > 1
    )
    return positions[is_selected], pair_ids[is_selected]


def _build_block_ids(word_ids: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Assign an id to every block of 2**k words by prefix doubling. Equal blocks share an id."""
    block_ids = [word_ids]
    while 2 * (half_length := 1 << (len(block_ids) - 1)) <= max_length:
        packed_halves = (
            block_ids[-1][:-half_length].astype(np.int64) << 32
            | block_ids[-1][half_length:]
        )
        block_ids.append(
            np.unique_inverse(packed_halves).inverse_indices.astype(np.int32)
        )
    return block_ids


def _longest_common_extension(
    block_ids: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    max_length: np.ndarray,
    *,
    back: bool,
) -> np.ndarray:
    """Count matching words from two positions, or before them if ``back``, up to ``max_length``."""
    match_length = np.zeros_like(max_length)
    for level in reversed(range(len(block_ids))):
        extended_length = match_length + (1 << level)
        shift = -extended_length if back else match_length
        level_ids = block_ids[level]
        is_match = level_ids.take(left + shift, mode="clip") == level_ids.take(
            right + shift, mode="clip"
        )
        match_length = np.where(
            is_match & (extended_length <= max_length), extended_length, match_length
        )
    return match_length


def _find_crossing_runs(
    block_ids: list[np.ndarray], spans: np.ndarray, rules: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the rule, rule-relative start and end, and period of runs crossing rule boundaries.

    Such a run contains a full period immediately before or immediately after the boundary.
    """
    start, boundary, end = spans[rules].T
    max_period = (end - start) // 2
    min_pos = np.maximum(start, boundary - max_period)
    max_pos = np.minimum(end, boundary + max_period)
    rule_idx, candidate = expand_ranges(min_pos, max_pos - min_pos + 1)
    word_ids = block_ids[0]
    anchor = boundary[rule_idx]
    is_match = (word_ids.take(candidate, mode="clip") == word_ids[anchor]) | (
        word_ids[candidate - 1] == word_ids[anchor - 1]
    )
    is_viable = is_match & (candidate != anchor)
    rule_idx, (left, right) = rule_idx[is_viable], np.sort(
        [candidate[is_viable], anchor[is_viable]], axis=0
    )
    run_start = left - _longest_common_extension(
        block_ids, left, right, left - start[rule_idx], back=True
    )
    run_end = right + _longest_common_extension(
        block_ids, left, right, end[rule_idx] - right, back=False
    )
    runs = np.column_stack(
        [
            rules[rule_idx],
            run_start - start[rule_idx],
            run_end - start[rule_idx],
            right - left,
        ]
    )
    runs = runs[run_end - run_start >= np.maximum(2 * (right - left), min_length)]
    # Multiples of a period yield the same interval, so deduplicate and keep the smallest period.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :3], axis=0, prepend=-1).any(axis=1)]


def _merge_maximal_runs(
    start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Merge partial runs from smaller rules into the maximal run, which some rule finds in full."""
    runs = np.column_stack([start, end, period])[np.lexsort([-end, start, period])]
    running_max_end = np.maximum.accumulate(runs[:, 2] << 32 | runs[:, 1])
    runs = runs[np.diff(running_max_end, prepend=0) > 0]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]
