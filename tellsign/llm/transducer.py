"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if no merge would have crossed the
boundary between any two adjacent tokens (Berglund and van der Merwe, 2023). This defines a
nondeterministic automaton that guesses where each token ends and rejects invalid adjacent pairs. A
deterministic state is the set of active hypotheses, and a token is emitted as soon as they all
agree on it. The maximum delay depends only on the merges, not on the input length.
"""

import struct
from collections import defaultdict
from collections.abc import Mapping, Sequence

# The ranks of a merged token, its left part and its right part.
Merge = tuple[int, int, int]
# Tokens not yet emitted, the bytes of the partial token, and a bitmask of its possible completions:
# one bit per token with that prefix, in lexicographic byte order.
_Hypothesis = tuple[bytes, bytes, int]

# Tokens are emitted as little-endian unsigned 32-bit integers.
TOKEN_STRUCT = struct.Struct("<I")

_BYTES = [bytes([byte]) for byte in range(256)]
_END_SYMBOL = 256
_NUM_SYMBOLS = 257
_START_STATE = 0


def derive_merges(ranks: Mapping[bytes, int]) -> list[Merge]:
    """Return the merge that produces each token, sorted by rank. Unreachable tokens are skipped."""
    if not all(byte in ranks for byte in _BYTES):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = []
    for token, rank in ranks.items():
        parts = [_BYTES[byte] for byte in token]
        while len(parts) > 2:
            pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
            if not (
                candidates := [
                    (ranks[pair], index) for index, pair in pairs if pair in ranks
                ]
            ):
                break
            _, index = min(candidates)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"token {rank} ranks before a part that it is merged from"
                )
            merges.append((rank, ranks[parts[0]], ranks[parts[1]]))
    return sorted(merges)


class Transducer:
    """Single-pass BPE encoder that performs one table lookup per byte.

    Args:
        max_transitions: Maximum number of cached transitions, which bounds memory use. The table
            is cleared and lazily rebuilt when it reaches this size.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Sequence[Merge],
        max_transitions: int = 400_000,
    ):
        self._ranks = ranks
        self._spans = _prefix_spans(sorted(ranks))
        self._right_part = {token: right for token, _, right in merges}
        self._crossings = self._find_crossings(merges)
        self._max_transitions = max_transitions
        self._table: dict[int, tuple[int, bytes]] = {}
        self._guesses: list[tuple[_Hypothesis, ...]] = [()]
        self._states: dict[tuple[_Hypothesis, ...], int] = {(): _START_STATE}

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed tokens. A piece found in the vocabulary is a single token."""
        if piece in self._ranks:
            return TOKEN_STRUCT.pack(self._ranks[piece])
        state, emitted = self.read(piece)
        return (
            emitted
            + (
                self._table.get(state + _END_SYMBOL)
                or self._determinise(state, _END_SYMBOL)
            )[1]
        )

    def read(self, data: bytes) -> tuple[int, bytes]:
        """Consume a prefix of a piece; return the state and the tokens later input cannot change."""
        get_transition = self._table.get
        state = _START_STATE
        emitted = bytearray()
        for byte in data:
            state, tokens = get_transition(state + byte) or self._determinise(
                state, byte
            )
            emitted += tokens
        return state, bytes(emitted)

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        hypotheses = self._guesses[state // _NUM_SYMBOLS]
        if len(self._table) >= self._max_transitions:
            self._table.clear()
            self._guesses, self._states = [()], {(): _START_STATE}
            state = self._state_of(hypotheses)
        if symbol == _END_SYMBOL:
            transition = _START_STATE, self._closed(hypotheses)
        else:
            common_prefix, next_hypotheses = _split_common_prefix(
                self._advance(hypotheses, symbol)
            )
            transition = self._state_of(next_hypotheses), common_prefix
        self._table[state + symbol] = transition
        return transition

    def _state_of(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        """Get or create the state id for a set of hypotheses.

        Ids are multiples of ``_NUM_SYMBOLS``, so ``state + symbol`` is a unique transition key.
        """
        new_state = len(self._guesses) * _NUM_SYMBOLS
        if (state := self._states.setdefault(hypotheses, new_state)) == new_state:
            self._guesses.append(hypotheses)
        return state

    def _closed(self, hypotheses: tuple[_Hypothesis, ...]) -> bytes:
        """Return the pending and final tokens of the only hypothesis that can end a token here."""
        for pending, prefix, allowed_mask in hypotheses:
            if allowed_mask & 1 and prefix in self._ranks:
                return pending + TOKEN_STRUCT.pack(self._ranks[prefix])
        return b""

    def _advance(
        self, hypotheses: tuple[_Hypothesis, ...], byte: int
    ) -> list[_Hypothesis]:
        """Advance the hypotheses by one byte, which extends a partial token or starts a new one."""
        next_hypotheses = []
        for pending, prefix, allowed_mask in hypotheses:
            if span := self._spans.get(extended_prefix := prefix + _BYTES[byte]):
                first, count = span
                if next_mask := allowed_mask >> (first - self._spans[prefix][0]) & (
                    (1 << count) - 1
                ):
                    next_hypotheses.append((pending, extended_prefix, next_mask))
        completed = self._closed(hypotheses)
        last_token = (
            TOKEN_STRUCT.unpack(completed[-TOKEN_STRUCT.size :])[0]
            if completed
            else None
        )
        if allowed_mask := self._followers(last_token, byte):
            next_hypotheses.append((completed, _BYTES[byte], allowed_mask))
        return next_hypotheses

    def _followers(self, token: int | None, byte: int) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that may follow ``token``.

        As a token is built, successively longer right parts of it touch the boundary. Each could
        merge across the boundary at any point before it is consumed by its own merge.
        """
        allowed_mask = self._reachable[byte]
        consumed_at_rank = float("inf")
        while token is not None:
            for rank, blocked_mask in self._crossings.get((token, byte), ()):
                if rank < consumed_at_rank:
                    allowed_mask &= ~blocked_mask
            token, consumed_at_rank = self._right_part.get(token), token
        return allowed_mask

    def _find_crossings(self, merges: Sequence[Merge]) -> dict[tuple[int, int], list]:
        """Index merges by left part and next byte, each with a bitmask of the tokens it blocks.

        A merge blocks the tokens whose leftmost part, when the merge applies, is the merge's right
        part. Iterating in reverse rank order, these are that part and its descendants seen so far.
        """
        bytes_by_rank = {rank: token for token, rank in self._ranks.items()}
        descendant_masks: dict[int, int] = defaultdict(int)

        def token_bit(rank: int) -> int:
            return 1 << (
                self._spans[bytes_by_rank[rank]][0]
                - self._spans[bytes_by_rank[rank][:1]][0]
            )

        crossings = defaultdict(list)
        for rank, left, right in reversed(merges):
            descendant_masks[left] |= descendant_masks.pop(rank, 0) | token_bit(rank)
            crossings[left, bytes_by_rank[right][0]].append(
                (rank, descendant_masks[right] | token_bit(right))
            )
        self._reachable = [
            descendant_masks[rank] | token_bit(rank)
            for rank in map(self._ranks.get, _BYTES)
        ]
        return dict(crossings)


def _prefix_spans(tokens: Sequence[bytes]) -> dict[bytes, tuple[int, int]]:
    """Map each prefix of the sorted tokens to the index of its first match and the match count."""
    spans = {}
    for index, token in enumerate(tokens):
        for end in range(1, len(token) + 1):
            first, count = spans.get(token[:end], (index, 0))
            spans[token[:end]] = first, count + 1
    return spans


def _split_common_prefix(
    hypotheses: list[_Hypothesis],
) -> tuple[bytes, tuple[_Hypothesis, ...]]:
    """Return the longest common token prefix and the hypotheses with that prefix removed."""
    min_pending = min(hypotheses)[0]
    max_pending = max(hypotheses)[0]
    prefix_len = 0
    while prefix_len < len(min_pending) and max_pending.startswith(
        min_pending[: prefix_len + TOKEN_STRUCT.size]
    ):
        prefix_len += TOKEN_STRUCT.size
    return min_pending[:prefix_len], tuple(
        (pending[prefix_len:], *rest) for pending, *rest in hypotheses
    )
