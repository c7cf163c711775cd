"""Incremental UTF-8 decoding for byte streams whose chunks may end mid-character."""

_START_STATE = 0
_CONTINUATION = range(0x80, 0xC0)
# Well-formed UTF-8 per table 3-7 of the Unicode standard: lead bytes and their continuation bytes.
_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION),
    ([0xE0], range(0xA0, 0xC0), _CONTINUATION),
    ([*range(0xE1, 0xED), 0xEE, 0xEF], _CONTINUATION, _CONTINUATION),
    ([0xED], range(0x80, 0xA0), _CONTINUATION),
    ([0xF0], range(0x90, 0xC0), _CONTINUATION, _CONTINUATION),
    (range(0xF1, 0xF4), _CONTINUATION, _CONTINUATION, _CONTINUATION),
    ([0xF4], range(0x80, 0x90), _CONTINUATION, _CONTINUATION),
)
_MAX_PENDING_BYTES = 3


def _build_partial_transitions() -> dict[tuple[int, int], int]:
    """Map ``(state, byte)`` to the next state for every byte that leaves a character incomplete."""
    transitions, last_state_id = {}, _START_STATE
    for sequence in _SEQUENCES:
        state = _START_STATE
        for valid_bytes in sequence[:-1]:
            last_state_id += 1
            transitions |= {(state, byte): last_state_id for byte in valid_bytes}
            state = last_state_id
    return transitions


_PARTIAL_TRANSITIONS = _build_partial_transitions()


class Utf8StreamDecoder:
    """Incremental decoder that emits complete characters and replaces invalid bytes with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character.

        UTF-8 resynchronises within three bytes, so the state machine only scans the last three to
        decide what to buffer. Everything before that is decoded in a single call.
        """
        data = self._held + data
        state, num_pending = _START_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _PARTIAL_TRANSITIONS:
                state, num_pending = _START_STATE, 0
            if (state, byte) in _PARTIAL_TRANSITIONS:
                state = _PARTIAL_TRANSITIONS[state, byte]
                num_pending = num_pending + 1
        complete, self._held = (
            data[: len(data) - num_pending],
            data[len(data) - num_pending :],
        )
        return complete.decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
