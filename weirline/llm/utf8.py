"""Incrementally decode tokens to text, handling UTF-8 characters that span multiple tokens."""

from collections.abc import Iterable, Iterator, Mapping

REPLACEMENT_CHAR = "\ufffd"
# Lead bytes that restrict the second byte to a narrower range than 0x80-0xBF. This rules out
# overlong encodings, surrogates and code points above U+10FFFF.
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}
_MAX_TRANSITIONS = 200_000


def decode_byte(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Consume one byte and return the decoded text and the pending bytes of any incomplete character."""
    if not pending:
        if byte < 0x80:
            return chr(byte), b""
        return ("", bytes([byte])) if 0xC2 <= byte <= 0xF4 else (REPLACEMENT_CHAR, b"")
    lead_byte = pending[0]
    min_byte, max_byte = (
        _SECOND_BYTE_RANGES.get(lead_byte, (0x80, 0xBF))
        if len(pending) == 1
        else (0x80, 0xBF)
    )
    if not min_byte <= byte <= max_byte:
        text, pending = decode_byte(b"", byte)
        return REPLACEMENT_CHAR + text, pending
    pending += bytes([byte])
    is_complete = len(pending) == (
        2 if lead_byte < 0xE0 else 3 if lead_byte < 0xF0 else 4
    )
    return (pending.decode(), b"") if is_complete else ("", pending)


class _DecoderState(dict):
    """A ``decode_byte`` state with cached transitions, mapping token id to (text, next state)."""

    __slots__ = ("pending",)

    def __init__(self, pending: bytes):
        self.pending = pending


class TokenDecoder:
    """Streaming decoder that lazily builds and caches token-level transitions using ``decode_byte``."""

    def __init__(self, token_bytes: Mapping[int, bytes]):
        self._spellings = token_bytes
        self._states: dict[bytes, _DecoderState] = {}
        self._transitions = 0

    def stream(self, batches: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids, then U+FFFD if the input ends mid-character."""
        state = self._state(b"")
        for ids in batches:
            parts = []
            for token in ids:
                text, state = state.get(token) or self._lift(state, token)
                parts.append(text)
            yield "".join(parts)
        if state.pending:
            yield REPLACEMENT_CHAR

    def _state(self, pending: bytes) -> _DecoderState:
        return self._states.setdefault(pending, _DecoderState(pending))

    def _lift(self, state: _DecoderState, token: int) -> tuple[str, _DecoderState]:
        if token not in self._spellings:
            raise ValueError(f"The vocabulary has no token {token}")
        if self._transitions >= _MAX_TRANSITIONS:
            self._states, self._transitions = {}, 0
        parts, pending = [], state.pending
        for byte in self._spellings[token]:
            text, pending = decode_byte(pending, byte)
            parts.append(text)
        state[token] = "".join(parts), self._state(pending)
        self._transitions += 1
        return state[token]
