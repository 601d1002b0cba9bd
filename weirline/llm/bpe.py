"""Byte-level BPE as a finite-state transducer, with a streaming decoder for its token ids.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens. This defines a nondeterministic transducer that hypothesises token
boundaries and only checks adjacent pairs. It is determinised lazily by subset construction, one
transition at a time. A state holds all active hypotheses, and a token is emitted as soon as they agree
on it, so the lookahead depends on the vocabulary and not on the length of the text.
"""

import base64
import re
from array import array
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from os.path import commonprefix
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from weirline.llm.arrays import Ragged
from weirline.llm.corpus import select_document_texts
from weirline.llm.tasks import Columns, block_boundaries, map_partitions, map_texts
from weirline.llm.tokenizing import ChunkEncoder
from weirline.llm.utf8 import TokenDecoder

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16.0. tiktoken treats them as symbols when splitting.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
MAX_TRANSITIONS = 200_000
_CACHE_BYTES = 32 << 20
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_POST_UNICODE_16_REGEX = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)

# A tokenization hypothesis: completed tokens not yet emitted, and the bytes read so far of the next token.
Guess = tuple[tuple[int, ...], bytes]


def pretokenize(text: str) -> list[str]:
    """Split text with ``SPLIT_PATTERN``, using the Unicode 16.0 definitions of letters and digits."""
    if text.isascii() or not _POST_UNICODE_16_REGEX.search(text):
        return _SPLIT_REGEX.findall(text)
    lengths = map(len, _SPLIT_REGEX.findall(_POST_UNICODE_16_REGEX.sub("#", text)))
    return [text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


class State(dict):
    """A transducer state: its active hypotheses and its cached transitions from byte to (output, next state).

    The last hypothesis always ends on a token boundary, so it is the correct one at end of input.
    """

    __slots__ = ("guesses",)

    def __init__(self, hypotheses: tuple[Guess, ...]):
        self.guesses = hypotheses


class Transducer:
    """Encodes bytes as token ids. The transition cache is cleared when it reaches ``most_transitions``."""

    def __init__(
        self, ranks: Mapping[bytes, int], most_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._most_transitions = most_transitions
        self._is_stable = lru_cache(most_transitions)(self._merges_into)
        self._states: dict[tuple[Guess, ...], State] = {}
        self._transitions = 0
        self.start = self._state((((), b""),))

    def feed(self, state: State, data: bytes, ids: list[int]) -> State:
        """Consume ``data`` from ``state``, append emitted tokens to ``ids`` and return the new state."""
        for byte in data:
            output, state = state.get(byte) or self._determinise(state, byte)
            if output:
                ids += output
        return state

    @staticmethod
    def held(state: State) -> tuple[int, ...]:
        """Return the pending tokens to flush if the input ends in this state."""
        return state.guesses[-1][0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one pre-tokenized piece. A piece that is in the vocabulary maps directly to its token id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids: list[int] = []
        ids += self.held(self.feed(self.start, piece, ids))
        return ids

    def _determinise(self, state: State, byte: int) -> tuple[tuple[int, ...], State]:
        if self._transitions >= self._most_transitions:
            self._forget()
        hypotheses = []
        completed = None
        next_byte = bytes([byte])
        for pending, prefix in state.guesses:
            extended = prefix + next_byte
            if extended in self._beginnings:
                hypotheses.append((pending, extended))
            if (
                completed is None
                and extended in self._ranks
                and self._is_stable(*pending[-1:], self._ranks[extended])
            ):
                completed = (*pending, self._ranks[extended])
        hypotheses.append((completed, b""))
        output = commonprefix([pending for pending, _ in hypotheses])
        state[byte] = output, self._state(
            tuple((pending[len(output) :], prefix) for pending, prefix in hypotheses)
        )
        self._transitions += 1
        return state[byte]

    def _state(self, hypotheses: tuple[Guess, ...]) -> State:
        if (state := self._states.get(hypotheses)) is None:
            state = self._states[hypotheses] = State(hypotheses)
        return state

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self._transitions = {self.start.guesses: self.start}, 0

    def _merges_into(self, *tokens: int) -> bool:
        """Return whether merging these tokens' bytes, lowest rank and leftmost first, reproduces the tokens."""
        expected = [self._spellings[token] for token in tokens]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while True:
            pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
            merges = [
                (self._ranks[pair], index, pair)
                for index, pair in pairs
                if pair in self._ranks
            ]
            if not merges:
                return parts == expected
            _, index, pair = min(merges)
            parts[index : index + 2] = [pair]


class Codec:
    """Encodes and decodes batches of text using the contents of a rank file. Special tokens are not supported."""

    def __init__(self, rank_file: bytes):
        ranks = parse_ranks(rank_file)
        self._transducer = Transducer(ranks)
        self._encoder = ChunkEncoder(self._encode_chunks, _CACHE_BYTES)
        self.decoder = TokenDecoder({rank: token for token, rank in ranks.items()})

    def encode(self, texts: pa.Array) -> Ragged:
        ids = self._encoder(texts)
        return ids.with_values(ids.values.view("<i4"))

    def decode(self, ids: Ragged) -> list[str]:
        return ["".join(self.decoder.stream([row.tolist()])) for row in ids]

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        packed = []
        for chunk in chunks:
            ids = array("I")
            for piece in pretokenize(chunk.decode()):
                ids.fromlist(self._transducer.encode_piece(piece.encode()))
            packed.append(ids.tobytes())
        return packed


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> Codec:
    """Return the codec, cached per worker so that transitions are reused across tasks."""
    return Codec(rank_file)


def encode_texts(
    docs_df: DataFrame, ranks_path: str, *, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row's text using the rank file at ``ranks_path``, returning ``doc_id`` and ``ids``.

    Null or empty text yields no ids. Each input row yields one row, even with a null or duplicate ``doc_id``.
    ``decode_again`` adds a ``decoded`` column with the round-tripped text, without a second Python stage.
    Texts are never truncated, empty input yields no rows, and other columns are dropped.
    """
    rank_file = Path(ranks_path).read_bytes()

    def encode(block: pa.RecordBatch) -> Columns:
        codec = load_codec(rank_file)
        ids = codec.encode(block["text"])
        decoded = {"decoded": codec.decode(ids)} if decode_again else {}
        return {"doc_id": block["doc_id"], "ids": ids.to_lists(), **decoded}

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_texts(select_document_texts(docs_df), encode, schema, 2 << 20)


def decode_ids(ids_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, invalid UTF-8 becomes U+FFFD, and an unknown id raises an error.
    """
    rank_file = Path(ranks_path).read_bytes()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterable[Columns]:
        for batch in batches:
            for start, end in block_boundaries(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            ):
                block = batch[start:end]
                yield {
                    "doc_id": block["doc_id"],
                    "text": load_codec(rank_file).decode(
                        Ragged.from_lists(block["ids"])
                    ),
                }

    return map_partitions(
        ids_df.selectExpr("CAST(doc_id AS bigint)", "ids"),
        decode,
        "doc_id bigint, text string",
    )
