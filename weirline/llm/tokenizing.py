"""Tokenize texts with a per-worker cache to avoid re-encoding repeated words.

A tokenizer that pre-tokenizes into words assigns each word the same ids regardless of context. Texts are
therefore split into chunks at guaranteed pre-tokenizer boundaries, and only uncached chunks are
encoded. The result is identical to encoding the whole text.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weirline.llm.arrays import Ragged, lengths_to_offsets
from weirline.llm.tasks import block_boundaries

TOKEN_ID_DTYPE = np.dtype("<u4")
# Frequent words are looked up once per block, so tokenization uses larger blocks than the default.
TOKENIZER_BLOCK_BYTES = 3 << 20
# Enough for about 700,000 words.
MAX_CACHE_BYTES = 24 << 20
_CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.large_binary()})
_CHUNKS_PER_CALL = 8192
_BYTES_PER_CALL = 4096
# Pre-tokenizer pattern for word-level vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Represents a space in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(byte for byte in range(128) if chr(byte).isalpha())
_IS_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
# Exclude the four lead bytes that can start a non-ASCII whitespace character.
_IS_VISIBLE_LEAD_BYTE = _build_byte_mask(
    set(range(0x21, 256)) - {0xC2, 0xE1, 0xE2, 0xE3}
)
_IS_DELIMITER = _build_byte_mask(b" \n.,!?")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with the index of each text's first chunk.

    Splits occur before a word's leading space, between a visible character and whitespace, between
    a letter and one of ``.,!?``, and after a single newline followed by a letter.
    """
    content = Ragged.from_bytes(texts)
    data = content.values
    delimiter_offsets = np.flatnonzero(_IS_DELIMITER[data[1:-1]]) + 1
    before = data[delimiter_offsets - 1]
    delimiters = data[delimiter_offsets]
    after = data[delimiter_offsets + 1]
    ends_word = np.where(delimiters <= 0x20, _IS_VISIBLE[before], _IS_LETTER[before])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        delimiter_offsets[
            ends_word | (delimiters == 0x20) & _IS_VISIBLE_LEAD_BYTE[after]
        ]
    ] = True
    is_boundary[
        delimiter_offsets[ends_word & (delimiters == 0x0A) & _IS_LETTER[after]] + 1
    ] = True
    is_boundary[content.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_bytes(), np.searchsorted(
        boundaries, content.offsets
    )


class ChunkEncoder:
    """Encode texts chunk by chunk, caching up to ``memo_bytes`` of chunks and their packed ids.

    The cache outlives the task, so it is stored in a few Arrow batches; Python objects would be several times larger.
    When it is full, the newest quarter is evicted, since frequent chunks tend to be seen first.
    """

    def __init__(
        self,
        encode_chunks: Callable[[Sequence[bytes]], Sequence[bytes]],
        memo_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._memo: list[pa.RecordBatch] = []
        self._limit = memo_bytes

    def __call__(self, texts: pa.Array) -> Ragged:
        chunks, chunk_offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids = Ragged.from_bytes(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices),
            TOKEN_ID_DTYPE,
        )
        # Arrow would otherwise retain its hash table memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return Ragged(ids.values, ids.offsets[chunk_offsets])

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        hit_indices, packed_ids = self._recall(chunks)
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        for start in range(0, len(miss_indices), _CHUNKS_PER_CALL):
            uncached = chunks.take(miss_indices[start : start + _CHUNKS_PER_CALL])
            ids = pa.array(
                self._encode_chunks(uncached.to_numpy(zero_copy_only=False).tolist()),
                pa.large_binary(),
            )
            self._remember(pa.record_batch([uncached, ids], _CACHE_SCHEMA))
            packed_ids.append(ids)
        input_order = np.append(hit_indices, miss_indices).argsort()
        return (
            pa.chunked_array(packed_ids, pa.large_binary())
            .combine_chunks()
            .take(input_order)
        )

    def _recall(self, chunks: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Look up distinct ``chunks`` and return the indices of cache hits and their packed ids, in matching order."""
        cache = pa.Table.from_batches(self._memo, _CACHE_SCHEMA)
        indices = pc.index_in(cache["chunk"], chunks)
        return (
            indices.drop_null().to_numpy(),
            cache["ids"].filter(indices.is_valid()).chunks,
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._memo and len(self._memo[-1]) < _CHUNKS_PER_CALL:
            entries = pa.concat_batches([self._memo.pop(), entries])
        self._memo.append(entries)
        cumulative_bytes = np.cumsum([batch.nbytes for batch in self._memo])
        if cumulative_bytes[-1] > self._limit:
            del self._memo[cumulative_bytes.searchsorted(0.75 * self._limit) :]


class HuggingFaceTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer that encodes special token strings as ordinary text."""

    def __init__(self, definition: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKER)
            )

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Encode whole texts to token ids."""
        return Ragged.from_bytes(
            pa.array(self._packed(self._separately, texts.to_pylist()), pa.binary()),
            TOKEN_ID_DTYPE,
        )

    def encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each chunk. Plain words are concatenated before encoding to halve the cost."""
        texts = [chunk.decode() for chunk in chunks]
        word_mask = [text[0] == " " and text[1:].isalpha() for text in texts]
        words = self._packed(
            self._in_a_row, [text for text, is_word in zip(texts, word_mask) if is_word]
        )
        non_words = self._packed(
            self._separately,
            [text for text, is_word in zip(texts, word_mask) if not is_word],
        )
        return [next(words if is_word else non_words) for is_word in word_mask]

    @staticmethod
    def _packed(
        encode: Callable[[list[str]], Ragged], texts: list[str]
    ) -> Iterator[bytes]:
        for start, end in block_boundaries(
            np.fromiter(map(len, texts), np.int64), _BYTES_PER_CALL
        ):
            yield from encode(texts[start:end]).to_bytes().to_numpy(
                zero_copy_only=False
            ).tolist()

    def _separately(self, texts: list[str]) -> Ragged:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return Ragged(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )

    def _in_a_row(self, words: list[str]) -> Ragged:
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._separately(words)
        return Ragged(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to encode the chunks from ``split_chunks`` independently."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    extra_normalizers = [
        step
        for step in get_steps("normalizer", "normalizers")
        if step["type"] not in ("NFC", "Lowercase")
    ]
    if not all(token["special"] for token in config["added_tokens"]):
        return False
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not extra_normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            last,
        ]:
            return (
                pattern == _WORD_PATTERN
                and last["type"] == "ByteLevel"
                and extra_normalizers in ([], [collapse_whitespace])
            )
    return False


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> Callable[[pa.Array], Ragged]:
    """Return the worker's cached encoder for a ``tokenizers`` JSON definition. It adds no special tokens."""
    tokenizer = HuggingFaceTokenizer(definition)
    if _supports_chunked_encoding(json.loads(definition)):
        return ChunkEncoder(tokenizer.encode_chunks)
    return tokenizer.encode_texts


def encode_documents(texts: pa.Array, definition: bytes, end_id: int) -> Ragged:
    """Encode each text to token ids and append ``end_id``."""
    ids = load_encoder(definition)(texts)
    return Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id),
        ids.offsets + np.arange(len(ids) + 1),
    )
