"""Split a batch of texts into words, lines and n-grams, and compute their 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    lengths_to_offsets,
    ranges,
)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within ``data``. ``starts`` has one row per text."""

    data: np.ndarray
    starts: Ragged
    ends: np.ndarray

    @cached_property
    def _eights(self) -> np.ndarray:
        """A sliding view of the eight bytes at each offset, as little-endian uint64 values."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each span as a little-endian uint64, zero-padding shorter spans."""
        starts = self.starts.values
        return self._eights[starts] & _PREFIX_MASKS[np.minimum(self.ends - starts, 8)]

    def hashes(self) -> Ragged:
        """Hash the full contents of each span in eight-byte chunks."""
        starts = self.starts.values
        sizes = self.ends - self.starts.values
        hashes = mix64(self.heads()) + sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_spans = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_spans] - 1) // 8
        chunk_indices = ranges(1, extra_chunks)
        offsets = np.repeat(starts[long_spans], extra_chunks) + 8 * chunk_indices
        chunks = (
            self._eights[offsets]
            & _PREFIX_MASKS[
                np.minimum(np.repeat(self.ends[long_spans], extra_chunks) - offsets, 8)
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunks)[:-1],
        )
        return self.starts.with_values(mix64(hashes))


def to_terminated_bytes(texts: pa.Array) -> Ragged:
    """Encode each text as UTF-8 with a trailing newline, so that words and lines never cross text boundaries."""
    return Ragged.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def find_runs(content: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where ``mask`` is true. The mask must be false for newlines."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Spans(
        content.values, Ragged(starts, np.searchsorted(starts, content.offsets)), ends
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array) -> Spans:
    """Split each text into words on ASCII whitespace."""
    content = to_terminated_bytes(texts)
    return find_runs(content, is_word_byte(content.values))


def split_lines(content: Ragged) -> Spans:
    """Split newline-terminated texts into lines, excluding the newlines."""
    ends = np.flatnonzero(content.values == 0x0A)
    starts = np.concatenate([[0], ends + 1])[:-1]
    return Spans(
        content.values, Ragged(starts, np.searchsorted(starts, content.offsets)), ends
    )


def hash_ngrams(tokens: Ragged, n: int) -> Ragged:
    """Hash the n-grams of each row, in order. Rows with fewer than ``n`` tokens produce no hashes."""
    count = max(len(tokens.values) - n + 1, 0)
    hashes = tokens.values[:count] + np.uint64(n)
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens.values[shift : shift + count]
    within_row = tokens.rows[:count] == tokens.rows[n - 1 : n - 1 + count]
    return Ragged(
        mix64(hashes[within_row]),
        lengths_to_offsets(np.maximum(tokens.lengths - n + 1, 0)),
    )
