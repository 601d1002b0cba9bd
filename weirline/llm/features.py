"""Sparse text features for linear models."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirline.llm.arrays import Ragged, lengths_to_offsets, ranges
from weirline.llm.tasks import block_boundaries
from weirline.llm.words import hash_ngrams, split_words

_BLOCK_ENTRIES = 1 << 16


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR layout: per-row column indices in ``columns`` and the corresponding ``values``."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def side_by_side(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate the features of matrices with the same rows. Column indices are not shifted."""
        offsets = lengths_to_offsets(sum(matrix.columns.lengths for matrix in matrices))
        columns = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        write_offsets = offsets[:-1]
        for matrix in matrices:
            indices = ranges(write_offsets, matrix.columns.lengths)
            columns[indices], values[indices] = matrix.columns.values, matrix.values
            write_offsets = write_offsets + matrix.columns.lengths
        return cls(Ragged(columns, offsets), values)

    @classmethod
    def stacked(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        offsets = lengths_to_offsets(
            np.concatenate([matrix.columns.lengths for matrix in matrices])
        )
        columns = np.concatenate([matrix.columns.values for matrix in matrices])
        return cls(
            Ragged(columns, offsets),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def __len__(self) -> int:
        return len(self.columns)

    def where(self, keep: np.ndarray) -> "SparseRows":
        """Return the rows selected by the boolean mask ``keep``."""
        entry_mask = np.repeat(keep, self.columns.lengths)
        return SparseRows(
            Ragged(
                self.columns.values[entry_mask],
                lengths_to_offsets(self.columns.lengths[keep]),
            ),
            self.values[entry_mask],
        )

    @cached_property
    def _blocks(self) -> list[tuple[slice, Ragged, np.ndarray]]:
        """Row blocks as (row slice, columns, values), used to avoid temporary arrays the size of the matrix."""
        blocks = []
        for start, end in block_boundaries(self.columns.lengths, _BLOCK_ENTRIES):
            offsets = self.columns.offsets[start : end + 1]
            entries = slice(offsets[0], offsets[-1])
            columns = Ragged(self.columns.values[entries], offsets - offsets[0])
            blocks.append((slice(start, end), columns, self.values[entries]))
        return blocks

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        weights = weights.astype(np.float32, copy=False)
        sums = np.zeros(len(self))
        for rows, columns, values in self._blocks:
            sums[rows] = columns.sums(weights.take(columns.values) * values)
        return sums

    def transposed_dot(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ row_weights``."""
        sums = np.zeros(num_features)
        for rows, columns, values in self._blocks:
            np.add.at(
                sums,
                columns.values,
                np.repeat(row_weights[rows], columns.lengths) * values,
            )
        return sums


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing of case-sensitive word and character n-grams, with ``2 ** bits`` columns per n-gram order.

    Each value is the square root of the n-gram's relative frequency within its order, which normalises for
    text length. For each order, word n-grams that end in a repeated word share one column, since the
    repetition is more informative than the word itself.
    """

    word_orders: tuple[int, ...] = (1, 2)
    character_orders: tuple[int, ...] = (1, 3)
    bits: int = 16

    @property
    def width(self) -> int:
        return len(self.word_orders + self.character_orders) << self.bits

    def __call__(self, texts: pa.Array) -> SparseRows:
        matrices = []
        for order_index, ngrams in enumerate(self._grams(texts)):
            feature_indices = (ngrams.values >> np.uint64(64 - self.bits)).astype(
                np.int32
            ) + np.int32(order_index << self.bits)
            columns, counts = ngrams.with_values(feature_indices).tally()
            matrices.append(
                SparseRows(
                    columns,
                    np.sqrt(counts / np.repeat(ngrams.lengths, columns.lengths)),
                )
            )
        return SparseRows.side_by_side(matrices)

    def _grams(self, texts: pa.Array) -> Iterator[Ragged]:
        words = split_words(texts).hashes()
        for order in self.word_orders:
            ngrams = hash_ngrams(words, order)
            if order > 1:
                last_word_indices = ranges(
                    words.offsets[:-1] + order - 1, ngrams.lengths
                )
                ngrams.values[
                    words.values[last_word_indices]
                    == words.values[last_word_indices - 1]
                ] = 0
            yield ngrams
        code_points = np.frombuffer(
            Ragged.from_bytes(texts).values.tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        characters = Ragged(
            code_points.astype(np.uint64),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        )
        yield from (hash_ngrams(characters, order) for order in self.character_orders)
