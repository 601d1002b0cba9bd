"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of document batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """Build from an Arrow string or binary array of packed ``dtype`` values. It must not contain nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter values by the boolean mask ``keep``, preserving all rows."""
        indices = np.flatnonzero(keep)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one element per value."""
        totals = np.zeros(
            len(self), np.float64 if terms.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        ordered = self.with_values(self.values.copy())
        for row in ordered:
            row.sort()
        is_run_start = np.ones(len(ordered.values) + 1, bool)
        is_run_start[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            ordered.values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are viewed as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's packed values."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )
