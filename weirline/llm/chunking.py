"""Content-defined chunking, with a bounded cache of per-chunk summaries.

A chunk ends where the rolling Gear hash of the last 16 bytes falls below a threshold. Boundaries therefore depend
on content, so a passage is chunked the same way at any offset. See Xia et al., "FastCDC: a Fast and
Efficient Content-Defined Chunking Approach for Data Deduplication" (USENIX ATC 2016).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from weirline.llm.arrays import Ragged, mix64, lengths_to_offsets, ranges

WINDOW = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Approximate memory overhead of a Python dict entry, excluding the key's bytes.
_ENTRY_BYTES = 160


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``h = 2 * h + gear[byte]`` at each byte. Each pass doubles the window."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks of about ``2 ** bits`` bytes, capped at ``longest`` bytes."""

    bits: int = 8
    longest: int = 4096

    def __post_init__(self):
        if not 0 < self.bits <= WINDOW or self.longest < 1:
            raise ValueError(f"bits must be from 1 to {WINDOW}, and longest positive")

    def __call__(self, texts: Ragged) -> Ragged:
        """Return each text's chunk start offsets into ``texts.values``. Empty texts have no chunks."""
        candidates = (
            np.flatnonzero(gear_hashes(texts.values) < 1 << WINDOW - self.bits) + 1
        )
        candidates = np.union1d(candidates, texts.offsets)
        # Skip boundaries too close to the previous one: they would create tiny chunks or depend on the preceding text.
        boundaries = np.union1d(
            candidates[np.diff(candidates, prepend=0) >= WINDOW], texts.offsets
        )
        chunk_counts = -(-np.diff(boundaries) // self.longest)
        starts = np.repeat(boundaries[:-1], chunk_counts) + self.longest * ranges(
            0, chunk_counts
        )
        return Ragged(starts, np.searchsorted(starts, texts.offsets))


class ChunkCache:
    """A two-generation cache of chunk summaries, limited to about ``capacity`` bytes.

    ``summarise`` returns one integer per row of bytes. Entries are keyed by the full chunk content, so a hash
    collision cannot return another chunk's summary. When the young generation is full it replaces the old
    generation, evicting every chunk that has not been accessed since the previous rotation.
    """

    def __init__(self, summarise: Callable[[Ragged], np.ndarray], capacity: int):
        self.summarise = summarise
        self.capacity = capacity
        self.young: dict[bytes, int] = {}
        self.old: dict[bytes, int] = {}
        self.young_bytes = 0

    def __call__(self, chunks: Sequence[bytes]) -> np.ndarray:
        """Return the summary of each chunk. Cache misses are deduplicated and computed in one batch."""
        if 2 * self.young_bytes > self.capacity:
            self.young, self.old, self.young_bytes = {}, self.young, 0
        new_entries = {
            chunk: self.old.get(chunk) for chunk in chunks if chunk not in self.young
        }
        if misses := [
            chunk for chunk, summary in new_entries.items() if summary is None
        ]:
            content = Ragged(
                np.frombuffer(b"".join(misses), np.uint8),
                lengths_to_offsets(list(map(len, misses))),
            )
            new_entries.update(zip(misses, self.summarise(content).tolist()))
        self.young.update(new_entries)
        self.young_bytes += sum(map(len, new_entries)) + _ENTRY_BYTES * len(new_entries)
        return np.fromiter(map(self.young.__getitem__, chunks), np.int64, len(chunks))
