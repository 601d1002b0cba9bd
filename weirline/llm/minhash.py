"""b-bit MinHash sketches of shingle sets: LSH band keys to find candidates, and packed signatures to compare them.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity ``J``.
A signature keeps only the lowest ``b`` bits of each minimum. Different minima then collide with probability
``c = 2 ** -b``, so a fraction ``p`` of matching fields estimates ``J`` as ``(p - c) / (1 - c)``. See Li and König,
"b-Bit Minwise Hashing" (WWW 2010). The sets are tiny relative to the hash space, so the paper's two constants both
reduce to ``c``.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import exp, lgamma, log
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, shiftrightunsigned

from weirline.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64
from weirline.llm.shingles import shingle_sets
from weirline.llm.tasks import Columns, map_texts

# Sized so that a block's hashes and their permuted copy should fit in the CPU cache.
_BLOCK_BYTES = 1 << 18
_SKETCH_SCHEMA = "doc_id bigint, size bigint, digest binary, bands array<bigint>, signature array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme over ``width``-word shingles, with ``bands * rows`` minima truncated to ``bits`` bits each."""

    width: int = 5
    bands: int = 40
    rows: int = 5
    bits: int = 2

    def __post_init__(self):
        if min(self.width, self.bands, self.rows) < 1 or self.bits not in (
            1,
            2,
            4,
            8,
            16,
        ):
            raise ValueError(
                "width, bands and rows must be positive, and bits 1, 2, 4, 8 or 16"
            )

    @property
    def orders(self) -> int:
        return self.bands * self.rows

    @property
    def signature_words(self) -> int:
        return -(-self.orders * self.bits // 64)

    def sketch(self, texts_df: DataFrame) -> DataFrame:
        """Compute the ``size``, 128-bit ``digest``, ``bands`` and ``signature`` of each row's shingle set.

        Texts must not be null. An empty set has a null digest, no bands and an empty signature.
        """

        def sketch_block(block: pa.RecordBatch) -> Columns:
            shingles = shingle_sets(block["text"], self.width)
            minima = self.minima(shingles)
            row_offsets = np.cumsum(np.append(0, shingles.lengths > 0))
            matrices = {"bands": self.band_keys(minima), "signature": self.pack(minima)}
            list_columns = {
                name: Ragged(rows.ravel(), row_offsets * rows.shape[1])
                for name, rows in matrices.items()
            }
            return {
                "doc_id": block["doc_id"],
                "size": shingles.lengths,
                "digest": [
                    xxhash.xxh3_128_digest(row) if len(row) else None
                    for row in shingles
                ],
                **{name: rows.to_lists() for name, rows in list_columns.items()},
            }

        return map_texts(texts_df, sketch_block, _SKETCH_SCHEMA, _BLOCK_BYTES)

    def minima(self, shingles: Ragged) -> np.ndarray:
        """Return one row of MinHash values for each non-empty shingle set.

        Shingles are already hashed, so multiplying by an odd constant is a sufficient permutation. The minima are
        mixed afterwards, since the low bits of a product depend only on the low bits of its factors.
        """
        hashes = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1][shingles.lengths > 0]
        multipliers = (
            mix64(
                np.arange(1, self.orders + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        # Avoid a zero hash, which would be the minimum under every permutation.
        hashes |= 1
        min_hashes = np.empty((self.orders, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return mix64(min_hashes.T.astype(np.uint64, order="C"))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band's index and untruncated minima into an LSH bucket key."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys + minima[:, row :: self.rows])
        return keys

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, zero-padding the last word."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = np.zeros((len(minima), self.signature_words * len(shifts)), np.uint64)
        fields[:, : self.orders] = minima & np.uint64((1 << self.bits) - 1)
        return np.bitwise_or.reduce(
            fields.reshape(-1, self.signature_words, len(shifts)) << shifts, axis=2
        )

    def similarity(self, a: Column, b: Column) -> Column:
        """Return an unbiased Jaccard similarity estimate from two signatures. It can be slightly negative."""
        low_bit_mask = (
            np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1)).view(np.int64).item()
        )

        def count_mismatches(word_idx: int) -> Column:
            difference = a[word_idx].bitwiseXOR(b[word_idx])
            shifted = [
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        return self._corrected(
            self.orders
            - reduce(add, map(count_mismatches, range(self.signature_words)))
        )

    def least_estimate(self, similarity: float, risk: float) -> float:
        """Return a cutoff that the estimate for sets of this similarity falls below with probability at most ``risk``."""
        p_collision, n = 0.5**self.bits, self.orders
        p_match = p_collision + (1 - p_collision) * similarity
        if p_match >= 1:
            return self._corrected(n - 0.5)
        binomial_pmf = (
            exp(
                lgamma(n + 1)
                - lgamma(k + 1)
                - lgamma(n - k + 1)
                + k * log(p_match)
                + (n - k) * log(1 - p_match)
            )
            for k in range(n)
        )
        return self._corrected(
            sum(cdf <= risk for cdf in accumulate(binomial_pmf)) - 0.5
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity share no LSH band."""
        return (1 - similarity**self.rows) ** self.bands

    def _corrected(self, n_matches):
        p_collision = 0.5**self.bits
        return (n_matches / self.orders - p_collision) / (1 - p_collision)
