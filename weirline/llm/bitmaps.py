"""Parity bitmaps that give an upper bound on the overlap of two sets without reading either set.

Each token flips one bit, so common tokens cancel out and each differing bit implies at least one token in the
symmetric difference. The bound always holds, so the filter has no false negatives. It is tight for sets with up to
about as many tokens as bits; beyond that, false positives increase. See Sandes, Teodoro and Melo, "Bitmap
filter: Speeding up exact set similarity joins with bitwise operations" (Information Systems, 2020).
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from weirline.llm.arrays import Ragged, mix64

BITMAP_WORDS = 16
BITMAP_BITS = 64 * BITMAP_WORDS


def parity_bitmaps(sets: Ragged) -> Ragged:
    """Compute a parity bitmap of ``BITMAP_WORDS`` 64-bit words for each set of hashes."""
    bits = mix64(sets.values) % np.uint64(BITMAP_BITS)
    words = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(
        words, (sets.rows, bits >> np.uint64(6)), np.uint64(1) << (bits & np.uint64(63))
    )
    return Ragged(words.ravel(), BITMAP_WORDS * np.arange(len(sets) + 1))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Return whether two sets could have a Jaccard similarity of at least ``percent``.

    ``a`` and ``b`` name struct columns with the fields ``size`` (set size), ``shared`` (number of tokens
    that also occur in another set) and ``bitmap`` (parity bitmap of those shared tokens).
    """
    hamming = " + ".join(
        f"bit_count({a}.bitmap[{word}] ^ {b}.bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    max_overlap = f"({a}.shared + {b}.shared - ({hamming})) div 2"
    return expr(
        f"{100 + percent} * ({max_overlap}) >= {percent} * ({a}.size + {b}.size)"
    )
