"""Deterministic, hash-based sampling.

Rows are selected by a hash of their key and the seed. Unlike ``sample`` and ``randomSplit``, the result
is independent of row order, partitioning and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from weirline.operators.top import top_k

_HASH_RANGE = 1 << 53


def lot(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(lit(seed), key), lit(_HASH_RANGE)) / _HASH_RANGE


def is_held_out(key: str, fraction: float, seed: int) -> Column:
    """Return whether the row belongs to a random test set containing about ``fraction`` of all rows."""
    return lot(key, seed) < fraction


def sample_rows(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows (all if there are fewer), numbered by ``draw_no``. ``key`` must be unique."""
    return top_k(df, [lot(key, seed), col(key)], sample_size).withColumnRenamed(
        "position", "draw_no"
    )
