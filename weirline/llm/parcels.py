"""Shuffle arrays of hashes as packed rows that stay densely filled regardless of the bucket count.

A parcel is one packed row: the hashes going from one source to one bucket, plus integer metadata for each hash.
With millions of buckets, a direct shuffle would leave a single hash per row, so rows are routed in several hops, as
in radix partitioning. Each hop resolves one more digit of the bucket id and keeps the source's higher digits. A
source therefore emits at most ``fan_out`` rows, and an intermediate bucket is about the size of a final one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from weirline.llm.arrays import Ragged, run_offsets
from weirline.llm.tasks import Columns
from weirline.session import get_shuffle_partitions

PARCEL_SCHEMA = "bucket bigint, hashes binary, details binary"
BUCKETS_PER_TASK = 16

# The hash array, followed by one array per metadata column.
Contents = Sequence[np.ndarray]


@dataclass(frozen=True)
class Partitioner:
    """Multi-hop radix partitioner. ``address`` maps a hash and its ``details`` metadata columns to a bucket id."""

    buckets: int
    fan_out: int
    details: int
    address: Callable[[Contents], np.ndarray]

    @property
    def hops(self) -> int:
        return next(
            num_hops for num_hops in count(1) if self.fan_out**num_hops >= self.buckets
        )

    def origin(self, partition_id: int) -> int:
        """Return an input partition's source bucket. It is deterministic, so task retries route identically."""
        return partition_id % -(-self.buckets // self.fan_out) * self.fan_out

    def packed(self, contents: Contents, source_bucket: int, hop: int = 1) -> Columns:
        """Pack hashes and their metadata into one row per next-hop ``bucket``."""
        modulus = self.fan_out**hop
        low_digits = self.address(contents) % modulus
        order = np.argsort(
            low_digits.astype(np.min_scalar_type(low_digits.max(initial=0))),
            kind="stable",
        )
        offsets = run_offsets(low_digits[order])
        metadata = Ragged(np.column_stack(contents[1:])[order], offsets)
        return {
            "bucket": source_bucket
            - source_bucket % modulus
            + low_digits[order[offsets[:-1]]],
            "hashes": Ragged(contents[0][order], offsets).to_bytes(),
            "details": list(map(zstandard.ZstdCompressor(1).compress, metadata)),
        }

    def unpacked(self, packed_rows: pa.Table) -> Contents:
        metadata = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                packed_rows["details"].to_pylist(),
            )
        )
        hashes = np.frombuffer(b"".join(packed_rows["hashes"].to_pylist()), np.uint64)
        return hashes, *np.frombuffer(metadata, np.int64).reshape(-1, self.details).T

    def forwarded(self, hop: int, packed_rows: pa.Table) -> pa.Table:
        """Repack the rows of one intermediate bucket for the next hop."""
        return pa.table(
            self.packed(
                self.unpacked(packed_rows), packed_rows["bucket"][0].as_py(), hop
            ),
            packed_rows.schema,
        )

    def delivered(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle rows packed for the first hop through the remaining hops, and group them by destination bucket."""
        for hop in range(2, self.hops + 1):
            packed_df = self._after_hop(hop, packed_df)
        return self.by_bucket(packed_df)

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Repartition and group by ``bucket``, scaling the partition count with the number of buckets."""
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession), self.buckets // BUCKETS_PER_TASK
        )
        return df.repartition(num_partitions, "bucket").groupBy("bucket")

    def _after_hop(self, hop: int, packed_df: DataFrame) -> DataFrame:
        return self.by_bucket(packed_df).applyInArrow(
            lambda group: self.forwarded(hop, group), PARCEL_SCHEMA
        )
