"""Test that shuffle batches reach their buckets intact and that the batch count is bounded for any bucket count."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from weirline.llm.parcels import Partitioner
from weirline.llm.shingles import FAN_OUT


def make_modulo_partitioner(n_buckets: int, fan_out: int) -> Partitioner:
    return Partitioner(
        n_buckets,
        fan_out,
        1,
        lambda columns: (columns[0] % np.uint64(n_buckets)).view(np.int64),
    )


def split_by_bucket(outputs: list[pa.Table]) -> list[pa.Table]:
    batches = pa.concat_tables(outputs)
    return [
        batches.filter(pc.field("bucket") == bucket)
        for bucket in batches["bucket"].unique()
    ]


def test_batches_per_block_are_bounded_with_ten_million_buckets():
    partitioner = make_modulo_partitioner(10_000_000, FAN_OUT)
    hashes = np.random.default_rng(0).integers(0, 2**64, 300_000, np.uint64)
    batches = pa.table(
        partitioner.packed(
            [hashes, np.arange(len(hashes)) // 300], partitioner.origin(12345)
        )
    )
    assert partitioner.hops == 2
    assert len(batches) <= FAN_OUT
    assert batches.nbytes < 12 * len(hashes)


@pytest.mark.parametrize("buckets", [1, 4, 5, 16, 37, 64])
def test_shuffle_delivers_each_hash_exactly_once_with_bounded_skew(buckets):
    partitioner = make_modulo_partitioner(buckets, 4)
    hashes = np.random.default_rng(buckets).integers(0, 2**64, 40_000, np.uint64)
    partitions = enumerate(np.array_split(np.arange(len(hashes)), 80))
    outputs = [
        pa.table(partitioner.packed([hashes[indices], indices], partitioner.origin(i)))
        for i, indices in partitions
    ]
    for hop in range(2, partitioner.hops + 1):
        assert (
            max(
                len(partitioner.unpacked(batches)[0])
                for batches in split_by_bucket(outputs)
            )
            < 2 * len(hashes) / buckets
        )
        outputs = [
            partitioner.forwarded(hop, batches) for batches in split_by_bucket(outputs)
        ]
        assert max(map(len, outputs)) <= partitioner.fan_out
    for batches in split_by_bucket(outputs):
        received_hashes, indices = partitioner.unpacked(batches)
        assert np.array_equal(received_hashes, hashes[indices])
        assert np.array_equal(
            np.sort(indices),
            np.flatnonzero(
                partitioner.address([hashes]) == batches["bucket"][0].as_py()
            ),
        )
