"""Running array code on the executors, over blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.llm.arrays import Ragged, lengths_to_offsets, run_offsets
from weirline.llm.corpus import sanitise_text
from weirline.session import distribute_library
from weirline.sources.catalog import as_struct

# Working arrays are some tens of times as large as the text they come from.
BLOCK_BYTES = 1 << 20
_SHARD_LENGTH = 1 << 10

Columns = Mapping[str, Any]


def block_boundaries(
    sizes: np.ndarray, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut rows into runs that exceed ``limit`` by less than their last row. No row is divided."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``, which must not be null."""
    for batch in batches:
        for start, end in block_boundaries(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[start:end]


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its columns by name."""
    distribute_library(rows.sparkSession)
    layout = to_arrow_schema(as_struct(schema))

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, layout) for columns in compute(batches)
        )

    return rows.mapInArrow(batches_of, schema)


def map_texts(
    texts: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Turn each block of rows with a ``text`` into any number of rows."""
    return map_partitions(
        texts, lambda batches: map(compute, iter_text_blocks(batches, limit)), schema
    )


def sum_over_texts(
    texts: DataFrame, compute: Callable[[pa.Array], np.ndarray], length: int
) -> np.ndarray:
    """The sum of the vectors that ``compute`` gives for all blocks of texts.

    Each task adds up its own, and those sums are added in shards on the executors, so one vector comes back.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            (compute(block["text"]) for block in iter_text_blocks(batches)),
            np.zeros(length),
        )
        firsts = range(0, length, _SHARD_LENGTH)
        yield {
            "first": firsts,
            "sums": [
                total[first : first + _SHARD_LENGTH].tobytes() for first in firsts
            ],
        }

    def of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shards: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, sums in zip(
                batch["first"].to_pylist(), Ragged.from_bytes(batch["sums"], np.float64)
            ):
                shards[first] = shards.get(first, 0) + sums
        yield {
            "first": list(shards),
            "sums": [sums.tobytes() for sums in shards.values()],
        }

    schema = "first int, sums binary"
    shards = map_partitions(
        map_partitions(texts, of_task, schema).repartition("first"), of_shards, schema
    ).toArrow()
    return (
        np.frombuffer(b"".join(shards.sort_by("first")["sums"].to_pylist()))
        if len(shards)
        else np.zeros(length)
    )


def compute_metrics_column(
    text: Column, compute: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """A struct of measures for each text, computed block by block. A null text is empty."""
    distribute_library(SparkSession.active())
    fields = as_struct(schema)
    layout = to_arrow_schema(fields)

    def measures(texts: pa.Array) -> pa.Array:
        bounds = block_boundaries(pc.binary_length(texts).to_numpy())
        blocks = [
            pa.RecordBatch.from_pydict(compute(texts[start:end]), layout)
            for start, end in bounds
        ]
        return pa.Table.from_batches(blocks, layout).to_struct_array().combine_chunks()

    # The mark keeps the optimiser from copying the call into each filter that uses its result.
    return arrow_udf(measures, fields).asNondeterministic()(sanitise_text(text))
