"""User-defined Python aggregates over groups of any size.

Each task reduces its rows to one partial state per group, and the states are merged by tree aggregation. A task
holds one Arrow batch and one group's state at a time, so a whole group never has to fit in memory.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import Any, Protocol, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from weirline.operators.columns import named
from weirline.session import distribute_library
from weirline.sources.catalog import Schema, as_struct

State = TypeVar("State")
Batches = Iterable[pa.RecordBatch]

# A group's partial states are first merged into this many buckets, which caps the fan-in of the final merge.
LANES = 64
_GROUPS_PER_BATCH = 256
_PARTIAL = "_partial"


class MergeableAggregate(Protocol[State]):
    """A user-defined aggregate. Its state can be any picklable object and may be mutated in place.

    The result must not depend on how the rows are partitioned or ordered.
    """

    def start(self) -> State:
        """Return the initial, empty state."""

    def add(self, state: State, rows: pd.DataFrame) -> State:
        """Add a batch of the group's rows to the state. Columns use Arrow dtypes, so nullable integers stay exact."""

    def merge(self, left: State, right: State) -> State:
        """Merge two partial states."""

    def finish(self, state: State) -> Sequence[Any]:
        """Return the group's final value for each output column."""


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: MergeableAggregate,
    output_schema: Schema,
) -> DataFrame:
    """Aggregate the non-key columns, returning one row per group with its ``keys`` and the ``output_schema`` columns.

    Keys must have primitive types, and null is a valid key. With no keys this is a global aggregation, which returns
    one row even for empty input.
    """
    distribute_library(rows.sparkSession)
    keys, key_columns = list(keys), list(map(named, keys))
    key_fields = [StructField(name, rows.schema[name].dataType) for name in keys]

    def add_batch(state: State, batch: pa.RecordBatch) -> State:
        return aggregate.add(
            state, batch.drop_columns(keys).to_pandas(types_mapper=pd.ArrowDtype)
        )

    def merge_states(state: State, batch: pa.RecordBatch) -> State:
        return reduce(
            aggregate.merge,
            (pickle.loads(pickled.as_py()) for pickled in batch[_PARTIAL]),
            state,
        )

    def serialise(state: State) -> Sequence[bytes]:
        return [cloudpickle.dumps(state)]

    def reduce_groups(
        df: DataFrame,
        update_fn: Callable,
        output_fn: Callable,
        fields: Iterable[StructField],
    ) -> DataFrame:
        schema = StructType([*key_fields, *fields])
        arrow_type = pa.struct(to_arrow_schema(schema))

        def reduce_partition(batches: Batches) -> Batches:
            results = (
                (*key, *output_fn(reduce(update_fn, slices, aggregate.start())))
                for key, slices in _iter_groups(batches, keys)
            )
            while chunk := list(islice(results, _GROUPS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

        return (df.sortWithinPartitions(*key_columns) if keys else df).mapInArrow(
            reduce_partition, schema
        )

    state_fields = [StructField(_PARTIAL, BinaryType())]
    task_states = reduce_groups(rows, add_batch, serialise, state_fields).withColumn(
        "_lane", spark_partition_id() % LANES
    )
    bucket_states = reduce_groups(
        task_states.repartition(*key_columns, "_lane"),
        merge_states,
        serialise,
        state_fields,
    )
    if keys:
        shuffled_states = bucket_states.repartition(*key_columns)
    else:
        initial_state_df = rows.sparkSession.range(1, numPartitions=1).select(
            lit(serialise(aggregate.start())[0])
        )
        shuffled_states = bucket_states.union(initial_state_df).repartition(1)
    return reduce_groups(
        shuffled_states, merge_states, aggregate.finish, as_struct(output_schema)
    )


def _iter_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Yield each group's key and batch slices from batches sorted by key. A group may span multiple batches."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, tuple], pa.RecordBatch]]:
        group_id, key, last_row = 0, (), None
        for batch in filter(len, batches):
            is_group_start = _find_group_boundaries(
                pa.concat_batches(
                    [last_row or batch[:1].select(keys), batch.select(keys)]
                )
            )
            is_group_start[0] |= last_row is None
            for start, end in pairwise(
                sorted({0, *np.flatnonzero(is_group_start).tolist(), len(batch)})
            ):
                if is_group_start[start]:
                    group_id = group_id + 1
                    key = tuple(batch[name][start].as_py() for name in keys)
                yield (group_id, key), batch[start:end]
            last_row = batch[-1:].select(keys)

    for (_, key), slices in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield key, (batch_slice for _, batch_slice in slices)


def _find_group_boundaries(keys: pa.RecordBatch) -> np.ndarray:
    """Return a mask of whether each row after the first differs from the previous row.

    As in Spark's grouping, null equals null and NaN equals NaN.
    """
    is_boundary = np.zeros(len(keys) - 1, bool)
    for column in keys.columns:
        is_null, is_null_or_nan = (
            column.is_null(nan_is_null=include_nan).to_numpy(zero_copy_only=False)
            for include_nan in (False, True)
        )
        is_equal = (
            pc.equal(column[1:], column[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_boundary |= ~(
            is_equal
            | (is_null_or_nan[1:] & is_null_or_nan[:-1] & (is_null[1:] == is_null[:-1]))
        )
    return is_boundary
