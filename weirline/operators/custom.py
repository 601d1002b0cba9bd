"""Operators that apply user-defined functions.

Python functions receive whole Arrow batches, never individual rows, and no group is ever collected for a single call.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.session import distribute_library
from weirline.sources.catalog import Schema, as_struct

Values = tuple[np.ndarray, ...]
Combiner = Callable[[Values, Values], Values]


def filter_map(
    df: DataFrame,
    keep: Callable[[pd.DataFrame], pd.Series],
    map_fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: Schema,
) -> DataFrame:
    """Filter rows with the ``keep`` predicate, then map each to one row of ``schema`` with ``map_fn``.

    Both functions receive a batch as an Arrow-backed pandas DataFrame, so nullable integers keep their precision.
    Rows for which the predicate is null are dropped.
    """
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(as_struct(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.to_pandas(types_mapper=pd.ArrowDtype)
            filtered_pdf = pdf[keep(pdf).fillna(False).astype(bool)]
            if filtered_pdf.empty:
                continue
            mapped_pdf = map_fn(filtered_pdf)
            if len(mapped_pdf) != len(filtered_pdf):
                raise ValueError(
                    f"The row function turned {len(filtered_pdf)} rows into {len(mapped_pdf)}"
                )
            yield from pa.Table.from_pandas(
                mapped_pdf, arrow_schema, preserve_index=False
            ).to_batches()

    return df.mapInArrow(process_batches, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], combine: Combiner) -> DataFrame:
    """Reduce the non-key columns to one row per key. With no keys, reduce the whole DataFrame.

    ``combine`` takes two tuples of equal-length NumPy arrays, one array per column, and combines them
    element-wise. It must be associative and commutative, and the values must not be null.
    A map-side combine runs first, so each task shuffles at most one row per key.
    """
    partial_df = _fold_within_partitions(df, keys, [], combine)
    return _fold_within_partitions(
        partial_df.repartition(*keys or [1]), keys, [], combine
    )


def fold_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], combine: Combiner
) -> DataFrame:
    """Fold each key's rows left to right, sorted ascending by the ``order`` columns. With no keys, fold all rows.

    ``combine`` works as in ``reduce_by_key`` and receives the columns not in ``keys`` or ``order``, earlier rows first.
    It must be associative, but need not be commutative. Nulls sort first, and the order of ties is undefined.

    The data is range-partitioned evenly, splitting a large key across partitions if necessary. Each task folds
    its partition, and each key's partial results, one per partition it spans, are then folded in order.
    """
    # Break ties by input partition ID, so even identical rows are spread out, and deterministically on retry.
    order = [*order, "_task"]
    partitioned_df = df.withColumn("_task", spark_partition_id()).repartitionByRange(
        *keys, *order
    )
    partial_df = _fold_within_partitions(partitioned_df, keys, order, combine)
    return _fold_within_partitions(
        partial_df.repartition(*keys or [1]), keys, order, combine
    ).drop(*order)


def _fold_within_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], combine: Combiner
) -> DataFrame:
    """Fold each partition to one row per key, keeping the ``order`` values of the key's first row."""
    distribute_library(df.sparkSession)

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            folded = _fold_runs(
                pa.concat_batches([*pending, batch]), list(keys), list(order), combine
            )
            # The last key may continue in the next batch.
            pending = [folded.slice(len(folded) - 1)]
            yield folded.slice(0, len(folded) - 1)
        yield from pending

    return (df.sortWithinPartitions(*keys, *order) if keys or order else df).mapInArrow(
        fold_batches, df.schema
    )


def _fold_runs(
    batch: pa.RecordBatch, keys: list[str], order: list[str], combine: Combiner
) -> pa.RecordBatch:
    """Fold each run of equal keys into one row. Each pass combines adjacent pairs, halving every run."""
    value_cols = [name for name in batch.schema.names if name not in keys + order]
    if any(batch[name].null_count for name in value_cols):
        raise ValueError("Values to fold must not be null")
    values = [
        batch[name].to_numpy(zero_copy_only=False, writable=True) for name in value_cols
    ]
    if keys:
        keys_pdf = batch.select(keys).to_pandas(types_mapper=pd.ArrowDtype)
        index_in_run = (
            keys_pdf.groupby(keys, dropna=False, sort=False).cumcount().to_numpy()
        )
    else:
        index_in_run = np.arange(len(batch))
    run_starts = np.flatnonzero(index_in_run == 0)

    while index_in_run.any():
        is_left = index_in_run % 2 == 0
        right = np.flatnonzero(~is_left)
        combined = combine(
            tuple(column[right - 1] for column in values),
            tuple(column[right] for column in values),
        )
        for column, result in zip(values, combined, strict=True):
            column[right - 1] = result
        values, index_in_run = [column[is_left] for column in values], index_in_run[
            is_left
        ] // 2

    columns = {name: batch[name].take(run_starts) for name in keys + order} | dict(
        zip(value_cols, values)
    )
    return pa.RecordBatch.from_pydict(columns, batch.schema)


def measure_groups(
    df: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[DataFrame], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group with the named aggregations returned by ``build_aggs``.

    These are native aggregate expressions, so Spark can partially aggregate them within each partition.
    For an aggregation that needs Python, see ``mergeable.aggregate_groups``.
    """
    return df.groupBy(*keys).agg(
        *[column.alias(name) for name, column in build_aggs(df).items()]
    )
