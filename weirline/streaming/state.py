"""Keyed state for update streams: tracks the value that each update replaces, regardless of its age.

An update is a row of ``key``, ``field``, ``version`` and ``value``, and a field takes the value of its highest
version. Spark's state store holds the current values and is queried once per key in a batch, so the cost of a batch
is independent of history length. It returns only the state prior to the batch. Updates within the batch are
ordered using sliced window functions, so even a hot key with a third of the rows does not overload a single task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.internal import InternalFunction

from weirline.operators.ordered import preceding_max, with_running
from weirline.session import distribute_library

UPDATE_COLUMNS = ["key", "field", "version", "value"]
_UPDATES_SCHEMA = "key string, field string, version bigint, value string"
_KEEP_NULLS_OPTIONS = pc.ScalarAggregateOptions(skip_nulls=False, min_count=0)
# State that never expires must be stored on disk rather than on the heap, and a batch should upload only its changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_prior_state(updates_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """For each key in a micro-batch, return the latest pre-batch updates to ``fields``, flagged ``is_standing``.

    A batch adds at most one update per key and field to the state, which retains the latest two. The prior state
    is therefore the latest retained update that did not come from the current batch.

    Only ``value`` may be null. Start the query in 'update' output mode with ``STATE_STORE_SETTINGS``.
    """
    distribute_library(updates_df.sparkSession)
    pre_deduplicated_df = updates_df.select(*UPDATE_COLUMNS).mapInArrow(
        _deduplicate_each_batch, _UPDATES_SCHEMA
    )
    latest_df = pre_deduplicated_df.repartition("key").mapInArrow(
        _deduplicate_across_batches, _UPDATES_SCHEMA
    )
    # In a stream, current_timestamp() is the batch timestamp. On equal versions, the earlier batch takes precedence.
    batch_priority = -unix_micros(current_timestamp())
    update = struct("version", "seniority", "field", "value")

    def collect_latest_two(field: str) -> Column:
        return InternalFunction.collect_top_k(
            when(col("field") == field, update), 2, False
        )

    def get_prior_update(retained_updates: Column) -> Column:
        return get(
            F.filter(retained_updates, lambda x: x["seniority"] != batch_priority), 0
        )

    grouped = latest_df.withColumn("seniority", batch_priority).groupBy("key")
    state_df = grouped.agg(array(*map(collect_latest_two, fields)).alias("kept"))
    prior_state_df = state_df.select(
        "key", inline(array_compact(transform("kept", get_prior_update)))
    )
    return prior_state_df.select(*UPDATE_COLUMNS, lit(True).alias("is_standing"))


def _latest(updates: pa.Table) -> list[pa.RecordBatch]:
    grouped = updates.sort_by("version").group_by(["key", "field"], use_threads=False)
    latest_updates = grouped.aggregate(
        [(name, "last", _KEEP_NULLS_OPTIONS) for name in ("version", "value")]
    )
    return latest_updates.rename_columns(UPDATE_COLUMNS).to_batches()


def _deduplicate_each_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest update per key and field in each Arrow batch, so a hot key sends few rows to the shuffle."""
    for batch in batches:
        yield from _latest(pa.table(batch))


def _deduplicate_across_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        yield from _latest(pa.Table.from_batches(buffered_batches))


def compute_state_transitions(batch_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each update's ``key`` and ``version``, with structs of the key's fields ``before`` and ``after`` it.

    ``batch_df`` holds the updates and their ``get_prior_state`` rows. A field that was never set is null. An update
    that is no newer than the prior state, such as a redelivered one, leaves the two structs equal.
    """

    def get_field_update(field: str) -> Column:
        return when(col("field") == field, struct("version", "value"))

    def build_state_struct(updates: Sequence[Column]) -> Column:
        return struct(
            *[update["value"].alias(field) for field, update in zip(fields, updates)]
        )

    is_new = col("is_standing").isNull()
    before_cols = {f"_before_{field}": field for field in fields}
    measures = {
        name: preceding_max(get_field_update(field))
        for name, field in before_cols.items()
    }
    running_df = with_running(
        batch_df.select(*UPDATE_COLUMNS, "is_standing"),
        ["key"],
        [is_new, col("version")],
        measures,
    )
    before = [col(name) for name in before_cols]
    after = [
        greatest(name, get_field_update(field)) for name, field in before_cols.items()
    ]
    return running_df.where(is_new).select(
        "key",
        "version",
        build_state_struct(before).alias("before"),
        build_state_struct(after).alias("after"),
    )
