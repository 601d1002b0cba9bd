"""Running totals, ranks and forward/backward fills over groups of any size, including the whole table.

A standard window sends each group to a single task. These operators instead range-partition the table into
slices of roughly equal size. The window runs within each slice, and a group that spans a boundary gets one
carry-over value from its preceding slices. Boundaries are sampled, but affect only load balance, not results.

Sort orders are lists of ascending expressions. Negate a number to sort descending; see also ``nulls_last``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from weirline.operators.joins import lookup_join
from weirline.session import get_shuffle_partitions
from weirline.sources.scratch import materialise

# Inputs with at most this many rows are too small to benefit from range partitioning.
ONE_TASK_ROWS = 50_000
# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 4
MIN_SLICES = 128
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """The definition of a running aggregate.

    ``aggregate`` accumulates ``value`` over sorted rows, and ``slice_total`` computes the same result for a whole
    slice without sorting it. ``extend`` combines the carry-over from preceding slices with the slice's local value.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    slice_total: Column
    extend: Callable[[Column, Column], Column]
    backward: bool = False
    includes_row: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row. Nulls count as zero."""
    return RunningAggregate(
        value,
        F.sum,
        F.sum(value),
        lambda carry, local: zeroifnull(carry) + zeroifnull(local),
    )


def nearest_non_null(value: Column, *, backward: bool = False) -> RunningAggregate:
    """Define a fill using the nearest non-null value at or before the current row, or at or after it if ``backward``."""
    agg_fn = min_by if backward else max_by
    return RunningAggregate(
        value,
        aggregate=lambda column: last(column, ignorenulls=True),
        slice_total=agg_fn(value, when(value.isNotNull(), col("_key"))),
        extend=lambda carry, local: coalesce(local, carry),
        backward=backward,
    )


def preceding_max(value: Column) -> RunningAggregate:
    """Define a running maximum of non-null values, excluding the current row."""
    return RunningAggregate(value, F.max, F.max(value), greatest, includes_row=False)


def nulls_last(*names: str) -> list[Column]:
    """Return sort expressions that order each column ascending with nulls last."""
    return [expr for name in names for expr in (col(name).isNull(), col(name))]


def with_running(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each window partition. ``order`` must not produce large groups of ties."""
    row_count = rows.count()
    if row_count <= ONE_TASK_ROWS:
        window_columns = {
            name: _running_value(agg, lit(None), partition_by, order)
            for name, agg in aggregates.items()
        }
        return rows.withColumns(window_columns)

    group_key = _to_struct([col(name) for name in partition_by] or [lit(0)])
    sort_key = struct(group_key.alias("_group"), _to_struct(order).alias("_order"))
    boundaries = _sample_boundaries(rows.select(sort_key.alias("key")), row_count)
    key_type = rows.select(sort_key).dtypes[0][1]

    # Each boundary falls in one group, so both broadcasts hold at most two rows per slice. All other
    # groups need no sort key or binary search: their rows stay together in slice 0 of their group.
    boundaries_df = rows.sparkSession.range(1, numPartitions=1).select(
        inline(_boundaries_literal(boundaries, key_type))
    )
    boundary_groups = boundaries_df.select(
        "_group", lit(True).alias("_is_cut")
    ).distinct()
    flagged_df = rows.withColumn("_group", group_key).join(
        broadcast(boundary_groups), "_group", "left"
    )
    sliced_df = _with_slice_id(
        flagged_df.withColumn("_key", when(col("_is_cut"), sort_key.cast(key_type))),
        boundaries,
        key_type,
    )
    slice_totals = (
        sliced_df.where("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*[agg.slice_total.alias(name) for name, agg in aggregates.items()])
    )
    carry_columns, result_columns = [], {}
    for name, agg in aggregates.items():
        preceding_slices = _window_frame(
            ["_group"], [col("_slice")], agg.backward, last_row=-1
        )
        carry_columns.append(
            agg.aggregate(col(name)).over(preceding_slices).alias(f"_carried_{name}")
        )
        result_columns[name] = _running_value(
            agg, col(f"_carried_{name}"), [*partition_by, "_slice"], order
        )
    joined_df = sliced_df.join(
        broadcast(slice_totals.select("_group", "_slice", *carry_columns)),
        ["_group", "_slice"],
        "left",
    )
    return joined_df.withColumns(result_columns).select(*rows.columns, *aggregates)


def with_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each window partition. ``order`` must have no ties."""
    return with_running(rows, partition_by, order, {name: running_sum(lit(1))})


def with_rank(
    rows: DataFrame, name: str, order: Sequence[Column], *, dense: bool = False
) -> DataFrame:
    """Add a global rank. Ties share a rank and, unless ``dense``, leave a gap after it.

    Only distinct values are sorted, so a very frequent value does not cause skew.
    """
    keyed_df = rows.withColumn("_tie", _to_struct(order))
    tie_counts = materialise(keyed_df.groupBy("_tie").count())
    increment = lit(1) if dense else col("count")
    cumulative_df = with_running(
        tie_counts, [], [col("_tie")], {"through": running_sum(increment)}
    )
    ranks = cumulative_df.select("_tie", (col("through") - increment + 1).alias(name))
    return lookup_join(keyed_df, ranks, "_tie").drop("_tie")


def _to_struct(exprs: Sequence[Column]) -> Column:
    return struct(*[expr.alias(f"part_{index}") for index, expr in enumerate(exprs)])


def _window_frame(
    partition_by: Sequence[str], order: Sequence[Column], backward: bool, last_row: int
) -> WindowSpec:
    sort_exprs = [expr.desc() if backward else expr.asc() for expr in order]
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )


def _running_value(
    agg: RunningAggregate,
    carry: Column,
    partition_by: Sequence[str],
    order: Sequence[Column],
) -> Column:
    window = _window_frame(
        partition_by,
        order,
        agg.backward,
        last_row=Window.currentRow if agg.includes_row else -1,
    )
    return agg.extend(carry, agg.aggregate(agg.value).over(window))


def _sample_boundaries(keys: DataFrame, row_count: int) -> list[str]:
    """Sample sorted range boundaries that split the rows evenly. They are JSON-encoded to support any key type."""
    num_slices = max(
        MIN_SLICES, SLICES_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    )
    sample_df = keys.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=0
    )
    sorted_sample_df = sample_df.agg(sort_array(collect_list("key")).alias("drawn"))
    stride = ceil(size("drawn") / num_slices)
    boundaries = F.filter("drawn", lambda _, index: (index > 0) & (index % stride == 0))
    return sorted_sample_df.select(
        transform(boundaries, lambda boundary: to_json(boundary))
    ).first()[0]


def _boundaries_literal(cuts: Sequence[str], key_type: str) -> Column:
    return from_json(lit(f"[{','.join(cuts)}]"), f"array<{key_type}>")


def _with_slice_id(
    keyed_df: DataFrame, cuts: Sequence[str], key_type: str
) -> DataFrame:
    """Add ``_slice``, the number of boundaries in ``cuts`` less than or equal to the row's sort key.

    Uses a binary search that resolves one bit per step. Each step embeds only the boundaries it can probe.
    """
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for bit in reversed(range(len(cuts).bit_length())):
        probe = get(
            _boundaries_literal(cuts[(1 << bit) - 1 :: 2 << bit], key_type),
            col("_slice"),
        )
        sliced_df = sliced_df.withColumn(
            "_slice", 2 * col("_slice") + when(probe <= col("_key"), 1).otherwise(0)
        )
    return sliced_df
