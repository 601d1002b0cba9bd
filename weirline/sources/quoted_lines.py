"""Reassemble CSV records whose quoted fields contain line breaks, for files of any size.

Whether a line starts inside quotes depends on all preceding lines, which is why Spark's own reader processes such
a file in a single task. However, each line is just a state transition (inside or outside quotes), and transitions
compose. Each file block is therefore evaluated for both possible initial states, and a second pass over one row
per block resolves the actual state.

A quote opens a field only at the start of that field. Elsewhere, as in ``5" disk``, it is a literal character.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    last,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from weirline.functions.delimited import ends_in_quotes
from weirline.sources.scratch import materialise

_FILE_KEY_COLUMNS = ["file_path", "delivery", "landed"]
_QUOTE_STATES = (False, True)


def join_quoted_lines(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Return one row per record, with its text as ``line``, its starting ``line_no`` and its ``file_name``.

    ``lines_df`` must be split on line feeds only, with a ``row_id`` that is consecutive within each file ``block``.
    A record's trailing carriage return is stripped and all others are preserved. An unclosed quote turns the rest
    of its file into a single record with null text.
    """
    line = col("line")
    transitions = {
        "from_outside": ends_in_quotes(line),
        "from_inside": ends_in_quotes(line, begins_inside=True),
    }
    block_window = Window.partitionBy("delivery", "block").orderBy("row_id")
    states_df = _with_quote_states(lines_df.withColumns(transitions), block_window)
    start_ids = [
        F.max(when(~col("before")[int(state)], col("row_id"))).over(block_window)
        for state in _QUOTE_STATES
    ]
    states_df = materialise(states_df.withColumn("starts", array(*start_ids)))

    blocks_df = materialise(_blocks(states_df).withColumn("file_path", file_name))
    entry_state = col("entry")
    resolved_df = states_df.join(blocks_df, ["delivery", "block"]).withColumns(
        {
            "line_no": coalesce(
                col("starts")[entry_state] + col("shift"), "carried_start"
            ),
            "is_first": ~col("before")[entry_state],
            "is_last": ~col("after")[entry_state],
        }
    )
    is_unclosed = col("line_no").eqNullSafe(col("unclosed"))
    is_single_line = col("is_first") & col("is_last")
    single_line_df = resolved_df.where(is_single_line | (is_unclosed & col("is_first")))
    text = array_join(
        sort_array(collect_list(struct("block", "row_id", "line")))["line"], "\n"
    )
    multi_line_df = (
        resolved_df.where(~is_single_line & ~is_unclosed)
        .groupBy(*_FILE_KEY_COLUMNS, "line_no")
        .agg(text.alias("line"))
    )
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return multi_line_df.union(
        single_line_df.select(*_FILE_KEY_COLUMNS, "line_no", when(is_single_line, line))
    ).withColumn("line", stripped_line)


def _with_quote_states(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add flags for being inside quotes ``before`` and ``after`` each row, for both possible initial states.

    A row's transition (``from_outside``, ``from_inside``) preserves, flips or sets the state. The current state is
    therefore the last one set, or else the initial one, with all subsequent flips applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_flipped = col("is_flipped")
    parity_df = transitions_df.withColumn(
        "is_flipped",
        count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1,
    )
    last_set = last(
        when(from_outside == from_inside, from_outside != is_flipped), ignorenulls=True
    ).over(preceding_window)
    before = array(
        *[coalesce("last_set", lit(state)) != is_flipped for state in _QUOTE_STATES]
    )
    after = array(
        *[
            when(col("before")[int(state)], from_inside).otherwise(from_outside)
            for state in _QUOTE_STATES
        ]
    )
    return (
        parity_df.withColumn("last_set", last_set)
        .withColumn("before", before)
        .withColumn("after", after)
    )


def _blocks(states_df: DataFrame) -> DataFrame:
    """Compute each block's ``entry`` state, row ID to line number offset (``shift``) and open records' start lines."""
    last_row = max_by(struct("after", "starts"), "row_id")
    blocks_df = states_df.groupBy("delivery", "block").agg(
        last_row["after"][0].alias("from_outside"),
        last_row["after"][1].alias("from_inside"),
        last_row["starts"].alias("starts"),
        F.max("row_id").alias("last_id"),
        count("*").alias("lines"),
    )
    file_window = Window.partitionBy("delivery")
    entry_state = col("entry")
    ordered_window = file_window.orderBy("block")
    offset = F.sum("lines").over(ordered_window) - col("last_id")
    resolved_df = _with_quote_states(blocks_df, ordered_window).withColumns(
        {"entry": col("before")[0].cast("int"), "shift": offset}
    )
    last_start = F.max(col("starts")[entry_state] + col("shift"))
    has_unclosed_quote = max_by(col("after")[entry_state], "block").over(file_window)
    return resolved_df.select(
        "delivery",
        "block",
        "entry",
        "shift",
        last_start.over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("carried_start"),
        when(has_unclosed_quote, last_start.over(file_window)).alias("unclosed"),
    )
