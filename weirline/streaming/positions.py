"""Start positions for a file stream with a new checkpoint: the earliest record, or after all existing files.

Spark's file source has no such option. To skip a backlog, the job is first run once with a filter that excludes
every file. The source then marks the backlog files as processed in the checkpoint without opening them,
and the sinks and state store commit an empty batch. What is skipped therefore depends only on arrival, never on
record or file timestamps.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal, TypeVar, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline.sources.catalog import Schema
from weirline.sources.files import exists, list_names, read_text_file, write_note
from weirline.streaming.runs import Pace, StreamSource, await_all, open_stream

StartPosition = Literal["earliest", "latest"]
Queries = TypeVar("Queries", StreamingQuery, list[StreamingQuery])


@dataclass(frozen=True)
class Run:
    """A single job run: its input ``stream``, its ``pace`` settings and its run ``number`` for the checkpoint."""

    stream: DataFrame
    pace: Pace
    number: int


def start_from_position(
    spark: SparkSession,
    position: StartPosition,
    launch: Callable[[Run], Queries],
    *,
    records: StreamSource,
    schema: Schema,
    file_format: str,
    checkpoint: str,
    pace: Pace,
) -> Queries:
    """Open a stream and ``launch`` a job's queries on it. Their checkpoints must be at or under ``checkpoint``.

    ``position`` applies only until the first successful start, even one that finds no records. Later runs resume
    from the checkpoint, so they process everything that arrived while the job was stopped.
    """
    if position not in get_args(StartPosition):
        raise ValueError(
            f"The start position must be one of {get_args(StartPosition)}, not {position!r}"
        )
    if position == "latest" and isinstance(records, DataFrame):
        raise ValueError(
            "A connector's stream takes its start position from the connector's own options"
        )
    run_count_path = f"{checkpoint}/_runs"
    if exists(spark, run_count_path):
        run_count = int(read_text_file(spark, run_count_path) or 1)
    else:
        run_count = int(any(list_names(spark, checkpoint)))
    if position == "latest" and not run_count:
        write_note(spark, run_count_path, "0")
        skip_pace = replace(pace, live=False, files_per_batch=None)
        empty_stream_df = open_stream(
            spark, records, schema, skip_pace, file_format
        ).where("_metadata.file_size < 0")
        skip_queries = launch(Run(empty_stream_df, skip_pace, 0))
        await_all(skip_queries if isinstance(skip_queries, list) else [skip_queries])
    stream_df = open_stream(spark, records, schema, pace, file_format)
    write_note(spark, run_count_path, str(run_count + 1))
    return launch(Run(stream_df, pace, run_count + 1))
