"""Helpers for opening streams, starting queries and awaiting their termination."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirline.session import overriding, get_shuffle_partitions
from weirline.sources.catalog import Schema, table_path
from weirline.streaming.windows import count_late_events

log = logging.getLogger(__name__)

# A landing directory for record files, or a streaming DataFrame from any connector.
StreamSource = str | DataFrame

_POLL_SECONDS = 5
_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partition settings for a streaming job.

    By default the job processes the available data and stops, which suits scheduled runs. A ``live`` job keeps
    running and triggers every ``interval``. Both modes resume from the same checkpoint.

    Each state partition writes a few files per batch, and adaptive query execution cannot coalesce these partitions.
    ``state_partitions`` sets their number for a new checkpoint, overriding the session's shuffle partitions.
    """

    live: bool = False
    interval: str = "20 seconds"
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval} if self.live else {"availableNow": True}
        )

    @classmethod
    def one_off(cls, spark: SparkSession, files_per_batch: int | None = None) -> "Pace":
        """Cap state partitions at the core count, for a checkpoint that no later cluster will resume from."""
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        return cls(files_per_batch=files_per_batch, state_partitions=num_partitions)


def open_stream(
    spark: SparkSession,
    source: StreamSource,
    schema: Schema,
    pace: Pace,
    file_format: str,
) -> DataFrame:
    """Open a file stream with the given schema. A DataFrame source is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", "true")
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.load(source)


def get_table_stream_path(data_dir: str, name: str) -> str:
    """Return a glob path for streaming a Parquet table. The file source accepts a single file only via a glob."""
    return table_path(data_dir, f"{{{name}}}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    pace: Pace,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query from its checkpoint, using ``pace`` and the per-query config overrides in ``settings``."""
    query_conf = dict(settings or {})
    if pace.state_partitions not in (None, get_shuffle_partitions(spark)):
        query_conf["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    # A query takes a snapshot of the session config when it starts.
    with _start_lock, ExitStack() as overrides:
        for name, value in query_conf.items():
            overrides.enter_context(overriding(spark, name, value))
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**pace.trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> int:
    """Wait for all queries to terminate. The first failure stops the others and is raised.

    While waiting, log each batch that dropped late events, noting when the count is an estimate.
    Return the total number of dropped events across all queries.
    """
    active_queries = list(queries)
    last_progress = {}
    dropped_count = 0
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for query in queries:
                for progress in query.recentProgress:
                    previous = last_progress.get(query.runId)
                    # An idle query reports progress under the ID of its next batch, which has not run yet.
                    if "addBatch" not in progress.durationMs or (
                        previous and progress.batchId <= previous.batchId
                    ):
                        continue
                    last_progress[query.runId] = progress
                    if (late_events := count_late_events(progress, previous)).count:
                        log.warning(
                            "Batch %d of query %s dropped %s late events",
                            progress.batchId,
                            query.id,
                            late_events,
                        )
                        dropped_count += late_events.count
    finally:
        for query in active_queries:
            query.stop()
    return dropped_count
