"""Streaming song metrics over 30-minute tumbling windows of listen events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from weirline.operators.joins import fits_broadcast
from weirline.plans.music.kpis import aggregate_catalogue, parse_listen_times
from weirline.plans.music.schemas import SONGS_SCHEMA
from weirline.sources.csv_files import CsvFiles
from weirline.sources.scratch import materialise
from weirline.streaming.positions import Run, StartPosition, start_from_position
from weirline.streaming.runs import Pace, StreamSource
from weirline.streaming.sinks import append_to_folder
from weirline.streaming.state import STATE_STORE_SETTINGS
from weirline.streaming.windows import aggregate_tumbling_windows, with_event_time

WINDOW_DURATION = timedelta(minutes=30)
WATERMARK_DELAY = timedelta(minutes=10)
# Producers send user_id both quoted and unquoted. Reading it as a string gives the same value for both.
LISTEN_RECORD_SCHEMA = "user_id string, track_id string, listen_time string"
SONG_METRICS_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz, track_id string, artists string, album_name string,
    total_listens bigint, unique_users bigint, average_listen_duration double
"""


def song_metrics(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute listen count, approximate unique users and average duration in milliseconds per window and song.

    Listens with a null user_id are not counted. ``listens`` may be a streaming or batch DataFrame. It is
    aggregated by track before the catalogue join, so even a hot key contributes only one row per finalised
    window, and artist and album names stay out of the state store.
    """
    plays = aggregate_tumbling_windows(
        with_event_time(parse_listen_times(listens), "time", WATERMARK_DELAY),
        WINDOW_DURATION,
        ["track_id"],
        plays=count("user_id"),
        # This HLL sketch starts at a few bytes, whereas approx_count_distinct uses 400 bytes per track.
        unique_users=hll_sketch_estimate(hll_sketch_agg("user_id")),
    )
    catalogue = materialise(
        aggregate_catalogue(songs.dropna(subset="track_id"), "artists", "album_name")
    )
    # Windows can be emitted in a no-data batch. Without a hint, Spark underestimates their size and broadcasts them.
    catalogue = catalogue.hint("broadcast" if fits_broadcast(catalogue) else "merge")
    # Null-safe equality stops Spark from inferring a not-null filter on the listens ahead of the watermark.
    join_condition = col("track_id").eqNullSafe(col("listed_track"))
    return plays.join(
        catalogue.withColumnRenamed("track_id", "listed_track"), join_condition
    ).select(
        "window_start",
        "window_end",
        "track_id",
        "artists",
        "album_name",
        (col("plays") * col("listings")).alias("total_listens"),
        "unique_users",
        try_divide("listed_ms", "timed_listings").alias("average_listen_duration"),
    )


def start_song_metrics(
    spark: SparkSession,
    listens: StreamSource,
    songs: str,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
    start_at: StartPosition = "earliest",
) -> StreamingQuery:
    """Start a query over JSON listens and the CSV catalogue that appends each finalised window to Parquet once.

    With a new checkpoint, set ``start_at`` to 'latest' to skip the backlog.
    """
    catalogue_files = CsvFiles.at(spark, songs)
    if not catalogue_files.files:
        raise FileNotFoundError(f"No song catalogue in {songs}")

    def start_query(run: Run) -> StreamingQuery:
        metrics = song_metrics(run.stream, catalogue_files.read_by_name(SONGS_SCHEMA))
        # Processing a backlog opens all of its windows at once, so the state would not fit on the heap.
        return append_to_folder(
            metrics, output, checkpoint, run.pace, settings=STATE_STORE_SETTINGS
        )

    source_kwargs = {
        "records": listens,
        "schema": LISTEN_RECORD_SCHEMA,
        "file_format": "json",
    }
    return start_from_position(
        spark, start_at, start_query, **source_kwargs, checkpoint=checkpoint, pace=pace
    )
