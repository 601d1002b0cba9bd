"""Aggregate signal strength, GPS precision and network status over two-minute tumbling windows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lpad, try_avg
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.forms import as_number
from weirline.operators.columns import union_labelled
from weirline.plans.coverage.readings import MEASUREMENT_DATE, parse_readings
from weirline.sources.scratch import allocate_scratch_folder
from weirline.streaming.positions import Run, StartPosition, start_from_position
from weirline.streaming.runs import Pace, StreamSource, await_all, get_table_stream_path
from weirline.streaming.sinks import append_to_folder, read_output
from weirline.streaming.windows import aggregate_tumbling_windows, with_event_time

WINDOW_DURATION = timedelta(minutes=2)
WATERMARK_DELAY = timedelta(minutes=10)


def _decimal_mean(column_name: str) -> Column:
    """Return the mean of a column, ignoring non-numeric values.

    Decimal arithmetic makes the result independent of summation order, and a scale of 20 is more precise than the
    double result. A mean with 15 integer digits overflows at that scale, so it falls back to a scale of 10.
    """
    means = [
        try_avg(as_number(col(column_name), data_type))
        for data_type in ("decimal(38,20)", "decimal(28,10)")
    ]
    return coalesce(*[mean.cast("double") for mean in means])


def _aggregate_by_window(
    readings: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    windows = aggregate_tumbling_windows(
        with_event_time(readings, "event_time", WATERMARK_DELAY),
        WINDOW_DURATION,
        keys,
        **measures,
    )
    hour = lpad(F.hour("window_start").cast("string"), 2, "0").alias("partition_hour")
    return windows.select("window_start", "window_end", *keys, hour, *measures)


def signal_by_operator(readings: DataFrame) -> DataFrame:
    """Compute the mean signal strength per window, postal code and operator."""
    return _aggregate_by_window(
        readings, ["postal_code", "operator"], average_signal=_decimal_mean("signal")
    )


def precision_by_provider(readings: DataFrame) -> DataFrame:
    """Compute the mean GPS precision and satellite count per window and provider."""
    means = {
        "average_precision": _decimal_mean("precission"),
        "average_satellites": _decimal_mean("satellites"),
    }
    return _aggregate_by_window(readings, ["provider"], **means)


def status_counts(readings: DataFrame) -> DataFrame:
    """Count readings per window, postal code and network status."""
    return _aggregate_by_window(
        readings, ["postal_code", "status"], status_count=count("*")
    )


def reading_counts(readings: DataFrame) -> DataFrame:
    """Count readings per window to monitor feed health."""
    return _aggregate_by_window(readings, [], reading_count=count("*")).drop(
        "partition_hour"
    )


@dataclass(frozen=True)
class AggregateSpec:
    """A batch or streaming aggregation of readings, its schema (excluding window bounds) and its partition columns."""

    compute: Callable[[DataFrame], DataFrame]
    columns: str
    partition_by: Sequence[str]


AGGREGATES = {
    "signal": AggregateSpec(
        signal_by_operator,
        "postal_code string, operator string, partition_hour string, average_signal double",
        ["partition_hour", "postal_code"],
    ),
    "gps": AggregateSpec(
        precision_by_provider,
        "provider string, partition_hour string, average_precision double, average_satellites double",
        ["partition_hour", "provider"],
    ),
    "status": AggregateSpec(
        status_counts,
        "postal_code string, status string, partition_hour string, status_count bigint",
        ["partition_hour", "postal_code"],
    ),
    "volume": AggregateSpec(reading_counts, "reading_count bigint", []),
}
DASHBOARD_TABLES = ("signal", "gps", "status")


def start_coverage(
    spark: SparkSession,
    logs: StreamSource,
    output: str,
    checkpoint: str,
    tables: Sequence[str] = DASHBOARD_TABLES,
    day: date = MEASUREMENT_DATE,
    log_format: Literal["parquet", "text"] = "parquet",
    pace: Pace = Pace(),
    start_at: StartPosition = "earliest",
) -> list[StreamingQuery]:
    """Start one query per coverage aggregate on the same stream, each with its own output folder and checkpoint.

    Each window is appended once, when the ten-minute watermark passes its end. Readings that arrive
    after that are dropped. Open windows resume from the checkpoint after a restart. The logs are Parquet
    files with a ``payload`` column, or text files with one JSON payload per line. With a new checkpoint,
    set ``start_at`` to 'latest' to skip the backlog.
    """
    specs = {name: AGGREGATES[name] for name in tables}

    def start_queries(run: Run) -> list[StreamingQuery]:
        readings = parse_readings(run.stream, day)
        queries = []
        for name, spec in specs.items():
            windows = spec.compute(readings)
            if spec.partition_by:
                # Closed windows produce few rows. Repartition to write one file per partition, not one per task.
                windows = windows.repartition(*spec.partition_by)
            output_path = f"{output}/{name}"
            checkpoint_path = f"{checkpoint}/{name}"
            queries.append(
                append_to_folder(
                    windows, output_path, checkpoint_path, run.pace, spec.partition_by
                )
            )
        return queries

    source_options = {
        "records": logs,
        "schema": "payload string",
        "file_format": log_format,
    }
    return start_from_position(
        spark,
        start_at,
        start_queries,
        **source_options,
        checkpoint=checkpoint,
        pace=pace,
    )


def read_coverage_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the closed windows written by ``start_coverage`` for one aggregate."""
    spec = AGGREGATES[table]
    schema = f"window_start timestamp_ntz, window_end timestamp_ntz, {spec.columns}"
    return read_output(spark, f"{output}/{table}", schema, spec.partition_by)


def stored_windows(
    spark: SparkSession, output: str, tables: Sequence[str] = DASHBOARD_TABLES
) -> DataFrame:
    """Count rows and distinct windows per stored table and hour to help detect gaps."""
    all_windows = union_labelled(
        "table_name",
        {name: read_coverage_table(spark, output, name) for name in tables},
    )
    return all_windows.groupBy("table_name", "partition_hour").agg(
        count("*").alias("row_count"),
        count_distinct("window_start").alias("window_count"),
    )


def _replay(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    work_dir = allocate_scratch_folder(spark, "coverage")
    logs = get_table_stream_path(data_dir, "coverage_logs")
    await_all(
        start_coverage(
            spark,
            logs,
            f"{work_dir}/tables",
            f"{work_dir}/checkpoints",
            [table],
            pace=Pace.one_off(spark),
        )
    )
    return read_coverage_table(spark, f"{work_dir}/tables", table)


def signal_strength_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored logs and return the mean signal per closed window, postal code and operator."""
    return _replay(spark, data_dir, "signal")


def gps_precision_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored logs and return the mean precision and satellite count per closed window and provider."""
    return _replay(spark, data_dir, "gps")


def network_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored logs and return the reading count per closed window, postal code and status."""
    return _replay(spark, data_dir, "status")
