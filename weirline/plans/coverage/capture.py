"""Archive the raw coverage stream records for auditing and replay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.payloads import json_object
from weirline.functions.times import at_time_of_day
from weirline.operators.columns import evaluate_once
from weirline.plans.coverage.readings import MEASUREMENT_DATE
from weirline.streaming.positions import Run, StartPosition, start_from_position
from weirline.streaming.runs import Pace, StreamSource
from weirline.streaming.sinks import append_to_folder, read_output

LOG_RECORD_SCHEMA = "sequence_number bigint, payload string"
CAPTURE_SCHEMA = (
    "sequence_number bigint, run_no int, event_time timestamp_ntz, payload string"
)


def start_capture(
    spark: SparkSession,
    logs: StreamSource,
    table: str,
    checkpoint: str,
    start_at: StartPosition = "earliest",
    day: date = MEASUREMENT_DATE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append each stream record to a table exactly once, starting at the 'earliest' record or after the 'latest'.

    ``start_at`` only applies to a new checkpoint, and any skipped backlog stays in the source. Each record keeps its
    payload, even if malformed, and gets the ``run_no`` of the run that ingested it and its ``event_time``, if any.
    """

    def start_query(run: Run) -> StreamingQuery:
        parsed = evaluate_once(
            run.stream, clock=json_object(col("payload"), ["hour"])["hour"]
        )
        event_time = at_time_of_day(lit(day), col("clock")).alias("event_time")
        rows = parsed.select(
            "sequence_number", lit(run.number).alias("run_no"), event_time, "payload"
        )
        return append_to_folder(rows, table, checkpoint, run.pace)

    source_options = {
        "records": logs,
        "schema": LOG_RECORD_SCHEMA,
        "file_format": "parquet",
    }
    return start_from_position(
        spark, start_at, start_query, **source_options, checkpoint=checkpoint, pace=pace
    )


def captured_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the records written by ``start_capture``."""
    return read_output(spark, table, CAPTURE_SCHEMA)
