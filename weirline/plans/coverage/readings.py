"""Network readings, parsed from the JSON that the measuring devices send."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirline.functions.forms import as_number
from weirline.functions.payloads import json_object
from weirline.functions.text import null_if_placeholder
from weirline.functions.times import at_time_of_day
from weirline.operators.columns import evaluate_once
from weirline.operators.ordered import nearest_non_null, with_running
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise

# Default date for readings, since payloads contain only a time of day.
MEASUREMENT_DATE = date(2023, 1, 1)
# Payload keys used by the aggregates. The misspelling "precission" matches what the devices send.
PAYLOAD_FIELDS = [
    "hour",
    "postal_code",
    "operator",
    "provider",
    "status",
    "signal",
    "satellites",
    "precission",
]


def parse_readings(
    logs: DataFrame, measurement_date: date = MEASUREMENT_DATE
) -> DataFrame:
    """Parse log payloads and add ``event_time``, keeping only well-formed JSON objects with a valid time of day.

    The other payload fields become string columns, which are null if the value is missing or empty.
    """
    parsed = evaluate_once(logs, reading=json_object(col("payload"), PAYLOAD_FIELDS))
    string_columns = [
        null_if_placeholder(col(f"reading.{key}")).alias(key)
        for key in PAYLOAD_FIELDS
        if key != "hour"
    ]
    event_time = at_time_of_day(lit(measurement_date), col("reading.hour")).alias(
        "event_time"
    )
    metadata_columns = [name for name in logs.columns if name != "payload"]
    return parsed.select(*metadata_columns, event_time, *string_columns).where(
        col("event_time").isNotNull()
    )


def fill_signal(readings: DataFrame) -> DataFrame:
    """Return each reading's signal with its forward-filled and backward-filled values, per postal code."""
    signal = col("signal")
    typed_readings = readings.withColumn("signal", as_number(signal))
    series = materialise(
        typed_readings.select("sequence_number", "postal_code", "event_time", "signal")
    )
    fills = {
        "signal_forward": nearest_non_null(signal),
        "signal_backward": nearest_non_null(signal, backward=True),
    }
    return with_running(
        series, ["postal_code"], [col("event_time"), col("sequence_number")], fills
    )


def coverage_signal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``fill_signal`` to all stored logs."""
    return fill_signal(parse_readings(load_table(spark, data_dir, "coverage_logs")))
