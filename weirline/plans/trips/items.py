"""Trips stored as schemaless items that preserve every field in their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from weirline.operators.merge import latest_per_key
from weirline.plans.trips.records import (
    END,
    REJECT_COLUMNS,
    TRIP_RECORD_SCHEMA,
    decode_trips,
)
from weirline.sources.updates import UpdateTable
from weirline.streaming.runs import Pace, StreamSource, open_stream
from weirline.streaming.sinks import route_by_status

FIELD_UPDATES_SCHEMA = "trip_id string, is_end boolean, field_name string, field_value string, sequence_number bigint"


def explode_field_updates(valid_records: DataFrame) -> DataFrame:
    """Explode decoded records into one row per field."""
    members = explode("members").alias("field_name", "field_value")
    return valid_records.select(
        "trip_id",
        (col("stream_name") == END).alias("is_end"),
        members,
        "sequence_number",
    )


def _get_latest_field_updates(fields: DataFrame) -> DataFrame:
    return latest_per_key(
        fields, ["trip_id", "is_end", "field_name"], ["sequence_number"]
    )


def resolve_current_fields(fields: DataFrame) -> DataFrame:
    """Return the current fields of each started trip: its latest start record, patched by all its end records.

    Every start contains ``trip_id``, so that field is used to identify the latest start.
    """
    starts = fields.where("NOT is_end AND field_name = 'trip_id'").groupBy("trip_id")
    with_latest_start = fields.join(
        starts.agg(F.max("sequence_number").alias("latest_start")), "trip_id"
    )
    candidates = with_latest_start.where(
        "field_name != 'trip_id' AND (is_end OR sequence_number = latest_start)"
    )
    current_fields = latest_per_key(
        candidates, ["trip_id", "field_name"], ["is_end", "sequence_number"]
    )
    return current_fields.select(
        "trip_id", "field_name", "field_value", "sequence_number"
    )


def start_trip_items(
    spark: SparkSession,
    records: StreamSource,
    table: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that stores all fields of valid start and end records, including previously unseen fields."""
    items_table = UpdateTable(
        spark, table, FIELD_UPDATES_SCHEMA, _get_latest_field_updates
    )
    return route_by_status(
        decode_trips(open_stream(spark, records, TRIP_RECORD_SCHEMA, pace, "parquet")),
        lambda valid_records, _: items_table.append(
            explode_field_updates(valid_records)
        ),
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
    )


def trip_items(spark: SparkSession, table: str) -> DataFrame:
    """Read the current fields from a ``start_trip_items`` table. Ends are excluded until their start arrives."""
    return resolve_current_fields(
        UpdateTable(
            spark, table, FIELD_UPDATES_SCHEMA, _get_latest_field_updates
        ).updates()
    )
