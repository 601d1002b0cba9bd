"""A trip table that supports point and bulk lookups by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.plans.trips.records import START, TRIP_RECORD_SCHEMA, decode_trips
from weirline.plans.trips.tracking import (
    KEY,
    START_FIELDS,
    STARTS_SCHEMA,
    to_start_rows,
)
from weirline.sources.keyed import ROWS_PER_BUCKET, KeyedTable
from weirline.sources.scratch import materialise
from weirline.streaming.sinks import STATUS_OK


def get_trip_lookup_table(
    spark: SparkSession, table: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> KeyedTable:
    """Return the table of each trip's latest valid start record, bucketed by trip id."""
    return KeyedTable(spark, table, STARTS_SCHEMA, KEY, rows_per_bucket)


def store_trips(
    spark: SparkSession,
    records: str | DataFrame,
    table: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Upsert valid start records into the table that ``look_up_trips`` reads.

    The start with the highest sequence number is kept, so records may be out of order or replayed. Smaller
    buckets make small upserts cheaper, at the cost of more files.
    """
    if isinstance(records, str):
        records = spark.read.schema(TRIP_RECORD_SCHEMA).parquet(records)
    valid_starts = decode_trips(records.where(col("stream_name") == START)).where(
        col("status") == STATUS_OK
    )
    get_trip_lookup_table(spark, table, rows_per_bucket).upsert(
        to_start_rows(valid_starts), KEY, order=["sequence_number"]
    )


def look_up_trips(
    spark: SparkSession, table: str, trip_ids: Sequence[str] | DataFrame
) -> DataFrame:
    """Return one row per distinct requested id, with an ``is_found`` flag and the stored start record, if any.

    Ids are matched exactly. ``trip_ids`` is a list, or a DataFrame of any size with a ``trip_id`` column.
    """
    lookup_table = get_trip_lookup_table(spark, table)
    requested_ids = materialise(lookup_table.key_table(trip_ids))
    is_found = col("sequence_number").isNotNull().alias("is_found")
    return requested_ids.join(lookup_table.find(requested_ids), KEY, "left").select(
        *KEY, is_found, "sequence_number", *START_FIELDS
    )
