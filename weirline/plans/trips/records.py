"""Decoding and validation of trip stream records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, greatest, map_contains_key, when
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.forms import as_number
from weirline.functions.payloads import is_json_string
from weirline.operators.columns import evaluate_once
from weirline.sources.catalog import load_table
from weirline.sources.scratch import allocate_scratch_folder
from weirline.streaming.decoding import with_decoded_fields
from weirline.streaming.runs import (
    Pace,
    StreamSource,
    await_all,
    open_stream,
    get_table_stream_path,
)
from weirline.streaming.sinks import (
    STATUS_OK,
    read_output,
    route_by_status,
    write_batch,
)

START, END = "trip_start", "trip_end"
END_AMOUNTS = ["fare_amount", "tip_amount", "total_amount"]
TRIP_RECORD_SCHEMA = (
    "sequence_number bigint, stream_name string, arrived_at timestamp_ntz, data string"
)
REJECT_COLUMNS = [
    "sequence_number",
    "stream_name",
    "arrived_at",
    "status",
    "trip_id",
    "data",
]


def decode_trips(records: DataFrame) -> DataFrame:
    """Decode and validate start and end records, adding ``members``, ``trip_id`` and ``status`` columns.

    The status is 'undecodable', 'no_trip_id', 'bad_amount' or 'ok', whichever applies first. A start
    requires a numeric estimated fare. End amounts are optional, but must be numeric when present.
    """
    members = col("members")

    def is_non_numeric(key: str) -> Column:
        return as_number(members[key]).isNull()

    has_id = is_json_string(col("document"), members, "trip_id") & (
        members["trip_id"] != ""
    )
    has_invalid_end_amount = greatest(
        *[map_contains_key(members, key) & is_non_numeric(key) for key in END_AMOUNTS]
    )
    has_invalid_amount = when(
        col("stream_name") == START, is_non_numeric("estimated_fare_amount")
    ).otherwise(has_invalid_end_amount)
    status = (
        when(members.isNull(), "undecodable")
        .when(col("trip_id").isNull(), "no_trip_id")
        .when(has_invalid_amount, "bad_amount")
        .otherwise(STATUS_OK)
    )
    decoded = with_decoded_fields(records.where(col("stream_name").isin(START, END)))
    with_trip_id = decoded.withColumn("trip_id", when(has_id, members["trip_id"])).drop(
        "document"
    )
    return evaluate_once(with_trip_id, status=status)


def start_decoding(
    spark: SparkSession,
    records: StreamSource,
    output: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start decoding both trip streams. Invalid records go to ``rejects`` with their status and raw payload."""
    return route_by_status(
        decode_trips(open_stream(spark, records, TRIP_RECORD_SCHEMA, pace, "parquet")),
        lambda valid_records, batch_id: write_batch(
            valid_records.drop("data"), output, batch_id
        ),
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
    )


def find_unmatched_ends(records: DataFrame) -> DataFrame:
    """Summarise the end records of each trip that has a valid end but no valid start."""
    by_trip = decode_trips(records).where(col("status") == STATUS_OK).groupBy("trip_id")
    trip_stats = by_trip.agg(
        count("*").alias("end_records"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("sequence_number").alias("last_sequence_number"),
        bool_and(col("stream_name") == END).alias("only_ends"),
    )
    return trip_stats.where("only_ends").drop("only_ends")


def trip_record_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job over all stored records and return the status of each."""
    scratch_dir = allocate_scratch_folder(spark, "trip-decoding")
    output_dirs = [f"{scratch_dir}/decoded", f"{scratch_dir}/rejects"]
    await_all(
        [
            start_decoding(
                spark,
                get_table_stream_path(data_dir, "trip_records"),
                *output_dirs,
                f"{scratch_dir}/checkpoint",
            )
        ]
    )
    schema = "sequence_number bigint, stream_name string, status string, trip_id string"
    decoded, rejected = (
        read_output(spark, output_dir, schema) for output_dir in output_dirs
    )
    return decoded.union(rejected)


def trip_unmatched_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_unmatched_ends`` over all stored records."""
    return find_unmatched_ends(load_table(spark, data_dir, "trip_records"))
