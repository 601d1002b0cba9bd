"""Classify clicks by device and traffic source for downstream consumers and the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    map_contains_key,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.delimited import to_quoted_csv_line
from weirline.functions.forms import as_integer
from weirline.functions.payloads import encode_base64, is_json_string
from weirline.functions.text import categorise, contains_any
from weirline.sources.catalog import as_struct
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
    append_to_folder,
    read_output,
    route_by_status,
    write_batch,
)

CLICK_RECORD_SCHEMA = "record_id string, arrived_at timestamp_ntz, data string"
REJECT_COLUMNS = ["record_id", "arrived_at", "status", "data"]
CLICK_EVENT_SCHEMA = """
    id bigint, user_id bigint, session_id string, ip_address string, city string, state string, browser string,
    is_mobile string, traffic_source string, traffic_source_category string, uri string, event_type string
"""

# Keywords in the browser name that indicate a mobile device.
MOBILE_KEYWORDS = ["Mobile", "iPhone", "Android", "iPad"]
# Traffic source keywords for each category. The first match takes precedence.
TRAFFIC_CATEGORIES = {
    "Search Engine": ["Google", "Bing"],
    "Social Media": ["Facebook", "YouTube"],
    "Email": ["Email"],
}
DEFAULT_TRAFFIC_CATEGORY = "Direct"


def classify_clicks(records: DataFrame) -> DataFrame:
    """Decode and classify clicks, adding all event columns as strings (empty if missing) and a ``status``.

    The status is 'undecodable' if the payload cannot be decoded, or 'not_text' if the browser or traffic
    source is present but is not a JSON string.
    """
    json_fields = col("members")

    def is_non_string(key: str) -> Column:
        return map_contains_key(json_fields, key) & ~is_json_string(
            col("document"), json_fields, key
        )

    fields = {
        name: coalesce(json_fields[name], lit(""))
        for name in as_struct(CLICK_EVENT_SCHEMA).names
    }
    fields["is_mobile"] = when(
        contains_any(fields["browser"], MOBILE_KEYWORDS), "Yes"
    ).otherwise("No")
    fields["traffic_source_category"] = categorise(
        fields["traffic_source"], TRAFFIC_CATEGORIES, DEFAULT_TRAFFIC_CATEGORY
    )
    status = (
        when(json_fields.isNull(), "undecodable")
        .when(is_non_string("browser") | is_non_string("traffic_source"), "not_text")
        .otherwise(STATUS_OK)
    )
    return (
        with_decoded_fields(records)
        .withColumns({**fields, "status": status})
        .drop("document", "members")
    )


def encode_enriched_lines(records: DataFrame) -> DataFrame:
    """Convert each valid record to a base64-encoded, quoted CSV line with the result 'Ok'.

    Invalid records keep their original data and get the result 'ProcessingFailed'.
    """
    is_valid = col("status") == STATUS_OK
    encoded_line = encode_base64(
        to_quoted_csv_line([col(name) for name in as_struct(CLICK_EVENT_SCHEMA).names])
    )
    return classify_clicks(records).select(
        "record_id",
        when(is_valid, "Ok").otherwise("ProcessingFailed").alias("result"),
        when(is_valid, encoded_line).otherwise(col("data")).alias("data"),
    )


def parse_typed_events(records: DataFrame) -> DataFrame:
    """Apply ``classify_clicks`` and cast the IDs to integers, flagging non-blank, non-integer IDs as 'bad_id'."""
    parsed_ids = {name: as_integer(trim(name)) for name in ("id", "user_id")}
    has_bad_id = greatest(
        *[(trim(name) != "") & value.isNull() for name, value in parsed_ids.items()]
    )
    status = when((col("status") == STATUS_OK) & has_bad_id, "bad_id").otherwise(
        col("status")
    )
    return classify_clicks(records).withColumns({"status": status, **parsed_ids})


def start_enrichment(
    spark: SparkSession,
    records: StreamSource,
    output: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a streaming query that appends enriched, encoded click records to a Parquet folder."""
    lines = encode_enriched_lines(
        open_stream(spark, records, CLICK_RECORD_SCHEMA, pace, "parquet")
    )
    return append_to_folder(lines, output, checkpoint, pace)


def start_event_load(
    spark: SparkSession,
    records: StreamSource,
    table: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Stream valid clicks to the typed events table and invalid records, with their payloads, to ``rejects``."""
    columns = as_struct(CLICK_EVENT_SCHEMA).names
    return route_by_status(
        parse_typed_events(
            open_stream(spark, records, CLICK_RECORD_SCHEMA, pace, "parquet")
        ),
        lambda events, batch_id: write_batch(events.select(*columns), table, batch_id),
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
    )


def enrich_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job over all stored click records and return its output."""
    work_dir = allocate_scratch_folder(spark, "click-enrichment")
    source_path = get_table_stream_path(data_dir, "click_records")
    await_all(
        [
            start_enrichment(
                spark, source_path, f"{work_dir}/lines", f"{work_dir}/checkpoint"
            )
        ]
    )
    return read_output(
        spark, f"{work_dir}/lines", "record_id string, result string, data string"
    )


def click_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse load over all stored click records and return the events table."""
    work_dir = allocate_scratch_folder(spark, "click-events")
    source_path = get_table_stream_path(data_dir, "click_records")
    await_all(
        [
            start_event_load(
                spark,
                source_path,
                f"{work_dir}/events",
                f"{work_dir}/rejects",
                f"{work_dir}/checkpoint",
            )
        ]
    )
    return read_output(spark, f"{work_dir}/events", CLICK_EVENT_SCHEMA)
