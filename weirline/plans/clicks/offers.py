"""Send discount offers to high-spending customers while they browse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.forms import NUMBER, matches
from weirline.functions.payloads import is_json_string
from weirline.operators.file_checks import filter_csv_lines, parse_well_formed_records
from weirline.operators.joins import lookup_join
from weirline.operators.merge import latest_per_key
from weirline.plans.clicks.enrichment import CLICK_RECORD_SCHEMA, REJECT_COLUMNS
from weirline.sources.catalog import table_path
from weirline.sources.files import exists, list_files
from weirline.sources.line_files import BUNDLE, PLAIN, read_lines
from weirline.sources.scratch import materialise, allocate_scratch_folder, scratch_scope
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

HISTORY_DATASET = "purchase_history"
SPEND_THRESHOLD = 100
DISCOUNT_PERCENTAGE = 30
# The key/value schema used by Spark's message broker sinks, plus the ID of the triggering click.
MESSAGE_SCHEMA = "key string, value string, record_id string"


def find_qualifying_users(
    lines: DataFrame, threshold: int = SPEND_THRESHOLD
) -> DataFrame:
    """Return the users whose latest valid total spend, truncated to an integer, exceeds the threshold."""
    history = parse_well_formed_records(
        filter_csv_lines(lines, HISTORY_DATASET), ["user_id", "total_amount_spent"]
    )
    valid_history = history.where(
        col("user_id").isNotNull() & matches(col("total_amount_spent"), NUMBER)
    )
    latest = latest_per_key(valid_history, ["user_id"], ["file_path", "line_no"])
    truncated_spend = substring_index("total_amount_spent", ".", 1).try_cast("bigint")
    return latest.where(truncated_spend > threshold).select("user_id")


def parse_click_users(records: DataFrame) -> DataFrame:
    """Add ``status`` and ``user_id`` to click records. ``user_id`` is null unless it is a JSON string."""
    json_fields = col("members")
    return with_decoded_fields(records).select(
        *records.columns,
        when(json_fields.isNull(), "undecodable").otherwise(STATUS_OK).alias("status"),
        when(
            is_json_string(col("document"), json_fields, "user_id"),
            json_fields["user_id"],
        ).alias("user_id"),
    )


def build_offer_messages(
    clicks: DataFrame, users: DataFrame, percentage: int = DISCOUNT_PERCENTAGE
) -> DataFrame:
    """Build a JSON offer message, keyed by user ID, for each click by a user in ``users``."""
    message = to_json(struct("user_id", lit(percentage).alias("discount_percentage")))
    qualifying_clicks = lookup_join(
        clicks.select("record_id", "user_id"), users, "user_id", "left_semi"
    )
    return qualifying_clicks.select(
        col("user_id").alias("key"), message.alias("value"), "record_id"
    )


def start_offers(
    spark: SparkSession,
    records: StreamSource,
    landing: str,
    output: str | Callable[[DataFrame, int], None],
    rejects: str,
    checkpoint: str,
    threshold: int = SPEND_THRESHOLD,
    percentage: int = DISCOUNT_PERCENTAGE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a streaming query that sends an offer for every click by a qualifying user.

    The purchase history is reloaded for each micro-batch from its folder under ``landing``, falling back to
    the bundles in ``landing``. ``output`` is either a folder that consumers read as a file stream, where
    replays create no duplicates, or a callback that takes each batch and its ID and sends it to a broker.
    """

    @scratch_scope()
    def send_offers(clicks: DataFrame, batch_id: int) -> None:
        if exists(spark, f"{landing}/{HISTORY_DATASET}"):
            history_files = list_files(spark, landing, (PLAIN, BUNDLE), HISTORY_DATASET)
        else:
            history_files = list_files(spark, landing, BUNDLE)
        users = materialise(
            find_qualifying_users(read_lines(spark, history_files), threshold)
        )
        messages = build_offer_messages(clicks, users, percentage)
        if callable(output):
            output(messages, batch_id)
        else:
            write_batch(messages, output, batch_id)

    clicks = parse_click_users(
        open_stream(spark, records, CLICK_RECORD_SCHEMA, pace, "parquet")
    )
    return route_by_status(
        clicks,
        send_offers,
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
    )


def discount_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offer job over all stored click records and return the messages that it sent."""
    work_dir = allocate_scratch_folder(spark, "offers")
    source_path = get_table_stream_path(data_dir, "click_records")
    landing = table_path(data_dir, "shop_file_lines")
    await_all(
        [
            start_offers(
                spark,
                source_path,
                landing,
                f"{work_dir}/messages",
                f"{work_dir}/rejects",
                f"{work_dir}/checkpoint",
            )
        ]
    )
    return read_output(spark, f"{work_dir}/messages", MESSAGE_SCHEMA).select(
        "record_id",
        col("key").alias("user_id"),
        get_json_object("value", "$.discount_percentage")
        .cast("int")
        .alias("discount_percentage"),
        col("value").alias("message"),
    )
