"""Keyed trip tables maintained from the streams, and the daily fares derived from them.

The two streams are not ordered relative to each other and trips never expire, so state is persisted in a
table instead of a watermarked join. Each field is versioned by the sequence number of the record that set it.
This makes updates idempotent and independent of arrival order and batch boundaries, so each batch only
needs to append its own updates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_contains_key, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.forms import as_number
from weirline.functions.numbers import MONEY_TYPE
from weirline.operators.merge import latest_per_key, patch_fields
from weirline.plans.trips.fares import (
    FareStore,
    aggregate_daily_fares,
    pickup_date,
    with_fare_state,
)
from weirline.plans.trips.records import (
    END,
    END_AMOUNTS,
    REJECT_COLUMNS,
    START,
    TRIP_RECORD_SCHEMA,
    decode_trips,
)
from weirline.session import run_concurrently
from weirline.sources.catalog import load_table
from weirline.sources.updates import UpdateTable
from weirline.streaming.runs import Pace, StreamSource, open_stream
from weirline.streaming.sinks import STATUS_OK, route_by_status
from weirline.streaming.state import STATE_STORE_SETTINGS

KEY = ["trip_id"]
START_FIELDS = ["pickup_datetime", "pickup_zone", "estimated_fare_amount"]
END_FIELDS = ["dropoff_datetime", "payment_type", *END_AMOUNTS]
AMOUNT_FIELDS = ["estimated_fare_amount", *END_AMOUNTS]
# A start record sets all its fields at once. An end record sets only the fields it contains.
FIELDS_BY_VERSION_COLUMN = {
    "start_sequence": START_FIELDS,
    "end_sequence": [],
    **{f"{name}_sequence": [name] for name in END_FIELDS},
}


def _extract_field(name: str) -> Column:
    value = col("members")[name]
    return (as_number(value, MONEY_TYPE) if name in AMOUNT_FIELDS else value).alias(
        name
    )


def _build_schema(fields: list[str], sequence_columns: list[str]) -> str:
    columns = [
        f"{name} {MONEY_TYPE if name in AMOUNT_FIELDS else 'string'}"
        for name in [*KEY, *fields]
    ]
    return ", ".join(columns + [f"{name} bigint" for name in sequence_columns])


STARTS_SCHEMA = _build_schema(START_FIELDS, ["sequence_number"])


def to_start_rows(valid_starts: DataFrame) -> DataFrame:
    """Project decoded start records to ``STARTS_SCHEMA``."""
    return valid_starts.select(
        *KEY, *map(_extract_field, START_FIELDS), "sequence_number"
    )


def get_starts_table(spark: SparkSession, path: str) -> UpdateTable:
    """Return the table of each trip's latest start record."""
    deduplicate = partial(latest_per_key, keys=KEY, order=["sequence_number"])
    return UpdateTable(spark, path, STARTS_SCHEMA, deduplicate)


def get_trips_table(spark: SparkSession, path: str) -> UpdateTable:
    """Return the trip state table, including ends whose start has not arrived yet."""
    return UpdateTable(
        spark,
        path,
        _build_schema([*START_FIELDS, *END_FIELDS], list(FIELDS_BY_VERSION_COLUMN)),
        apply_updates,
    )


def to_trip_updates(valid_records: DataFrame) -> DataFrame:
    """Convert decoded records to partial updates for the trips table."""
    is_start = col("stream_name") == START
    is_end = col("stream_name") == END
    sequence = col("sequence_number")
    has_field = partial(map_contains_key, "members")
    return valid_records.select(
        *KEY,
        when(is_start, sequence).alias("start_sequence"),
        when(is_end, sequence).alias("end_sequence"),
        *[
            when(is_end & has_field(name), sequence).alias(f"{name}_sequence")
            for name in END_FIELDS
        ],
        *[when(is_start, _extract_field(name)).alias(name) for name in START_FIELDS],
        *[_extract_field(name) for name in END_FIELDS],
    )


def apply_updates(updates: DataFrame) -> DataFrame:
    """Merge the output of ``to_trip_updates`` into one row per trip, with the latest value of each field."""
    return patch_fields(
        updates.limit(0), updates, KEY, versions=FIELDS_BY_VERSION_COLUMN
    )


def get_started_trips(trips: DataFrame) -> DataFrame:
    """Return the user-facing view of the trips table: one row per trip that has a start record."""
    started_trips = trips.where(col("start_sequence").isNotNull())
    return started_trips.select(
        *KEY,
        *START_FIELDS,
        *END_FIELDS,
        col("end_sequence").isNotNull().alias("has_end"),
    )


def daily_fares(trips: DataFrame, *, completed_only: bool = False) -> DataFrame:
    """Aggregate ``get_started_trips`` fares by pickup date. Open trips count with fare 0 unless ``completed_only``."""
    eligible_trips = trips.where(col("pickup_datetime").isNotNull())
    if completed_only:
        eligible_trips = eligible_trips.where("has_end")
    day = pickup_date(col("pickup_datetime"))
    fare = zeroifnull("fare_amount")
    return aggregate_daily_fares(
        eligible_trips.withColumns({"pickup_date": day, "fare": fare, "trips": lit(1)})
    )


def start_latest_starts(
    spark: SparkSession,
    records: StreamSource,
    table: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that keeps each trip's latest valid start in a keyed table, replacing the entire row."""
    starts_table = get_starts_table(spark, table)

    def process_batch(valid_starts: DataFrame, _: int) -> None:
        starts_table.append(to_start_rows(valid_starts))

    stream = open_stream(spark, records, TRIP_RECORD_SCHEMA, pace, "parquet").where(
        col("stream_name") == START
    )
    return route_by_status(
        decode_trips(stream),
        process_batch,
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
    )


def start_trip_tracking(
    spark: SparkSession,
    records: StreamSource,
    table: str,
    rejects: str,
    checkpoint: str,
    fares: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that correlates starts and ends in the trips table: a start creates a trip and ends patch it.

    If a ``fares`` folder is given, daily fares are maintained there as in ``start_fare_changes``. This choice
    cannot change after the checkpoint's first run.
    """
    trips_table = get_trips_table(spark, table)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        steps = [
            partial(
                trips_table.append,
                to_trip_updates(batch.where(col("status") == STATUS_OK)),
            )
        ]
        run_concurrently(
            spark,
            steps
            + (
                [partial(FareStore(spark, fares).enter, batch, batch_id)]
                if fares
                else []
            ),
        )

    decoded = decode_trips(
        open_stream(spark, records, TRIP_RECORD_SCHEMA, pace, "parquet")
    )
    return route_by_status(
        with_fare_state(decoded) if fares else decoded,
        process_batch,
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
        settings=STATE_STORE_SETTINGS,
        output_mode="update" if fares else "append",
    )


def completed_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fares for completed trips only, from all stored records in one batch.

    The streaming aggregate counts open trips with a fare of 0, which lowers its minimum and average.
    """
    updates = to_trip_updates(
        decode_trips(load_table(spark, data_dir, "trip_records")).where(
            col("status") == STATUS_OK
        )
    )
    return daily_fares(get_started_trips(apply_updates(updates)), completed_only=True)
