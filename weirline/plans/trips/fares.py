"""Daily fare aggregates, maintained incrementally from a changelog of additions and retractions.

Each trip contributes one entry: its pickup date and fare. A record that changes the entry retracts the old one
with a weight of -1 and adds the new one with a weight of 1. Summing weights gives the trip count per day and
fare, from which the total, average, minimum and maximum are derived, even after the maximum has been retracted.
Only trips affected by the batch are read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    substring,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weirline.functions.forms import as_number, as_time
from weirline.functions.numbers import MONEY_TYPE
from weirline.plans.trips.records import (
    REJECT_COLUMNS,
    START,
    TRIP_RECORD_SCHEMA,
    decode_trips,
)
from weirline.sources.scratch import materialise, scratch_scope
from weirline.sources.snapshots import SnapshotStore
from weirline.sources.tables import ParquetTable, isin_null_safe
from weirline.streaming.runs import Pace, StreamSource, open_stream
from weirline.streaming.sinks import (
    STATUS_OK,
    read_output,
    route_by_status,
    write_batch,
)
from weirline.streaming.state import (
    STATE_STORE_SETTINGS,
    get_prior_state,
    compute_state_transitions,
)

ENTRY_FIELDS = ["pickup_date", "fare"]
FARE_CHANGES_SCHEMA = f"sequence_number bigint, weight int, trip_id string, pickup_date string, fare {MONEY_TYPE}"
DAILY_FARES_SCHEMA = """
    pickup_date string, total_fare double, count_trips bigint, max_fare double, min_fare double, average_fare double
"""


def pickup_date(pickup_datetime: Column) -> Column:
    """Extract the date prefix of ``pickup_datetime`` as a string, which may not be a valid date."""
    return substring(pickup_datetime, 1, len("yyyy-MM-dd"))


def with_fare_state(decoded: DataFrame) -> DataFrame:
    """Add state update columns to a stream of decoded records, and union it with the prior state rows.

    A valid start sets its trip's pickup date, and a valid end that has a fare sets the fare.
    """
    is_start = col("stream_name") == START
    members = col("members")
    fare = as_number(members["fare_amount"], MONEY_TYPE).cast("string")
    updates = decoded.withColumns(
        {
            "key": when(
                (col("status") == STATUS_OK) & (is_start | fare.isNotNull()),
                col("trip_id"),
            ),
            "field": when(is_start, "pickup_date").otherwise("fare"),
            "version": col("sequence_number"),
            "value": when(is_start, pickup_date(members["pickup_datetime"])).otherwise(
                fare
            ),
        }
    )
    return updates.unionByName(
        get_prior_state(updates.dropna(subset="key"), ENTRY_FIELDS),
        allowMissingColumns=True,
    )


def compute_fare_changes(batch: DataFrame) -> DataFrame:
    """Compute the weighted changes for a ``with_fare_state`` batch. Only trips with a pickup date have an entry."""

    def build_entry(state_column: str) -> Column:
        day = col(f"{state_column}.pickup_date")
        fare = coalesce(f"{state_column}.fare", lit("0")).cast(MONEY_TYPE)
        return when(day.isNotNull(), struct(day, fare.alias("fare")))

    transitions = compute_state_transitions(batch.dropna(subset="key"), ENTRY_FIELDS)
    transitions = transitions.where(
        ~build_entry("before").eqNullSafe(build_entry("after"))
    )
    entries_by_weight = create_map(
        lit(-1), build_entry("before"), lit(1), build_entry("after")
    )
    changes = transitions.select(
        "version", "key", explode(entries_by_weight).alias("weight", "entry")
    ).dropna(subset="entry")
    return changes.selectExpr(
        "version AS sequence_number", "weight", "key AS trip_id", "entry.*"
    )


def aggregate_daily_fares(counts: DataFrame) -> DataFrame:
    """Aggregate daily fares from the ``trips`` count per ``pickup_date`` and ``fare``."""
    total_fare = F.sum(col("fare") * col("trips")).cast("double")
    return counts.groupBy("pickup_date").agg(
        total_fare.alias("total_fare"),
        F.sum("trips").alias("count_trips"),
        F.max("fare").cast("double").alias("max_fare"),
        F.min("fare").cast("double").alias("min_fare"),
        (total_fare / F.sum("trips")).alias("average_fare"),
    )


class FareStore:
    """Storage for one stream's fare changelog, aggregated ``counts`` and daily fare ``snapshots``.

    ``counts`` has one row per day and distinct fare, regardless of the number of trips.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._changes = f"{folder}/changes"
        schema = f"pickup_date string, fare {MONEY_TYPE}, trips bigint, day date"
        self.counts = ParquetTable(
            spark, f"{folder}/fare_counts", schema, partition_by="day"
        )
        self.snapshots = SnapshotStore(spark, folder, "daily_fares", DAILY_FARES_SCHEMA)

    def changes(self) -> DataFrame:
        """Return all additions and retractions, each with the sequence number of its source record."""
        return read_output(self.spark, self._changes, FARE_CHANGES_SCHEMA)

    @scratch_scope()
    def enter(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changes for a ``with_fare_state`` batch and update the affected days. Replays are idempotent."""
        day = to_date(as_time(col("pickup_date")))
        changes = write_batch(compute_fare_changes(batch), self._changes, batch_id)
        deltas = materialise(
            changes.groupBy(*ENTRY_FIELDS)
            .agg(F.sum("weight").alias("trips"))
            .withColumn("day", day)
        )
        if not (affected_days := self.counts.partitions_of(deltas)):
            return
        if batch_id > self.counts.recall("batch_id", -1):
            by_fare = (
                self.counts.read(affected_days)
                .union(deltas)
                .groupBy("pickup_date", "fare", "day")
            )
            updated_counts = by_fare.agg(F.sum("trips").alias("trips")).where(
                "trips > 0"
            )
            self.counts.replace_partitions(
                updated_counts, affected_days, batch_id=batch_id
            )
        if (previous_snapshot := self.snapshots.latest()) is None:
            self.snapshots.write(aggregate_daily_fares(self.counts.read()))
        else:
            self.snapshots.write(
                previous_snapshot.where(~isin_null_safe(day, affected_days)).union(
                    aggregate_daily_fares(self.counts.read(affected_days))
                )
            )


def start_fare_changes(
    spark: SparkSession,
    records: StreamSource,
    fares: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that appends fare changes to the changelog and incrementally updates daily fares from them.

    An end that arrives before its start is buffered in state. The ``fares`` folder is tied to this checkpoint.
    """
    updates = with_fare_state(
        decode_trips(open_stream(spark, records, TRIP_RECORD_SCHEMA, pace, "parquet"))
    )
    # Each batch is cached and read several times, so keep the payload only for rejected records.
    rejected_data = when(col("status") != STATUS_OK, col("data"))
    return route_by_status(
        updates.drop("members").withColumn("data", rejected_data),
        FareStore(spark, fares).enter,
        rejects=rejects,
        reject_columns=REJECT_COLUMNS,
        checkpoint=checkpoint,
        pace=pace,
        settings=STATE_STORE_SETTINGS,
        output_mode="update",
    )
