"""Reports on the nightly flight extracts."""

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.functions.times import minutes_between, timestamp_ntz_literal
from weirline.ml.metrics import regression_errors
from weirline.operators.custom import filter_map
from weirline.operators.merge import latest_per_key
from weirline.operators.sets import compare_sets
from weirline.plans.flights.schemas import PRIMARY_KEY
from weirline.sources.catalog import load_table

DELAY_THRESHOLD_MINUTES = 15
MICROSECONDS_PER_MINUTE = 60_000_000
CHANGE_TRACKING_COLUMNS = [
    "flight_id",
    "gate",
    "actual_departure_time",
    "actual_arrival_time",
    "created_at",
]


def extract_diff(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 6, 9)
) -> DataFrame:
    """Label each distinct flight state by whether it was extracted before ``cut``, on or after it, or both."""
    extracts = load_table(spark, data_dir, "flight_extracts")
    is_before_cutoff = col("extracted_at") < timestamp_ntz_literal(cut)
    before, after = (
        extracts.where(condition).select(CHANGE_TRACKING_COLUMNS)
        for condition in (is_before_cutoff, ~is_before_cutoff)
    )
    return compare_sets(before, after)


def _delay_microseconds(flights: pd.DataFrame) -> pd.Series:
    """Return departure delays as integer microseconds.

    Integers are used because pandas compares durations in nanoseconds, which can overflow on a mistyped year.
    """
    return (
        flights["actual_departure_time"] - flights["scheduled_departure_time"]
    ).astype("int64[pyarrow]")


def left_late(flights: pd.DataFrame) -> pd.Series:
    """Return a boolean mask of the flights whose departure delay exceeds the threshold."""
    return (
        _delay_microseconds(flights) > DELAY_THRESHOLD_MINUTES * MICROSECONDS_PER_MINUTE
    )


def as_delay(flights: pd.DataFrame) -> pd.DataFrame:
    """Return the route and delay in whole minutes for each flight in a batch."""
    return flights[["flight_id", "extracted_at"]].assign(
        route=flights["departure_airport"] + "-" + flights["arrival_airport"],
        delay_minutes=_delay_microseconds(flights) // MICROSECONDS_PER_MINUTE,
    )


def delayed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route and delay in whole minutes for each extracted row with a late departure, using pandas."""
    flights = load_table(spark, data_dir, "flight_extracts").select(
        "flight_id",
        "extracted_at",
        "departure_airport",
        "arrival_airport",
        "scheduled_departure_time",
        "actual_departure_time",
    )
    schema = "flight_id string, extracted_at timestamp_ntz, route string, delay_minutes bigint"
    return filter_map(flights, left_late, as_delay, schema)


def schedule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-airline error metrics between scheduled and actual flight durations in minutes."""
    durations = load_table(spark, data_dir, "flight_extracts").select(
        *PRIMARY_KEY,
        "extracted_at",
        "airline",
        minutes_between(
            col("scheduled_departure_time"), col("scheduled_arrival_time")
        ).alias("scheduled"),
        minutes_between(col("actual_departure_time"), col("actual_arrival_time")).alias(
            "actual"
        ),
    )
    latest_durations = latest_per_key(durations, PRIMARY_KEY, ["extracted_at"])
    errors = regression_errors(latest_durations, "actual", "scheduled", by=["airline"])
    return errors.withColumnRenamed("row_count", "flight_count")
