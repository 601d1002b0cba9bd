"""Rental revenue and duration metrics.

Users, locations and vehicles are keyed dimension tables. Each report excludes rentals with no match in the
dimensions it joins to.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, to_date, try_divide

from weirline.functions.forms import as_time
from weirline.functions.numbers import finite
from weirline.functions.times import hours_between
from weirline.operators.joins import lookup_join
from weirline.session import cached
from weirline.sources.catalog import as_struct
from weirline.sources.csv_files import CsvFiles, Layout

# Required columns for each input. Keys are read as strings to support any ID format.
INPUT_SCHEMAS = {
    "rentals": """
        user_id string, vehicle_id string, pickup_location string,
        rental_start_time string, rental_end_time string, total_amount double
    """,
    "users": "user_id string",
    "locations": "location_id string",
    "vehicles": "vehicle_id string, vehicle_type string",
}


def parse_rentals(rentals: DataFrame) -> DataFrame:
    """Parse the rental timestamp strings and select the keys, date, amount and duration in hours for reporting."""
    parsed = rentals.withColumns(
        {
            boundary: as_time(col(f"rental_{boundary}_time"))
            for boundary in ("start", "end")
        }
    )
    return parsed.select(
        "user_id",
        "vehicle_id",
        col("pickup_location").alias("location_id"),
        to_date("start").alias("rental_date"),
        finite(col("total_amount")).alias("amount"),
        hours_between(col("start"), col("end")).alias("hours"),
    )


def daily_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue and rental hours per start date."""
    per_day = (
        lookup_join(
            rentals.select("user_id", "rental_date", "amount", "hours"),
            users,
            "user_id",
            "left_semi",
        )
        .groupBy("rental_date")
        .agg(
            count("rental_date").alias("total_transactions"),
            F.sum("amount").alias("total_revenue"),
            avg("amount").alias("average_transaction_value"),
            F.max("hours").alias("max_rental_duration"),
            F.min("hours").alias("min_rental_duration"),
            avg("hours").alias("avg_rental_duration"),
        )
    )
    # Drop the null-date group. Filtering on rental_date directly would parse every timestamp twice.
    return per_day.where(col("total_transactions") > 0)


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate transactions, spending and rental hours per user."""
    per_user = rentals.groupBy("user_id").agg(
        count("*").alias("total_user_transactions"),
        F.sum("amount").alias("user_total_revenue"),
        avg("amount").alias("average_user_spending"),
        F.sum("hours").alias("total_user_rental_hours"),
        F.max("amount").alias("max_user_spending"),
        F.min("amount").alias("min_user_spending"),
    )
    return per_user.join(users.select("user_id").distinct(), "user_id")


def location_metrics(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate revenue, transactions and distinct vehicles per pickup location."""
    per_vehicle = rentals.groupBy("location_id", "vehicle_id").agg(
        count("*").alias("rentals"),
        count("amount").alias("priced"),
        F.sum("amount").alias("revenue"),
        F.max("amount").alias("most"),
        F.min("amount").alias("least"),
    )
    per_location = (
        per_vehicle.join(vehicles.select("vehicle_id").distinct(), "vehicle_id")
        .groupBy("location_id")
        .agg(
            F.sum("revenue").alias("location_total_revenue"),
            F.sum("rentals").alias("location_total_transactions"),
            try_divide(F.sum("revenue"), F.sum("priced")).alias(
                "average_transaction_amount_at_location"
            ),
            F.max("most").alias("max_transaction_amount"),
            F.min("least").alias("min_transaction_amount"),
            count("*").alias("unique_vehicles_used_at_location"),
        )
    )
    return per_location.join(locations.select("location_id").distinct(), "location_id")


def vehicle_metrics(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate revenue, transactions and average rental hours per vehicle type."""
    matched_rentals = lookup_join(
        rentals.drop("user_id", "rental_date"), locations, "location_id", "left_semi"
    )
    enriched_rentals = lookup_join(
        matched_rentals, vehicles, "vehicle_id", sampled=rentals
    )
    return enriched_rentals.groupBy("vehicle_type").agg(
        F.sum("amount").alias("type_total_revenue"),
        count("*").alias("type_total_transactions"),
        avg("amount").alias("average_transaction_amount_by_type"),
        F.max("amount").alias("max_transaction_amount_by_type"),
        F.min("amount").alias("min_transaction_amount_by_type"),
        avg("hours").alias("avg_rental_duration_by_type"),
    )


# Maps each report's output folder name to its transform and the dimension tables it needs.
REPORTS = {
    "transaction_metrics": (daily_metrics, ["users"]),
    "user_metrics": (user_metrics, ["users"]),
    "location_metrics": (location_metrics, ["locations", "vehicles"]),
    "vehicle_metrics": (vehicle_metrics, ["locations", "vehicles"]),
}


def publish_rental_metrics(
    spark: SparkSession,
    source: str,
    output: str,
    reports: Sequence[str] = tuple(REPORTS),
    rental_layout: Layout = "single_line",
) -> None:
    """Build the rental reports from CSV files with headers, overwriting one Parquet folder per report.

    ``source`` contains the folders ``rentals``, ``users``, ``locations`` and ``vehicles``. Rentals normally hold
    only IDs, timestamps and amounts, so they are read as one record per line. Set ``rental_layout`` to
    'multi_line' if they include free text with line breaks.
    """

    def read_input(name: str) -> DataFrame:
        csv_files = CsvFiles.at(
            spark,
            f"{source}/{name}",
            rental_layout if name == "rentals" else "multi_line",
        )
        if not csv_files.files:
            raise FileNotFoundError(f"No CSV file in {source}/{name}")
        if missing := csv_files.missing_columns(as_struct(INPUT_SCHEMAS[name]).names):
            raise ValueError(f"Files of {name} lack required columns: {missing}")
        return csv_files.read_by_name(INPUT_SCHEMAS[name])

    rentals = parse_rentals(read_input("rentals"))
    with cached(rentals) if len(reports) > 1 else nullcontext():
        for report in reports:
            transform, dimension_names = REPORTS[report]
            transform(rentals, *map(read_input, dimension_names)).write.parquet(
                f"{output}/{report}", mode="overwrite"
            )
