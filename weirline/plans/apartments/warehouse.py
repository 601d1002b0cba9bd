"""End-to-end warehouse load, from the source through the raw zone to the star schema."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from weirline.functions.times import timestamp_ntz_literal, utc_now
from weirline.operators.columns import union_labelled
from weirline.plans.apartments.raw_zone import (
    KEY_DATE,
    get_control_table,
    land_and_merge,
    get_load_states,
    get_raw_change_feed,
    get_raw_table,
)
from weirline.plans.apartments.schemas import SOURCE_TABLES
from weirline.plans.apartments.star import StarSchema
from weirline.session import run_concurrently
from weirline.sources.bookmarks import LoadState
from weirline.sources.database import Source


def merge_raw_zone(
    spark: SparkSession,
    source: Source,
    landing: str,
    warehouse: str,
    load_time: datetime,
) -> list[LoadState]:
    """Extract and merge all source tables, incrementally for those with a load column."""
    load = partial(
        land_and_merge,
        spark,
        source=source,
        landing=landing,
        warehouse=warehouse,
        load_time=load_time,
    )
    states = get_load_states(get_control_table(spark, warehouse)).values()
    return run_concurrently(
        spark,
        [
            partial(load, state, incremental=state.load_column is not None)
            for state in states
        ],
    )


def refresh_apartments(spark: SparkSession, warehouse: str, load_no: int) -> None:
    """Apply the raw listing and attribute change feeds to the apartment dimension."""
    feeds = [
        get_raw_change_feed(spark, warehouse, name)
        for name in ("apartments", "apartment_attributes")
    ]
    StarSchema(spark, warehouse).follow_listings(*feeds, load_no)


def merge_star_schema(spark: SparkSession, warehouse: str, load_no: int) -> None:
    """Update both dimensions and the fact table from the raw zone.

    A load only adds viewings after its bookmark, so raw partitions older than the latest fact date are
    pruned. Users are loaded first because merging the facts advances that date.
    """
    apartments, attributes, viewings = (
        get_raw_table(spark, warehouse, name).read() for name in SOURCE_TABLES
    )
    star = StarSchema(spark, warehouse)
    if latest_fact_date := star.fact_viewings.last_partition():
        viewings = viewings.where(col(KEY_DATE) >= latest_fact_date)
    run_concurrently(
        spark,
        [
            partial(refresh_apartments, spark, warehouse, load_no),
            partial(star.add_users, viewings),
        ],
    )
    star.merge_facts(viewings, apartments, attributes)


def load_warehouse(
    spark: SparkSession,
    source: Source,
    landing: str,
    warehouse: str,
    load_time: datetime | None = None,
) -> None:
    """Load the raw zone, update the star schema, then commit the bookmarks.

    If a stage fails, its error propagates and the bookmarks are not advanced, so the next run
    retries the load and produces the same tables.
    """
    states = merge_raw_zone(spark, source, landing, warehouse, load_time or utc_now())
    merge_star_schema(
        spark,
        warehouse,
        next(state.load_no for state in states if state.table_name == "apartments"),
    )
    get_control_table(spark, warehouse).record(states)


def table_sizes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each warehouse table's row count and its bookmark, if it has one."""
    star = StarSchema(spark, warehouse)
    states = get_load_states(get_control_table(spark, warehouse))
    tables = {
        spec.raw_name: (get_raw_table(spark, warehouse, name), states[name].bookmark)
        for name, spec in SOURCE_TABLES.items()
    }
    tables |= {
        name: (getattr(star, name), None)
        for name in ("dim_apartments", "dim_users", "fact_viewings")
    }
    row_counts = {
        name: table.read().agg(
            count("*").alias("row_count"),
            timestamp_ntz_literal(bookmark).alias("bookmark"),
        )
        for name, (table, bookmark) in tables.items()
    }
    return union_labelled("table_name", row_counts)
