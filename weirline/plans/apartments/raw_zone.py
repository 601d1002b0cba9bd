"""Extract the portal's tables to CSV and merge the extracts into the warehouse's raw zone.

A load records its bookmark only after landing and merging its extract. Every step is idempotent,
so an interrupted load can simply be rerun.
"""

import logging
from datetime import date, datetime
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from weirline.functions.times import timestamp_ntz_literal, utc_now
from weirline.operators.columns import union_all
from weirline.operators.merge import all_not_null, latest_per_key, replace_by_key
from weirline.plans.apartments.schemas import SOURCE_TABLES
from weirline.sources.bookmarks import ControlTable, LoadState
from weirline.sources.catalog import as_struct
from weirline.sources.changes import ChangeFeed
from weirline.sources.csv_files import CsvFiles
from weirline.sources.database import Source, read_source_table
from weirline.sources.extracts import (
    land_all_days,
    get_load_folder,
    land_next_load,
    load_folder,
)
from weirline.sources.keyed import KeyedTable
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

LoadType = Literal["full", "incremental"]
KEY_DATE = "key_date"


def get_control_table(spark: SparkSession, warehouse: str) -> ControlTable:
    """Return the control table that tracks the warehouse's load columns and bookmarks."""
    return ControlTable(spark, f"{warehouse}/load_control")


def get_load_states(control: ControlTable) -> dict[str, LoadState]:
    """Return each source table's stored load state, or an initial state if it was never loaded."""
    return {
        name: LoadState(name, table.load_column)
        for name, table in SOURCE_TABLES.items()
    } | control.states()


def get_raw_table(spark: SparkSession, warehouse: str, table: str) -> ParquetTable:
    """Return the raw table for a source table.

    The table is partitioned by the date in its key if there is one, otherwise by a hash of the key.
    Rows with a null key column store the ``load_no`` of the load that ingested them.
    """
    spec = SOURCE_TABLES[table]
    path = f"{warehouse}/{spec.raw_name}"
    schema = f"{spec.columns}, load_no int"
    if spec.is_dated:
        return ParquetTable(
            spark, path, f"{schema}, {KEY_DATE} date", partition_by=KEY_DATE
        )
    return KeyedTable(spark, path, schema, spec.keys)


def get_raw_change_feed(spark: SparkSession, warehouse: str, table: str) -> ChangeFeed:
    """Return the change feed of an undated raw table, ignoring changes to its load column."""
    spec = SOURCE_TABLES[table]
    tracked_columns = [
        name
        for name in as_struct(spec.columns).names
        if name not in (*spec.keys, spec.load_column)
    ]
    return ChangeFeed(
        get_raw_table(spark, warehouse, table), tracked_columns, spec.shown_in_feed
    )


def _read_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    spec = SOURCE_TABLES[table]
    rows = read_source_table(spark, source, table, split_by=spec.keys[0])
    return rows.select(
        *[col(field.name).cast(field.dataType) for field in as_struct(spec.columns)]
    )


def _is_incremental(load_type: LoadType) -> bool:
    if load_type not in get_args(LoadType):
        raise ValueError(
            f"The load type must be 'full' or 'incremental', not {load_type!r}"
        )
    return load_type == "incremental"


def extract_by_day(
    spark: SparkSession,
    table: str,
    load_type: LoadType,
    source: Source,
    landing: str,
    day: date | None = None,
) -> None:
    """Extract a table to one CSV folder per calendar day of its load column.

    An incremental extract overwrites the folder for ``day`` (default: today). A full extract backfills all days.
    """
    load_column = SOURCE_TABLES[table].load_column
    if load_column is None:
        raise ValueError(f"{table} has no load column to date its rows by")
    rows = _read_source(spark, source, table)
    if _is_incremental(load_type):
        get_load_folder(
            rows, load_column, day or utc_now().date(), f"{landing}/{table}"
        )
    else:
        land_all_days(rows, load_column, f"{landing}/{table}")


def extract_table(
    spark: SparkSession,
    table: str,
    load_type: LoadType,
    source: Source,
    landing: str,
    control: str,
) -> LoadState:
    """Extract a full table, or its rows after the bookmark, to CSV. The bookmark advances after the write."""
    control_table = ControlTable(spark, control)
    rows = _read_source(spark, source, table)
    state = land_next_load(
        rows,
        get_load_states(control_table)[table],
        landing,
        incremental=_is_incremental(load_type),
    )
    control_table.record([state])
    return state


def read_landed_rows(spark: SparkSession, landing: str, state: LoadState) -> DataFrame:
    """Read the landed CSV files of the load that produced ``state``."""
    return CsvFiles.at(spark, load_folder(landing, state)).read_by_position(
        SOURCE_TABLES[state.table_name].columns
    )


def land_and_merge(
    spark: SparkSession,
    state: LoadState,
    source: Source,
    landing: str,
    warehouse: str,
    *,
    incremental: bool,
    load_time: datetime,
) -> LoadState:
    """Land a table's next load and merge the landed files into its raw table.

    Returns the state to record once all downstream steps have completed.
    """
    table = state.table_name
    new_state = land_next_load(
        _read_source(spark, source, table), state, landing, incremental=incremental
    )
    rows = read_landed_rows(spark, landing, new_state)
    merge_load(
        rows, table, warehouse, new_state.load_no, load_time, incremental=incremental
    )
    log.info(
        "Merged load %d of %s, up to %s", new_state.load_no, table, new_state.bookmark
    )
    return new_state


def merge_load(
    rows: DataFrame,
    table: str,
    warehouse: str,
    load_no: int,
    load_time: datetime,
    *,
    incremental: bool = False,
) -> None:
    """Merge one load's rows into a raw table. For undated tables, also publish the changes to the change feed."""
    spec = SOURCE_TABLES[table]
    has_key = all_not_null(spec.keys)

    def get_latest_records(incoming: DataFrame) -> DataFrame:
        audit_columns = (
            {spec.stamped: timestamp_ntz_literal(load_time)} if spec.stamped else {}
        )
        return latest_per_key(
            incoming.where(has_key), spec.keys, spec.newest
        ).withColumns(audit_columns)

    def deduplicate(incoming: DataFrame) -> DataFrame:
        return (
            get_latest_records(incoming).union(incoming.where(~has_key))
            if spec.newest
            else incoming
        )

    def upsert(
        existing: DataFrame,
        incoming: DataFrame,
        keys: list[str],
        needs_dedup: bool = False,
    ) -> DataFrame:
        # Rows with a null key column never match, so they bypass the join. To avoid duplicating them, a load
        # replaces the null-key rows written by its earlier attempts, and a full load replaces all of them.
        retained_null_key_rows = existing.where(
            ~has_key & (col("load_no") != load_no) & lit(incremental)
        )
        upserted = replace_by_key(
            existing.where(has_key),
            get_latest_records(incoming) if needs_dedup else incoming.where(has_key),
            keys,
        )
        return union_all([upserted, retained_null_key_rows, incoming.where(~has_key)])

    rows = rows.withColumn("load_no", when(~has_key, load_no))
    if spec.is_dated:
        raw_table = get_raw_table(rows.sparkSession, warehouse, table)
        dated_rows = rows.withColumn(KEY_DATE, to_date(spec.load_column))
        raw_table.merge(
            dated_rows, spec.keys, partial(upsert, needs_dedup=bool(spec.newest))
        )
    else:
        feed = get_raw_change_feed(rows.sparkSession, warehouse, table)
        has_load_time = spec.stamped is not None
        feed.merge(
            deduplicate(rows),
            load_no,
            upsert,
            unchanged_too=has_load_time,
            keys_from=rows,
            is_whole=not incremental,
        )


def load_raw_table(
    spark: SparkSession,
    table: str,
    load_type: LoadType,
    source: Source,
    landing: str,
    warehouse: str,
    load_time: datetime | None = None,
) -> LoadState:
    """Extract one source table and upsert it into its raw table.

    ``load_time`` (default: the current UTC time) is written to the load timestamp column, if the table has one.
    """
    control = get_control_table(spark, warehouse)
    state = land_and_merge(
        spark,
        get_load_states(control)[table],
        source,
        landing,
        warehouse,
        incremental=_is_incremental(load_type),
        load_time=load_time or utc_now(),
    )
    control.record([state])
    return state
