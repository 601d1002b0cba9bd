"""Flight data loads: CSV bulk loads into source tables, daily extracts, and upserts into the lake."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date

from weirline.functions.times import from_zoned_timestamp, timestamp_ntz_literal
from weirline.operators.merge import earliest_per_key, require_non_null_keys
from weirline.plans.flights.schemas import (
    PARTITION_DATE_COLUMNS,
    PRIMARY_KEY,
    TABLE_SCHEMAS,
)
from weirline.sources.catalog import as_struct, table_path
from weirline.sources.csv_files import CsvFiles, line_position, write_csv
from weirline.sources.database import Source, read_source_table
from weirline.sources.indexed import IndexedTable
from weirline.sources.keyed import KeyedTable
from weirline.sources.landing import LandingFolder
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)


def get_source_table(spark: SparkSession, database: str, table: str) -> ParquetTable:
    """Return a typed source table, laid out so that ``database`` can be used as an extract source."""
    return ParquetTable(spark, table_path(database, table), TABLE_SCHEMAS[table])


def bulk_load(spark: SparkSession, table: str, files: str, database: str) -> None:
    """Load quoted CSV files by column position into a typed table whose primary key is ``flight_id``.

    Files are loaded in path order, and rows whose key already exists are skipped. If any row doesn't
    match the schema or has a null key, the load fails and nothing is written.
    """
    csv_files = CsvFiles.at(spark, files)
    if not csv_files.files:
        raise FileNotFoundError(f"No CSV file in {files}")
    with_position = require_non_null_keys(
        csv_files.read_by_position(TABLE_SCHEMAS[table]).select("*", line_position()),
        PRIMARY_KEY,
    )
    get_source_table(spark, database, table).insert_missing(
        earliest_per_key(with_position, PRIMARY_KEY, ["place"]), PRIMARY_KEY
    )


def extract_date_range(
    spark: SparkSession,
    table: str,
    source: Source,
    landing: str,
    first_day: date | None,
    end_day: date | None,
) -> None:
    """Overwrite ``<landing>/<table>`` with the rows created in ``[first_day, end_day)``.

    Either bound may be None, but rows with a null creation time are always excluded.
    Tables without a date column are extracted in full.
    """
    df = read_source_table(spark, source, table, split_by=PRIMARY_KEY[0])
    if table in PARTITION_DATE_COLUMNS:
        created_at = col(PARTITION_DATE_COLUMNS[table])
        df = df.where(
            created_at >= timestamp_ntz_literal(first_day)
            if first_day
            else created_at.isNotNull()
        )
        df = df.where(created_at < timestamp_ntz_literal(end_day)) if end_day else df
    write_csv(df, f"{landing}/{table}")


def extract_day(
    spark: SparkSession, table: str, day: date, source: Source, landing: str
) -> None:
    """Overwrite ``<landing>/<table>`` with the rows created on ``day``, or all rows if there is no date column."""
    extract_date_range(spark, table, source, landing, day, day + timedelta(days=1))


def get_lake_table(
    spark: SparkSession, lake: str, table: str
) -> IndexedTable | KeyedTable:
    """Return a lake table, partitioned by ``flight_date`` if it has a date column and otherwise bucketed by key."""
    path = f"{lake}/{table}"
    schema = f"{TABLE_SCHEMAS[table]}, extracted_at timestamp_ntz"
    if table not in PARTITION_DATE_COLUMNS:
        return KeyedTable(spark, path, schema, PRIMARY_KEY)
    return IndexedTable(
        spark,
        path,
        f"{schema}, flight_date date",
        PRIMARY_KEY,
        partition_by="flight_date",
    )


def merge_into_lake(
    spark: SparkSession, table: str, landing: str, lake: str, archive: str
) -> int:
    """Create or upsert a lake table from the pending extracts in ``<landing>/<table>``, and archive them.

    Each flight takes all its columns from the latest extract. If a file has no ``extracted_at`` column, its
    modification time is used. A malformed row fails the run. Returns the number of files processed.
    """
    target = get_lake_table(spark, lake, table)
    folder = LandingFolder(spark, landing, archive, part=table)
    pending_files = folder.waiting_files()
    extracts = CsvFiles(spark, pending_files)
    if missing := extracts.missing_columns(as_struct(TABLE_SCHEMAS[table]).names):
        raise ValueError(f"Extracts of {table} lack columns: {missing}")
    if extracts.files:
        landed_at = from_zoned_timestamp(col("_metadata.file_modification_time")).alias(
            "landed_at"
        )
        schema = f"{TABLE_SCHEMAS[table]}, extracted_at timestamp_ntz"
        df = require_non_null_keys(
            extracts.read_by_name(schema, landed_at, malformed="FAILFAST"), PRIMARY_KEY
        )
        df = df.withColumn("extracted_at", coalesce("extracted_at", "landed_at")).drop(
            "landed_at"
        )
        if table in PARTITION_DATE_COLUMNS:
            df = df.withColumn("flight_date", to_date(PARTITION_DATE_COLUMNS[table]))
        target.upsert(df, PRIMARY_KEY, order=["extracted_at"])
    folder.archive(pending_files)
    log.info("Merged %d files into %s", len(pending_files), target.path)
    return len(pending_files)


def find_flights(
    spark: SparkSession,
    lake: str,
    flight_ids: Sequence[str] | DataFrame,
    table: str = "flights",
) -> DataFrame:
    """Look up flight IDs in a lake table, reading only the date partitions or buckets that contain them."""
    return get_lake_table(spark, lake, table).find(flight_ids)
