"""End-to-end flight load, from the source through the landing zone into the lake."""

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from weirline.plans.flights.loads import (
    extract_date_range,
    get_lake_table,
    merge_into_lake,
)
from weirline.plans.flights.schemas import PRIMARY_KEY, TABLE_SCHEMAS
from weirline.session import run_concurrently
from weirline.sources.catalog import create_literal_df
from weirline.sources.csv_files import CsvFiles
from weirline.sources.database import Source
from weirline.sources.files import exists, read_text_file, write_note

LOAD_COUNTS_SCHEMA = "table_name string, extracted_rows bigint, inserted_rows bigint, changed_rows bigint, stored_rows bigint"


def _progress_marker_path(lake: str) -> str:
    return f"{lake}/_load_in_progress.json"


def count_changes(extracted: DataFrame, stored: DataFrame) -> tuple[int, int, int]:
    """Count the extracted rows, those with a new key, and those that differ from their stored row."""
    row_struct = struct(*extracted.columns)
    joined = extracted.select(*PRIMARY_KEY, row_struct.alias("new")).join(
        stored.select(*PRIMARY_KEY, row_struct.alias("old")), PRIMARY_KEY, "left"
    )
    return tuple(
        joined.selectExpr(
            "count(*)", "count_if(old IS NULL)", "count_if(old != new)"
        ).first()
    )


def land_extracts(
    spark: SparkSession,
    source: Source,
    landing: str,
    lake: str,
    first_day: date | None,
    end_day: date | None,
) -> dict[str, tuple[int, int, int]]:
    """Extract all three tables to the landing zone and return their change counts.

    When resuming an interrupted load of the same date range, skip extraction and return the saved counts.
    """
    marker_path = _progress_marker_path(lake)
    date_range = [str(first_day), str(end_day)]
    if interrupted_load := json.loads(
        (read_text_file(spark, marker_path) if exists(spark, marker_path) else "")
        or "{}"
    ):
        if interrupted_load["days"] != date_range:
            raise RuntimeError(
                "The load from {} to {} has stopped midway. Run it again.".format(
                    *interrupted_load["days"]
                )
            )
        return interrupted_load["counts"]

    def extract_and_count(table: str) -> tuple[int, int, int]:
        extract_date_range(spark, table, source, landing, first_day, end_day)
        extracted = CsvFiles.at(spark, f"{landing}/{table}").read_by_name(
            TABLE_SCHEMAS[table], malformed="FAILFAST"
        )
        return count_changes(extracted, get_lake_table(spark, lake, table).read())

    counts = dict(
        zip(
            TABLE_SCHEMAS,
            run_concurrently(
                spark, [partial(extract_and_count, table) for table in TABLE_SCHEMAS]
            ),
        )
    )
    write_note(spark, marker_path, json.dumps({"days": date_range, "counts": counts}))
    return counts


def load_lakehouse(
    spark: SparkSession,
    source: Source,
    landing: str,
    lake: str,
    archive: str,
    first_day: date | None = None,
    end_day: date | None = None,
) -> DataFrame:
    """Extract the flights created in ``[first_day, end_day)`` and both related tables, and merge them into the lake.

    An error in any stage aborts the run. The next run resumes from the landed files and returns the same
    counts as an uninterrupted run: each table's extracted, inserted, changed and stored rows.
    """
    counts = land_extracts(spark, source, landing, lake, first_day, end_day)

    def merge_table(table: str) -> tuple:
        merge_into_lake(spark, table, landing, lake, archive)
        return table, *counts[table], get_lake_table(spark, lake, table).read().count()

    report = run_concurrently(
        spark, [partial(merge_table, table) for table in TABLE_SCHEMAS]
    )
    write_note(spark, _progress_marker_path(lake), "")
    return create_literal_df(spark, report, LOAD_COUNTS_SCHEMA)


def flight_side_facts(spark: SparkSession, lake: str) -> DataFrame:
    """Full outer join the logistics and passenger experience lake tables, flagging which contain each flight."""

    def read_with_flag(table: str, flag_column: str) -> DataFrame:
        df = get_lake_table(spark, lake, table).read().drop("extracted_at")
        return df.select(
            *PRIMARY_KEY, lit(True).alias(flag_column), *df.drop(*PRIMARY_KEY).columns
        )

    joined = read_with_flag("flight_logistics", "has_logistics").join(
        read_with_flag("passenger_experience", "has_experience"), PRIMARY_KEY, "full"
    )
    return joined.fillna(False, ["has_logistics", "has_experience"])
