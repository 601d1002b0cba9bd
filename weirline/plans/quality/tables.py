"""Data quality checks for raw tables and files whose constraints are not enforced upstream."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from weirline.operators.columns import union_labelled
from weirline.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from weirline.operators.inference import infer_column_types
from weirline.operators.profiling import count_duplicates
from weirline.plans.apartments.schemas import SOURCE_TABLES, VIEWING_KEY
from weirline.sources.catalog import load_table
from weirline.sources.csv_files import CsvFiles

KEYLESS_TABLES = ("listens", "listeners", "apartment_viewings", "click_records")


def duplicate_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = KEYLESS_TABLES
) -> DataFrame:
    """Count total, distinct and duplicate rows in the tables whose sources may deliver duplicates."""
    return union_labelled(
        "table_name",
        {name: count_duplicates(load_table(spark, data_dir, name)) for name in tables},
    )


def key_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary key, not-null and foreign key constraint on the apartment tables."""
    apartments, attributes, viewings = (
        load_table(spark, data_dir, name) for name in SOURCE_TABLES
    )
    checks = {
        "apartments_pk": check_primary_key(apartments, ["id"]),
        "attributes_pk": check_primary_key(attributes, ["id"]),
        "viewings_pk": check_primary_key(viewings, VIEWING_KEY),
        "viewings_user_not_null": check_not_null(viewings, "user_id"),
        "viewings_apartment_not_null": check_not_null(viewings, "apartment_id"),
        "attributes_fk": check_foreign_key(attributes, "id", apartments, "id"),
        "viewings_fk": check_foreign_key(viewings, "apartment_id", apartments, "id"),
    }
    return union_labelled("check_name", checks)


def inspect_csv(
    spark: SparkSession, files: str, which: Literal["all", "latest"] = "all"
) -> DataFrame:
    """Infer each column's type and count its populated values, across all CSV files or only the latest."""
    csv_files = CsvFiles.at(spark, files)
    return infer_column_types(
        (csv_files.latest() if which == "latest" else csv_files).read_texts()
    ).drop("longest")
