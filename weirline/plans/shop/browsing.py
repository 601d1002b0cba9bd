"""Queries for inspecting raw files in the landing folder without file validation."""

from pyspark.sql import DataFrame, SparkSession

from weirline.operators.file_checks import (
    filter_csv_lines,
    filter_latest_files,
    parse_well_formed_records,
)
from weirline.plans.shop.validation import REQUIRED_COLUMNS
from weirline.sources.catalog import load_table


def folder_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed order files by column name, allowing headers to differ. Fields are returned as strings."""
    lines_df = filter_csv_lines(
        load_table(spark, data_dir, "shop_file_lines"), "orders"
    )
    return parse_well_formed_records(lines_df, [*REQUIRED_COLUMNS["orders"], "channel"])


def latest_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each dataset's latest file, excluding the header."""
    return filter_latest_files(load_table(spark, data_dir, "shop_file_lines")).where(
        "line_no != 1"
    )
