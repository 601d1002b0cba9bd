"""File-level validation of the shop's landed files, before downstream jobs can read them.

A file's path is ``<dataset>/<landing day>/<name>.csv``.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    expr,
    inline,
    lit,
    split_part,
    struct,
)

from weirline.operators.file_checks import check_files, filter_csv_lines
from weirline.operators.joins import lookup_join
from weirline.session import run_concurrently
from weirline.sources.catalog import load_table, table_path
from weirline.sources.csv_files import Layout
from weirline.sources.files import ListedFile, list_files, move_files
from weirline.sources.line_files import (
    BUNDLE,
    LINES_SCHEMA,
    PLAIN,
    read_lines,
    filter_by_suffix,
)
from weirline.sources.scratch import (
    materialise_with_metrics,
    allocate_scratch_folder,
    scratch_scope,
)
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Required columns and their expected value formats, per dataset.
REQUIRED_COLUMNS = {
    "orders": {
        "order_id": "integer",
        "user_id": "integer",
        "status": "text",
        "created_at": "time",
        "num_of_item": "integer",
    },
    "order_items": {
        "id": "integer",
        "order_id": "integer",
        "user_id": "integer",
        "product_id": "integer",
        "created_at": "time",
    },
    "products": {
        "id": "integer",
        "sku": "text",
        "cost": "number",
        "category": "text",
        "name": "text",
        "retail_price": "number",
        "department": "text",
    },
}
VALIDATION_RESULT_SCHEMA = """
    file_path string, dataset string, data_lines bigint, missing_columns string,
    ragged_lines bigint, bad_lines bigint, is_valid boolean
"""


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per shop file, with its validation failures and an ``is_valid`` flag."""
    return check_files(lines, REQUIRED_COLUMNS).drop("columns")


def judge_files(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialise the ``validate_files`` results and return them with the valid file count per dataset."""
    valid_counts = {
        name: expr(f"count_if(is_valid AND dataset = '{name}')")
        for name in REQUIRED_COLUMNS
    }
    return materialise_with_metrics(validate_files(lines), **valid_counts)


def filter_valid_lines(lines: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Keep only the lines from files that passed validation."""
    return lookup_join(
        lines,
        validation_df.where("is_valid").select("file_path"),
        "file_path",
        "left_semi",
    )


def filter_valid_plain_files(
    files: Sequence[ListedFile], validation_df: DataFrame
) -> list[ListedFile]:
    """Return the listed plain files that passed validation. Only listed paths are collected to the driver."""
    plain_files = filter_by_suffix(files, PLAIN)
    if not plain_files:
        return []
    paths_df = validation_df.sparkSession.createDataFrame(
        [(file.name,) for file in plain_files], "file_path string"
    )
    valid_paths = {
        row.file_path for row in filter_valid_lines(paths_df, validation_df).collect()
    }
    return [file for file in plain_files if file.name in valid_paths]


def compute_readiness(validation_df: DataFrame) -> DataFrame:
    """Count total and valid files per landing day and dataset.

    A day ``is_ready`` once every dataset has at least one valid file.
    """
    dataset_counts = [
        struct(
            lit(name).alias("dataset"),
            count_if(col("dataset") == name).alias("file_count"),
            count_if((col("dataset") == name) & col("is_valid")).alias("valid_files"),
        )
        for name in REQUIRED_COLUMNS
    ]
    landing_day = split_part("file_path", lit("/"), lit(2)).alias("landing_day")
    daily_df = validation_df.groupBy(landing_day).agg(
        array(*dataset_counts).alias("datasets")
    )
    return daily_df.select(
        "landing_day",
        inline("datasets"),
        (array_min("datasets.valid_files") > 0).alias("is_ready"),
    )


def get_validation_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table holding the latest result for every file validated so far."""
    return ParquetTable(spark, path, VALIDATION_RESULT_SCHEMA)


def _promote_lines(passed: DataFrame, promoted: ParquetTable) -> None:
    """Append lines from new files, rewriting the table only if a redelivered file has changed or removed lines."""
    if not promoted.exists():
        promoted.append(passed)
        return
    existing_df = lookup_join(
        promoted.read(),
        passed.where("line_no = 1").select("file_path"),
        "file_path",
        "left_semi",
    )
    if existing_df.subtract(passed).isEmpty():
        promoted.insert_missing(passed, ["file_path", "line_no"])
    else:
        promoted.merge(passed, ["file_path"])


@scratch_scope()
def promote_valid_files(
    spark: SparkSession,
    landing: str,
    ready: str,
    report: str,
    layout: Layout = "single_line",
) -> dict[str, int]:
    """Promote valid landed files to ``<ready>/<dataset>``, leaving invalid files in place.

    Plain files are moved. Files inside a bundle have their lines copied, replacing any earlier copy.
    All validation results are upserted into the ``report`` table. When ``layout`` is 'multi_line', quoted fields
    in plain files may contain line breaks. Returns the number of valid files per dataset.
    """
    files = list_files(spark, landing, (PLAIN, BUNDLE))
    validation_df, valid_counts = judge_files(read_lines(spark, files, layout))
    write_tasks = [
        partial(get_validation_table(spark, report).merge, validation_df, ["file_path"])
    ]
    if bundles := filter_by_suffix(files, BUNDLE):
        valid_lines_df = filter_valid_lines(read_lines(spark, bundles), validation_df)
        for dataset in REQUIRED_COLUMNS:
            target = ParquetTable(spark, f"{ready}/{dataset}/bundled", LINES_SCHEMA)
            write_tasks.append(
                partial(
                    _promote_lines, filter_csv_lines(valid_lines_df, dataset), target
                )
            )
    run_concurrently(spark, write_tasks)
    move_files(spark, filter_valid_plain_files(files, validation_df), ready)
    log.info("Valid files per dataset: %s", valid_counts)
    return valid_counts


def shop_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job on the stored landing folder and return the result for each file."""
    scratch_dir = allocate_scratch_folder(spark, "shop-validation")
    promote_valid_files(
        spark,
        table_path(data_dir, "shop_file_lines"),
        f"{scratch_dir}/ready",
        f"{scratch_dir}/verdicts",
    )
    return get_validation_table(spark, f"{scratch_dir}/verdicts").read()


def shop_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and malformed value count of each required column in each shop file."""
    lines = load_table(spark, data_dir, "shop_file_lines")
    return check_files(lines, REQUIRED_COLUMNS).select("file_path", inline("columns"))


def shop_readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the KPI job's inputs are ready for each landing day."""
    return compute_readiness(
        validate_files(load_table(spark, data_dir, "shop_file_lines"))
    )
