"""Incremental upserts from landed files into the orders, order items and products lake tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from weirline.operators.columns import union_labelled
from weirline.operators.file_checks import (
    ColumnFormats,
    filter_csv_lines,
    parse_typed_records,
)
from weirline.operators.merge import keep_latest
from weirline.plans.shop.validation import REQUIRED_COLUMNS
from weirline.session import cached, run_concurrently
from weirline.sources.catalog import load_table
from weirline.sources.csv_files import Layout
from weirline.sources.indexed import IndexedTable
from weirline.sources.keyed import KeyedTable
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import BUNDLE, LINES_SCHEMA, PLAIN, read_lines
from weirline.sources.scratch import scratch_scope
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Source file and line number, stored with each row. Deduplication keeps the row that sorts last by these columns.
LINEAGE_COLUMNS = ["file_path", "line_no"]


@dataclass(frozen=True)
class LakeTableSpec:
    """A lake table's key columns, schema, date partitioning, optional source columns and column renames."""

    keys: Sequence[str]
    columns: str
    is_dated: bool
    optional: ColumnFormats = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)


TABLE_SPECS = {
    "orders": LakeTableSpec(
        keys=["order_id"],
        columns="""
            order_id bigint, user_id bigint, status string, created_at timestamp_ntz,
            num_of_item bigint, order_date date
        """,
        is_dated=True,
    ),
    "order_items": LakeTableSpec(
        keys=["order_id", "id"],
        columns="""
            order_id bigint, id bigint, user_id bigint, product_id bigint, status string,
            created_at timestamp_ntz, sale_price double, order_date date
        """,
        is_dated=True,
        optional={"status": "text", "sale_price": "number"},
    ),
    "products": LakeTableSpec(
        keys=["product_id"],
        columns="""
            product_id bigint, sku string, cost double, category string, name string,
            retail_price double, department string
        """,
        is_dated=False,
        renamed={"id": "product_id"},
    ),
}


def get_lake_table(
    spark: SparkSession, lake: str, table: str
) -> IndexedTable | KeyedTable:
    """Return the lake table for a dataset. Its schema includes the lineage columns."""
    spec = TABLE_SPECS[table]
    schema = f"{spec.columns}, file_path string, line_no bigint"
    if spec.is_dated:
        return IndexedTable(
            spark, f"{lake}/{table}", schema, spec.keys, partition_by="order_date"
        )
    return KeyedTable(spark, f"{lake}/{table}", schema, spec.keys)


def get_quarantine_table(
    spark: SparkSession, quarantine: str, table: str
) -> ParquetTable:
    """Return the table storing a dataset's invalid lines with their file path, line number and rejection reason."""
    return ParquetTable(
        spark, f"{quarantine}/{table}", f"{LINES_SCHEMA}, problem string"
    )


def parse_table(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse a dataset's data lines into the lake table's columns, setting ``problem`` on invalid records."""
    spec = TABLE_SPECS[table]
    records_df = parse_typed_records(
        filter_csv_lines(lines_df, table), REQUIRED_COLUMNS[table], spec.optional
    )
    records_df = records_df.withColumnsRenamed(dict(spec.renamed))
    return (
        records_df.withColumn("order_date", to_date("created_at"))
        if spec.is_dated
        else records_df
    )


def _merge_latest_records(
    stored: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the latest record per key by file path, then line number. For the same path, prefer incoming records."""
    existing_df = stored.withColumn("is_new", lit(False))
    incoming_df = landed.withColumn("is_new", lit(True))
    return keep_latest(
        existing_df, incoming_df, keys, order=["file_path", "is_new", "line_no"]
    ).drop("is_new")


def upsert_or_quarantine_records(
    records_df: DataFrame,
    keys: Sequence[str],
    target_table: ParquetTable,
    quarantine_table: ParquetTable,
) -> None:
    """Upsert valid records and quarantine those with a ``problem``. This operation is idempotent."""
    with cached(records_df):
        valid_df = records_df.where(col("problem").isNull()).select(
            *target_table.columns
        )
        invalid_df = (
            records_df.where(col("problem").isNotNull())
            .select(*quarantine_table.columns)
            .fillna({"line": ""})
        )
        upsert_task = partial(target_table.merge, valid_df, keys, _merge_latest_records)
        run_concurrently(
            records_df.sparkSession,
            [
                upsert_task,
                partial(
                    quarantine_table.insert_missing,
                    invalid_df,
                    [*LINEAGE_COLUMNS, "line"],
                ),
            ],
        )


@scratch_scope()
def load_lake_table(
    spark: SparkSession,
    table: str,
    landing: str,
    lake: str,
    quarantine: str,
    archive: str,
    layout: Layout = "single_line",
) -> int:
    """Create or upsert a lake table from the pending files in ``<landing>/<table>``, then archive them.

    A later record replaces the entire row for its key and moves it to the new partition if its date changed.
    Invalid lines are quarantined while the rest of the file is loaded. Returns the number of files processed.
    """
    target_table = get_lake_table(spark, lake, table)
    quarantine_table = get_quarantine_table(spark, quarantine, table)
    folder = LandingFolder(spark, landing, archive, part=table, suffix=(PLAIN, BUNDLE))
    files = folder.waiting_files()
    if not files:
        return 0
    upsert_or_quarantine_records(
        parse_table(read_lines(spark, files, layout), table),
        TABLE_SPECS[table].keys,
        target_table,
        quarantine_table,
    )
    folder.archive(files)
    log.info("Loaded %d files into %s", len(files), target_table.path)
    return len(files)


def shop_unsound_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed line the lake jobs would quarantine, with the reason, so upstream producers can fix it."""
    lines_df = load_table(spark, data_dir, "shop_file_lines")
    parsed_df = union_labelled(
        "dataset", {name: parse_table(lines_df, name) for name in TABLE_SPECS}
    )
    return parsed_df.where(col("problem").isNotNull()).select(
        "dataset", *lines_df.columns, "problem"
    )
