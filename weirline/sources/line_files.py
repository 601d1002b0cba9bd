"""Read landed files as numbered lines for validation and quarantine.

A landing folder may contain plain ``.csv`` files, and ``.parquet`` bundles in which a collector has
already combined many files, one row per line.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from weirline.operators.joins import lookup_join
from weirline.sources.catalog import as_struct, create_empty_df
from weirline.sources.csv_files import Layout
from weirline.sources.files import ListedFile, relative_file_name, get_reader_paths
from weirline.sources.quoted_lines import join_quoted_lines
from weirline.sources.scratch import materialise

LINES_SCHEMA = "file_path string, line_no bigint, line string"
PLAIN, BUNDLE = ".csv", ".parquet"
# The ``part-*`` files in a folder form a single delivery, and a source file's lines may span several of them.
_BUNDLE_PART_PATTERN = r"/part-[^/]*$"


def filter_by_suffix(files: Sequence[ListedFile], suffix: str) -> list[ListedFile]:
    return [file for file in files if file.name.endswith(suffix)]


def read_lines(
    spark: SparkSession, files: Sequence[ListedFile], layout: Layout = "single_line"
) -> DataFrame:
    """Read the lines of CSV files and Parquet bundles listed from the same folder.

    A file whose header appears in several deliveries was resent, so only its latest delivery is kept. When
    ``layout`` is 'multi_line', a CSV file yields one row per record, numbered by the record's first line.
    """
    lines_df = create_empty_df(
        spark, f"{LINES_SCHEMA}, delivery string, landed timestamp"
    )
    if csv_files := filter_by_suffix(files, PLAIN):
        lines_df = lines_df.union(_read_plain_records(spark, csv_files, layout))
    if bundles := filter_by_suffix(files, BUNDLE):
        delivery = regexp_replace("_metadata.file_path", _BUNDLE_PART_PATTERN, "")
        bundles_df = spark.read.schema(LINES_SCHEMA).parquet(*get_reader_paths(bundles))
        lines_df = lines_df.union(
            bundles_df.select("*", delivery, "_metadata.file_modification_time")
        )
    if (
        bool(csv_files)
        + len({re.sub(_BUNDLE_PART_PATTERN, "", bundle.path) for bundle in bundles})
        > 1
    ):
        latest_delivery = F.max(struct("landed", "delivery"))["delivery"].alias(
            "latest"
        )
        deliveries_df = (
            lines_df.where("line_no = 1")
            .groupBy("file_path")
            .agg(latest_delivery, count("*").alias("n"))
        )
        lines_df = lookup_join(
            lines_df, deliveries_df.where("n > 1"), "file_path", "left"
        ).where("latest IS NULL OR latest = delivery")
    return lines_df.select(*as_struct(LINES_SCHEMA).names)


def _scan_lines(
    spark: SparkSession, files: Sequence[ListedFile], separator: str | None = None
) -> DataFrame:
    """Read all lines of text files, including blank ones. Row IDs are consecutive within each file ``block``."""
    return spark.read.text(get_reader_paths(files), lineSep=separator).select(
        col("_metadata.file_path").alias("delivery"),
        col("_metadata.file_modification_time").alias("landed"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line"),
    )


def _number_lines(lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Assign line numbers from cumulative block line counts, without sorting a file or moving it to one partition.

    The input is materialised because a second scan might split the files into different blocks.
    """
    lines_df = materialise(lines_df)
    blocks_df = lines_df.groupBy("delivery", "block").agg(
        F.max("row_id").alias("last_id"), count("*").alias("lines")
    )
    offset = F.sum("lines").over(Window.partitionBy("delivery").orderBy("block")) - col(
        "last_id"
    )
    offsets_df = materialise(
        blocks_df.select("delivery", "block", file_name, offset.alias("shift"))
    )
    return lines_df.join(offsets_df, ["delivery", "block"]).withColumn(
        "line_no", col("row_id") + col("shift")
    )


def _read_plain_records(
    spark: SparkSession, files: Sequence[ListedFile], layout: Layout
) -> DataFrame:
    file_name = relative_file_name(col("delivery"), files[0].folder).alias("file_path")
    if layout == "multi_line":
        records_df = join_quoted_lines(_scan_lines(spark, files, "\n"), file_name)
    else:
        records_df = _number_lines(_scan_lines(spark, files), file_name)
    return records_df.select("file_path", "line_no", "line", "delivery", "landed")
