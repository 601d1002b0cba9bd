"""Validate and load CSV files with arbitrary columns and multi-line quoted fields."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, struct, when
from pyspark.sql.types import DataType, StructField, StructType

from weirline.functions.forms import SPARK_TYPES, matches_format, parse_as
from weirline.operators.file_checks import ColumnFormats, split_by_header
from weirline.operators.joins import lookup_join
from weirline.session import run_concurrently
from weirline.sources.keyed import KeyedTable
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import LINES_SCHEMA, read_lines
from weirline.sources.scratch import materialise, scratch_scope

log = logging.getLogger(__name__)

ColumnFormat = Literal["integer", "number", "time", "text"]
STATUS_OK = "ok"
_LINEAGE_COLUMNS = {"file_path": "text", "line_no": "integer"}


def validate_records(records: DataFrame, column_formats: ColumnFormats) -> DataFrame:
    """Add a validation ``status`` and a ``values`` struct of the parsed required columns to line-numbered records.

    A record is 'ragged' if its field count differs from the header's, otherwise 'bad' if a value does not match
    its format, otherwise 'ok'. A header row gets the status 'missing_columns' if it lacks a required column.
    """
    fields = {
        f"field_{index}": spec for index, spec in enumerate(column_formats.items())
    }
    has_columns = reduce(and_, [col(f"has_{field}") for field in fields])
    formats_match = reduce(
        and_,
        [
            ~col(f"has_{field}") | matches_format(col(field), fmt)
            for field, (_, fmt) in fields.items()
        ],
    )
    status = (
        when(col("is_ragged"), "ragged")
        .when(
            col("line_no") == 1,
            when(has_columns, STATUS_OK).otherwise("missing_columns"),
        )
        .otherwise(when(formats_match, STATUS_OK).otherwise("bad"))
    )
    values = struct(
        *[
            parse_as(col(field), fmt).alias(name)
            for field, (name, fmt) in fields.items()
        ]
    )
    parsed = split_by_header(records, list(column_formats), list(fields))
    return parsed.select(
        *records.columns, status.alias("status"), values.alias("values")
    )


def get_loaded_table(
    spark: SparkSession, table: str, column_formats: ColumnFormats
) -> KeyedTable:
    """Return the table of typed records from accepted files, with ``file_path`` and ``line_no`` for lineage."""
    fields = [
        StructField(name, DataType.fromDDL(SPARK_TYPES[fmt]))
        for name, fmt in {**column_formats, **_LINEAGE_COLUMNS}.items()
    ]
    return KeyedTable(spark, table, StructType(fields), ["file_path"])


def get_error_table(spark: SparkSession, faults: str) -> KeyedTable:
    """Return the table of invalid records from each rejected file's most recent validation."""
    return KeyedTable(spark, faults, f"{LINES_SCHEMA}, status string", ["file_path"])


def _replace_files(
    stored: DataFrame, judged: DataFrame, _: Sequence[str], *, keep: Column
) -> DataFrame:
    """Replace the stored rows of each file in ``judged`` with its new rows that match ``keep``.

    Files are identified by their header row, so a redelivered file's old rows are deleted even if no new rows match.
    """
    unchanged = lookup_join(
        stored,
        judged.where("line_no = 1").select("file_path"),
        "file_path",
        "left_anti",
    )
    return unchanged.unionByName(judged.where(keep))


@scratch_scope()
def load_csv_files(
    spark: SparkSession,
    columns: Sequence[str],
    forms: Sequence[ColumnFormat],
    landing: str,
    ready: str,
    table: str,
    faults: str,
) -> int:
    """Load the fully valid CSV files in ``landing`` into a typed table and move them to ``ready``.

    ``forms`` gives the format of each of the required ``columns``. Empty fields load as null, but integer fields
    must not be empty. A file with any invalid record is rejected entirely and stays in ``landing``, and its invalid
    records are written to ``faults`` with their line numbers. A redelivered file replaces its earlier records and
    errors. Returns the number of files loaded.
    """
    column_formats = dict(zip(columns, forms, strict=True))
    if conflicting_columns := {name.lower() for name in column_formats} & set(
        _LINEAGE_COLUMNS
    ):
        raise ValueError(
            f"The table keeps each record's origin in {sorted(conflicting_columns)}"
        )
    landing_folder = LandingFolder(spark, landing, ready)
    if not (pending_files := landing_folder.waiting_files()):
        return 0
    validated = materialise(
        validate_records(read_lines(spark, pending_files, "multi_line"), column_formats)
    )
    is_valid = col("status") == STATUS_OK
    valid_files = (
        validated.groupBy("file_path")
        .agg(bool_and(is_valid).alias("is_valid"))
        .where("is_valid")
    )
    valid_files = materialise(valid_files.drop("is_valid"))
    updates = {
        get_loaded_table(spark, table, column_formats): lookup_join(
            validated, valid_files, "file_path"
        ).select("values.*", *_LINEAGE_COLUMNS),
        get_error_table(spark, faults): validated.where(
            ~is_valid | (col("line_no") == 1)
        ).drop("values"),
    }
    merge_fns = [
        partial(_replace_files, keep=condition)
        for condition in (col("line_no") > 1, ~is_valid)
    ]
    run_concurrently(
        spark,
        [
            partial(target.merge, updates[target], ["file_path"], merge_fn)
            for target, merge_fn in zip(updates, merge_fns)
        ],
    )
    # Move the files last, so they are reprocessed if the run is interrupted.
    valid_file_names = {name for (name,) in valid_files.collect()}
    landing_folder.archive(
        [file for file in pending_files if file.name in valid_file_names]
    )
    log.info(
        "Loaded %d of %d files into %s",
        len(valid_file_names),
        len(pending_files),
        table,
    )
    return len(valid_file_names)
