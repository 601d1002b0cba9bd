"""Lake tables whose schema is inferred from the files in their first load."""

import json
import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    posexplode,
    struct,
    to_date,
    when,
)

from weirline.functions.delimited import split_record
from weirline.functions.forms import (
    SPARK_TYPES,
    as_integer,
    as_time,
    matches_format,
    parse_as,
)
from weirline.operators.file_checks import filter_csv_lines, split_by_header
from weirline.plans.shop.lake import (
    LINEAGE_COLUMNS,
    get_quarantine_table,
    upsert_or_quarantine_records,
)
from weirline.sources.files import exists, read_text_file, write_note
from weirline.sources.indexed import IndexedTable
from weirline.sources.keyed import KeyedTable
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import BUNDLE, PLAIN, read_lines
from weirline.sources.scratch import scratch_scope
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# A column's inferred type is the first one that matches all of its values in the first load.
ROW_KEY, ORDER_DATE = "row_key", "order_date"
_RESERVED_COLUMNS = [ROW_KEY, ORDER_DATE, *LINEAGE_COLUMNS, "line", "problem", "is_new"]


class InferredColumn(NamedTuple):
    """A column's header name, inferred type and stored name."""

    name: str
    kind: str
    stored_as: str


def _sanitise_column_names(names: Sequence[str]) -> list[str]:
    """Restrict names to letters, digits and underscores, avoiding duplicate and reserved names (case-insensitive)."""
    used_names = set(_RESERVED_COLUMNS)
    sanitised_names = []
    for name in names:
        candidate = re.sub(r"\W+", "_", name, flags=re.ASCII).strip("_") or "unnamed"
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        sanitised_names.append(candidate)
    return sanitised_names


def _fields(
    lines: DataFrame, names: Sequence[str], keys: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the data rows with ``row_key`` and any field-count or key ``problem``, plus the raw columns by name."""
    aliases = {
        name: f"field_{index}"
        for index, name in enumerate(dict.fromkeys([*names, *keys]))
    }
    raw_columns = {name: col(alias) for name, alias in aliases.items()}
    problem = coalesce(
        when(col("is_ragged"), "ragged line"),
        *[
            when(~matches_format(raw_columns[key], "integer"), f"{key} is no integer")
            for key in keys
        ],
    )
    row_key = concat_ws("/", *[as_integer(raw_columns[key]) for key in keys])
    parsed_df = split_by_header(lines, list(aliases), list(aliases.values())).where(
        "line_no != 1"
    )
    return parsed_df.withColumns({"problem": problem, ROW_KEY: row_key}), raw_columns


def infer_columns(lines: DataFrame, keys: Sequence[str]) -> list[InferredColumn]:
    """Infer the type of every header column, using only well-formed rows with integer keys."""
    headers_df = lines.where("line_no = 1").select(
        posexplode(split_record(col("line")))
    )
    min_positions = dict(headers_df.groupBy("col").agg(F.min("pos")).collect())
    names = sorted(min_positions, key=lambda name: (min_positions[name], name))
    if not names:
        return []
    parsed_df, raw_columns = _fields(lines, names, keys)

    def infer_kind(raw: Column) -> Column:
        candidates = [
            when(bool_and(when(raw.isNotNull(), matches_format(raw, kind))), kind)
            for kind in SPARK_TYPES
        ]
        return coalesce(*candidates, lit("text"))

    kinds = (
        parsed_df.where(col("problem").isNull())
        .agg(array(*[infer_kind(raw_columns[name]) for name in names]))
        .first()[0]
    )
    return list(map(InferredColumn, names, kinds, _sanitise_column_names(names)))


class InferredSchemaTable:
    """A lake table with an inferred schema. ``columns`` is empty until the first load."""

    def __init__(self, spark: SparkSession, lake: str, table: str):
        self.spark = spark
        self._path = f"{lake}/{table}"
        self._note = f"{lake}/_{table}.columns.json"
        metadata = json.loads(
            (read_text_file(spark, self._note) if exists(spark, self._note) else "")
            or "{}"
        )
        self.columns = [
            InferredColumn(*column) for column in metadata.get("columns", [])
        ]
        self.order_time = metadata.get("order_time")

    def declare(self, columns: list[InferredColumn], order_time: str | None) -> None:
        """Persist the table's schema and the column used for date partitioning."""
        self.columns, self.order_time = columns, order_time
        write_note(
            self.spark,
            self._note,
            json.dumps({"columns": columns, "order_time": order_time}),
        )

    @property
    def stored(self) -> ParquetTable:
        """The underlying Parquet table, with a typed column for each inferred column."""
        column_defs = [
            f"`{column.stored_as}` {SPARK_TYPES[column.kind]}"
            for column in self.columns
        ]
        schema = ", ".join(
            [*column_defs, f"{ROW_KEY} string, file_path string, line_no bigint"]
        )
        if not self.order_time:
            return KeyedTable(self.spark, self._path, schema, [ROW_KEY])
        partitioned_schema = f"{schema}, {ORDER_DATE} date"
        return IndexedTable(
            self.spark,
            self._path,
            partitioned_schema,
            [ROW_KEY],
            partition_by=ORDER_DATE,
        )

    def parse(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Parse data lines into typed rows, setting ``problem`` on those that cannot be loaded."""
        parsed_df, raw_columns = _fields(
            lines, [column.name for column in self.columns], keys
        )
        type_errors = [
            when(
                raw_columns[name].isNotNull()
                & ~matches_format(raw_columns[name], kind),
                f"{name} is no {kind}",
            )
            for name, kind, _ in self.columns
        ]
        return parsed_df.select(
            *lines.columns,
            ROW_KEY,
            coalesce("problem", *type_errors).alias("problem"),
            to_date(as_time(raw_columns.get(self.order_time, lit("")))).alias(
                ORDER_DATE
            ),
            *[
                parse_as(raw_columns[name], kind).alias(stored_as)
                for name, kind, stored_as in self.columns
            ],
        )


@scratch_scope()
def load_undeclared_table(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    landing: str,
    lake: str,
    quarantine: str,
    archive: str,
    order_time: str | None = None,
) -> int:
    """Create or upsert a lake table with no declared schema from ``<landing>/<table>``, then archive the files.

    The first run infers and locks the schema, and partitions the table by the date of ``order_time`` if
    that names a column. Columns added later are ignored. Rows with the wrong field count, a missing or
    non-integer key, or a type mismatch are quarantined. The last record for each key replaces the entire
    stored row. Returns the number of files processed.
    """
    folder = LandingFolder(spark, landing, archive, part=table, suffix=(PLAIN, BUNDLE))
    files = folder.waiting_files()
    if not files:
        return 0
    lines = filter_csv_lines(read_lines(spark, files), table)
    target = InferredSchemaTable(spark, lake, table)
    if not target.columns:
        target.declare(infer_columns(lines, keys), order_time)
    upsert_or_quarantine_records(
        target.parse(lines, keys),
        [ROW_KEY],
        target.stored,
        get_quarantine_table(spark, quarantine, table),
    )
    folder.archive(files)
    log.info("Loaded %d files into %s", len(files), target.stored.path)
    return len(files)


def stored_cells(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Unpivot an inferred-schema table to a fixed schema, with one row per key and column."""
    target = InferredSchemaTable(spark, lake, table)

    def build_cell(column: InferredColumn) -> Column:
        values = [
            (col(column.stored_as) if kind == column.kind else lit(None)).cast(
                SPARK_TYPES[kind]
            )
            for kind in SPARK_TYPES
        ]
        return struct(lit(column.name), lit(column.kind), *values)

    cell_schema = ", ".join(
        [
            "column_name string, column_kind string",
            *(f"{kind}_value {SPARK_TYPES[kind]}" for kind in SPARK_TYPES),
        ]
    )
    cells = array(*map(build_cell, target.columns)).cast(
        f"array<struct<{cell_schema}>>"
    )
    return target.stored.read().select(ROW_KEY, inline(cells))
