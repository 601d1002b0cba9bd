"""Parsing and validation of CSV files supplied as numbered lines.

The input has ``file_path``, ``line_no`` and ``line``, where line 1 is a file's header and the path
starts with the name of the file's dataset. Headers are joined to the lines, so no file has to be
collected into a single task, regardless of its size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from weirline.functions.delimited import split_record
from weirline.functions.forms import matches_format, parse_as
from weirline.operators.columns import evaluate_once
from weirline.operators.joins import lookup_join

# Maps each column name to its format: integer, number, time or text.
ColumnFormats = Mapping[str, str]


def dataset_name() -> Column:
    """Extract the dataset name, the part of ``file_path`` before the first slash."""
    return substring_index("file_path", "/", 1)


def filter_csv_lines(lines: DataFrame, *datasets: str) -> DataFrame:
    """Filter to the lines of the given datasets' ``.csv`` files, using a predicate that is pushed down to the scan."""
    path = col("file_path")
    return lines.where(
        path.endswith(".csv")
        & reduce(or_, [path.startswith(f"{name}/") for name in datasets])
    )


def split_by_header(
    lines: DataFrame, columns: Sequence[str], aliases: Sequence[str] = ()
) -> DataFrame:
    """Add the given columns to every line as strings, locating them by the header of that line's file.

    A value is null if its field is empty or the column is missing from the header; ``has_<name>`` distinguishes
    the two cases. ``is_ragged`` flags lines whose field count differs from the header's. ``aliases`` renames
    the added columns, for headers that may contain arbitrary names.
    """
    aliases = aliases or columns
    fields = split_record(col("line"))
    headers = lines.where(col("line_no") == 1).select(
        "file_path", fields.alias("names")
    )
    layouts = headers.select(
        "file_path",
        size("names").alias("_width"),
        transform(
            lit(list(columns)), lambda name: array_position("names", name) - 1
        ).alias("_places"),
    )
    return evaluate_once(
        lookup_join(lines, layouts, "file_path", "left"), _fields=fields
    ).selectExpr(
        *lines.columns,
        "NOT size(_fields) <=> coalesce(_width, 0) AS is_ragged",
        *[
            f"nullif(get(_fields, _places[{i}]), '') AS `{name}`"
            for i, name in enumerate(aliases)
        ],
        *[
            f"coalesce(_places[{i}] >= 0, false) AS `has_{name}`"
            for i, name in enumerate(aliases)
        ],
    )


def parse_well_formed_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given columns as strings from the data lines whose field count matches their header's."""
    parsed_df = split_by_header(lines, columns)
    return parsed_df.where((col("line_no") != 1) & ~col("is_ragged")).select(
        "file_path", "line_no", *columns
    )


def parse_typed_records(
    lines: DataFrame, required: ColumnFormats, optional: ColumnFormats
) -> DataFrame:
    """Parse data lines into typed columns. ``problem`` holds the first validation error, or null for a valid line.

    A missing or malformed optional column becomes null and is not an error.
    """
    formats = {**required, **optional}
    parsed_df = split_by_header(lines, list(formats)).where(col("line_no") != 1)
    error = coalesce(
        when(col("is_ragged"), "ragged line"),
        *[when(~col(f"has_{name}"), f"no column {name}") for name in required],
        *[
            when(~matches_format(col(name), fmt), f"{name} is no {fmt}")
            for name, fmt in required.items()
        ],
    )
    typed_cols = [parse_as(col(name), fmt).alias(name) for name, fmt in formats.items()]
    return parsed_df.select(*lines.columns, error.alias("problem"), *typed_cols)


def check_files(lines: DataFrame, contracts: Mapping[str, ColumnFormats]) -> DataFrame:
    """Validate every ``.csv`` file of the datasets in ``contracts`` in a single pass.

    Returns one row per file with counts of ``data_lines``, ``ragged_lines`` and ``bad_lines`` (lines with a
    malformed required value), plus ``missing_columns`` and ``columns``, the result for each required column.
    ``is_valid`` requires at least one data line and no violations.
    """
    rules = list(
        dict.fromkeys(
            rule for required in contracts.values() for rule in required.items()
        )
    )
    columns = list(dict.fromkeys(name for name, _ in rules))
    parsed_df = split_by_header(
        filter_csv_lines(lines, *contracts), columns
    ).withColumn("dataset", dataset_name())
    is_data = col("line_no") != 1

    # Evaluate each rule on every file that has its column, then select the rules for the file's dataset at the end.
    can_check = is_data & ~col("is_ragged")
    violations = {
        f"bad_{fmt}_{name}": can_check
        & col(f"has_{name}")
        & ~matches_format(col(name), fmt)
        for name, fmt in rules
    }

    def select_by_dataset(expr_fn: Callable[[ColumnFormats], Column]) -> Column:
        return coalesce(
            *[
                when(col("dataset") == name, expr_fn(required))
                for name, required in contracts.items()
            ]
        )

    def has_violation(required: ColumnFormats) -> Column:
        return reduce(or_, [col(f"bad_{fmt}_{name}") for name, fmt in required.items()])

    file_stats_df = (
        parsed_df.withColumns(violations)
        .groupBy("file_path", "dataset")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if("is_ragged").alias("ragged_lines"),
            count_if(select_by_dataset(has_violation)).alias("bad_lines"),
            *[count_if(violation).alias(violation) for violation in violations],
            *[bool_or(f"has_{name}").alias(f"has_{name}") for name in columns],
        )
    )

    def build_result(name: str, fmt: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(fmt).alias("expected_form"),
            col(f"has_{name}").alias("is_present"),
            when(col(f"has_{name}"), col(f"bad_{fmt}_{name}")).alias("bad_values"),
        )

    column_results = select_by_dataset(
        lambda required: array(*[build_result(*rule) for rule in required.items()])
    )
    missing_cols = F.filter("columns", lambda column: ~column["is_present"])[
        "column_name"
    ]
    passes_checks = (
        (col("ragged_lines") == 0) & (col("bad_lines") == 0) & (size(missing_cols) == 0)
    )
    return file_stats_df.withColumn("columns", column_results).select(
        "file_path",
        "dataset",
        "data_lines",
        array_join(sort_array(missing_cols), ",").alias("missing_columns"),
        "ragged_lines",
        "bad_lines",
        ((col("data_lines") > 0) & passes_checks).alias("is_valid"),
        "columns",
    )


def filter_latest_files(lines: DataFrame) -> DataFrame:
    """Filter to the lines of each dataset's latest ``.csv`` file, assuming paths sort in arrival order."""
    csv_lines = lines.where(col("file_path").endswith(".csv"))
    paths = csv_lines.select("file_path").distinct()
    latest_paths = paths.groupBy(dataset_name().alias("dataset")).agg(
        F.max("file_path").alias("file_path")
    )
    return lookup_join(csv_lines, latest_paths, "file_path").select(
        "dataset", *lines.columns
    )
