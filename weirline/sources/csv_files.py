"""Read and write CSV files in a single lossless dialect.

Quotes are escaped by doubling, and leading/trailing whitespace and line breaks are preserved. Null is an
empty field and an empty string is a pair of quotes. ``write_csv`` output round-trips through these readers.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from weirline.operators.columns import named
from weirline.operators.inference import with_inferred_types
from weirline.sources.catalog import Schema, as_struct, create_empty_df
from weirline.sources.files import (
    PARALLEL_CALLS,
    ListedFile,
    list_files,
    relative_file_name,
    read_first_line,
    get_reader_paths,
)

# Spark reads any field equal to nullValue as null, and the default is the empty string. Setting it to
# Unicode non-characters ensures that only an unquoted empty field is read as null.
READ_OPTIONS = {"escape": '"', "nullValue": "\uffff\ufffe"}
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Limit output file size: records may span lines, so each file must be read by a single task.
RECORDS_PER_FILE = 500_000
# With more than FEW_FILES small files, Spark tasks extract their headers by reading each file in full.
SMALL_FILE_BYTES, FEW_FILES = 4 << 20, 64

# With multi_line, quoted fields may contain line breaks and each file is read by a single task. With
# single_line, every line is a record and large files are split across tasks.
Layout = Literal["multi_line", "single_line"]


def write_csv(
    rows: DataFrame, output_dir: str, *, partition_by: str | None = None
) -> None:
    """Overwrite a directory with CSV files. With ``partition_by``, overwrite only the partitions in ``rows``.

    ``timestamp_ntz`` values are written as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds only if nonzero.
    """
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    if partition_by is None:
        writer = rows.withColumns(timestamp_casts).write
    else:
        writer = rows.hint("rebalance", partition_by).withColumns(timestamp_casts).write
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.options(**WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        output_dir, mode="overwrite", header=True
    )


def line_position() -> Column:
    """Return a sort key column, ``place``, that orders freshly read rows by file path, then by line."""
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ).alias("place")


class CsvFiles:
    """A snapshot of the CSV files in one listing. Files that arrive after the listing are excluded.

    ``layout`` is declared rather than inferred, so records are parsed the same way regardless of file size.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[ListedFile],
        layout: Layout = "multi_line",
    ):
        if layout not in get_args(Layout):
            raise ValueError(
                f"The layout must be one of {get_args(Layout)}, not {layout!r}"
            )
        self.spark = spark
        self.files = [file for file in files if file.size]
        self.layout = layout

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, layout: Layout = "multi_line"
    ) -> "CsvFiles":
        """Create a file set from all ``.csv`` files under a directory, or from a single file path."""
        return cls(spark, list_files(spark, location, ".csv"), layout)

    def latest(self) -> "CsvFiles":
        """Select only the most recently modified file. Ties go to the name that sorts last."""
        latest_files = sorted(
            self.files, key=lambda file: (file.modified_ms, file.name)
        )[-1:]
        return CsvFiles(self.spark, latest_files, self.layout)

    @cached_property
    def by_header(self) -> dict[tuple[str, ...], list[ListedFile]]:
        """The files, grouped by the column names in their header."""
        small_files = [file for file in self.files if file.size <= SMALL_FILE_BYTES]
        header_lines = (
            self._first_lines_by_tasks(small_files)
            if len(small_files) > FEW_FILES
            else {}
        )
        remaining = [file for file in self.files if file.name not in header_lines]
        with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
            header_lines.update(
                pool.map(
                    lambda file: (file.name, read_first_line(self.spark, file.path)),
                    remaining,
                )
            )
        groups = defaultdict(list)
        for file in self.files:
            groups[tuple(next(csv.reader([header_lines[file.name]])))].append(file)
        return dict(groups)

    def _first_lines_by_tasks(self, files: Sequence[ListedFile]) -> dict[str, str]:
        name = relative_file_name(col("_metadata.file_path"), files[0].folder)
        first_line = regexp_extract("value", "\\A\ufeff?([^\r\n]*+)", 1)
        return dict(
            self.spark.read.text(get_reader_paths(files), wholetext=True)
            .select(name, first_line)
            .collect()
        )

    def missing_columns(self, required: Sequence[str]) -> dict[str, list[str]]:
        """Return the missing required columns by file path, omitting files with none missing."""
        return {
            file.path: missing
            for header, files in self.by_header.items()
            if (missing := [name for name in required if name not in header])
            for file in files
        }

    def read_by_name(
        self, schema: Schema, *extra_columns: Column, malformed: str = "PERMISSIVE"
    ) -> DataFrame:
        """Read the files into one DataFrame, matching columns by name rather than by position (Spark's default).

        Missing columns are null. Values that can't be parsed as their type are also null, unless ``malformed``
        is 'FAILFAST'. For duplicate column names, the first occurrence is used. ``extra_columns`` may reference
        the hidden ``_metadata`` column.
        """
        target_schema = as_struct(schema)
        if not self.files:
            return create_empty_df(self.spark, target_schema)

        def read_group(header: tuple[str, ...], files: list[ListedFile]) -> DataFrame:
            column_indexes = {
                name: header.index(name)
                for name in target_schema.names
                if name in header
            }
            read_fields = [
                (
                    target_schema[name]
                    if column_indexes.get(name) == index
                    else StructField(f"_{index}", StringType())
                )
                for index, name in enumerate(header or ("",))
            ]
            columns = [
                (
                    named(field.name)
                    if field.name in header
                    else lit(None).cast(field.dataType).alias(field.name)
                )
                for field in target_schema
            ]
            df = self._reader.csv(
                get_reader_paths(files),
                schema=StructType(read_fields),
                header=True,
                mode=malformed,
            )
            return df.select(*columns, *extra_columns)

        return reduce(
            DataFrame.unionByName,
            [read_group(*group) for group in self.by_header.items()],
        )

    def read_by_position(
        self, schema: Schema, *, header: bool = True, malformed: str = "FAILFAST"
    ) -> DataFrame:
        """Read columns by position, as a bulk loader does. By default, fail on malformed records."""
        if not self.files:
            return create_empty_df(self.spark, schema)
        return self._reader.csv(
            get_reader_paths(self.files), schema=schema, header=header, mode=malformed
        )

    def read_texts(self) -> DataFrame:
        """Read every column found in any header as a string, converting empty fields to null."""
        names = dict.fromkeys(name for header in self.by_header for name in header)
        if not names:
            raise ValueError(
                "There is no CSV file with a header to take the columns from"
            )
        return self.read_by_name(
            StructType([StructField(name, StringType()) for name in names])
        ).replace("", None)

    def read_inferred(self) -> DataFrame:
        """Read columns by name and infer their types from all rows. This requires an extra scan."""
        return with_inferred_types(self.read_texts())

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            **READ_OPTIONS, multiLine=self.layout == "multi_line"
        )
