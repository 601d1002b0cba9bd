"""Helpers for loading named Parquet tables and creating small literal DataFrames."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stable_row_id() -> Column:
    """Return a row id that distinguishes duplicate rows of a Parquet table and is stable across scans."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from unions and joins."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in as_struct(schema)
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so reading it needs no Python worker."""
    fields = as_struct(schema).fields

    def row_to_struct(row: Sequence[Any]) -> Column:
        literals = [
            lit(str(value) if isinstance(value, datetime) else value) for value in row
        ]
        return struct(
            *[
                literal.cast(field.dataType).alias(field.name)
                for literal, field in zip(literals, fields)
            ]
        )

    return spark.range(1, numPartitions=1).select(
        inline(array(*map(row_to_struct, rows)))
    )
