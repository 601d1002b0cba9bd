"""Relational constraint checks for tables that don't enforce constraints.

Each check returns one row with the counts ``violating_rows`` and ``violating_keys`` (distinct keys among those rows).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from weirline.functions.numbers import sum_or_zero
from weirline.operators.merge import all_not_null


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(all_not_null(keys)).groupBy(*keys).agg(count("*").alias("_rows"))


def _summarise_violations(violations_df: DataFrame) -> DataFrame:
    return violations_df.agg(
        sum_or_zero("_rows").alias("violating_rows"), count("*").alias("violating_keys")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count all rows that have a duplicate key, ignoring keys that contain a null."""
    return _summarise_violations(_count_rows_per_key(df, keys).where(col("_rows") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Count the rows where ``column`` is null. ``violating_keys`` does not apply and is null."""
    nulls_df = df.where(col(column).isNull())
    return nulls_df.agg(
        count("*").alias("violating_rows"),
        lit(None).cast("bigint").alias("violating_keys"),
    )


def check_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count the rows whose non-null foreign key has no match in the parent table."""
    parent_keys_df = parent_df.select(col(parent_key).alias(column)).distinct()
    return _summarise_violations(
        _count_rows_per_key(df, [column]).join(parent_keys_df, column, "left_anti")
    )
