"""Categorical encoding. Mappings are stored as DataFrames, so column cardinality is not limited."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirline.operators.joins import lookup_join
from weirline.operators.ordered import with_row_number
from weirline.operators.profiling import unpivot_values
from weirline.sources.scratch import materialise


def get_distinct_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null ``value`` strings for each ``column_name``."""
    return materialise(unpivot_values(df, columns).distinct())


def with_label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_code``, the zero-based index into the column's sorted distinct values. Nulls stay null."""
    codes_df = materialise(
        with_row_number(
            get_distinct_categories(df, columns),
            "position",
            [col("value")],
            ["column_name"],
        )
    )
    encoded_df = df
    for name in columns:
        lookup_df = codes_df.where(col("column_name") == name).select(
            col("value").alias(name),
            (col("position") - 1).cast("int").alias(f"{name}_code"),
        )
        encoded_df = lookup_join(encoded_df, lookup_df, name, "left", sampled=df)
    return encoded_df


def one_hot(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One-hot encode in long format: a 0/1 ``indicator`` per row, column and ``category``, with none dropped."""
    unpivoted_df = df.unpivot([key], list(columns), "column_name", "value")
    categories_df = get_distinct_categories(df, columns).withColumnRenamed(
        "value", "category"
    )
    indicator = col("value").eqNullSafe(col("category")).cast("int").alias("indicator")
    return lookup_join(unpivoted_df, categories_df, "column_name").select(
        key, "column_name", "category", indicator
    )
