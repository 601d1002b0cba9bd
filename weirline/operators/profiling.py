"""What a table holds: its types, nulls, duplicates and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    reduce,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from weirline.operators.joins import lookup_join
from weirline.operators.ordered import with_row_number
from weirline.sources.scratch import materialise

_TYPE_CATEGORIES = {
    "integer": IntegralType,
    "float": FractionalType,
    "boolean": BooleanType,
    "text": StringType,
    "time": (DateType, TimestampType, TimestampNTZType),
}


def column_kind(data_type: DataType) -> str:
    """The family of a type: integer, float, boolean, text or time, or else the type's own name."""
    return next(
        (
            kind
            for kind, family in _TYPE_CATEGORIES.items()
            if isinstance(data_type, family)
        ),
        data_type.typeName(),
    )


def _is_missing(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    can_be_nan = isinstance(field.dataType, (FloatType, DoubleType))
    return column.isNull() | column.isNaN() if can_be_nan else column.isNull()


def null_profile(rows: DataFrame) -> DataFrame:
    """For each column its position, its kind and how often it is null or NaN, from one scan."""
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(column_kind(field.dataType)).alias("column_kind"),
            count_if(_is_missing(field)).alias("null_count"),
        )
        for position, field in enumerate(rows.schema, start=1)
    ]
    counted = rows.agg(array(*columns).alias("columns"), count("*").alias("row_count"))
    null_counts = col("columns.null_count")
    return counted.select(
        inline("columns"),
        "row_count",
        reduce(
            null_counts, lit(0).cast("bigint"), lambda total, nulls: total + nulls
        ).alias("total_nulls"),
        size(F.filter(null_counts, lambda nulls: nulls > 0)).alias(
            "columns_with_nulls"
        ),
    )


def unpivot_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The non-null values of several columns of one type, as ``column_name`` and ``value``."""
    return rows.unpivot([], list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """``null_profile``, plus the exact number of ``distinct_values`` of each text column."""
    profile = null_profile(rows)
    texts = [
        field.name for field in rows.schema if column_kind(field.dataType) == "text"
    ]
    if not texts:
        return profile.withColumn("distinct_values", lit(None).cast("bigint"))
    distinct = unpivot_values(rows, texts).distinct().groupBy("column_name").count()
    counted = when(col("column_kind") == "text", zeroifnull("count"))
    return profile.join(distinct, "column_name", "left").select(
        *profile.columns, counted.alias("distinct_values")
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """One row: how many rows there are, how many differ, and how many repeat another."""
    copies = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    totals = copies.agg(
        zeroifnull(F.sum("_copies")).alias("total_rows"),
        count("*").alias("distinct_rows"),
    )
    return totals.withColumn("duplicate_rows", col("total_rows") - col("distinct_rows"))


def value_frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's non-null values by falling count, with the commonest and the rarest marked.

    On a tie the lower value comes first, and takes the mark.
    """
    counts = (
        unpivot_values(rows, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("value_count"))
    )
    counts = materialise(counts)
    rarest = counts.groupBy("column_name").agg(
        min_by("value", struct("value_count", "value")).alias("rarest")
    )
    ranked = with_row_number(
        counts, "position", [-col("value_count"), col("value")], ["column_name"]
    )
    return lookup_join(ranked, rarest, "column_name", sampled=counts).select(
        *counts.columns,
        col("position").cast("int"),
        (col("position") == 1).alias("is_most_common"),
        (col("value") == col("rarest")).alias("is_least_common"),
    )
