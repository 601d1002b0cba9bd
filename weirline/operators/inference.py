"""Type inference for string columns, based on the format of all their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    count,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
)

from weirline.functions.forms import as_time, matches_format, matches
from weirline.operators.columns import named

# A column is assigned the first type that matches all its values.
TYPE_CHECKS = {
    "integer": lambda text: matches(text, r"[+-]?[0-9]+"),
    "number": lambda text: matches(
        text, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    ),
    "time": lambda text: matches_format(text, "time"),
    "boolean": lambda text: lower(text).isin("true", "false"),
}


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the type of every column in a single scan.

    Returns each column's ``position``, ``inferred_kind``, ``filled_count`` (non-null count) and ``longest``
    (maximum length). A column that matches no type or contains only nulls is 'text'.
    """

    def profile_column(position: int, name: str) -> Column:
        text = named(name)
        cases = [
            when(bool_and(when(text.isNotNull(), check(text))), dtype)
            for dtype, check in TYPE_CHECKS.items()
        ]
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            coalesce(*cases, lit("text")).alias("inferred_kind"),
            count(text).alias("filled_count"),
            F.max(length(text)).alias("longest"),
        )

    profiles = array(
        *[
            profile_column(position, name)
            for position, name in enumerate(df.columns, start=1)
        ]
    )
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type. Integers too long for any exact numeric type remain strings."""

    def cast_column(text: Column, dtype: str, max_len: int) -> Column:
        if dtype == "integer":
            return text.cast(
                "bigint"
                if max_len <= 18
                else "decimal(38,0)" if max_len <= 38 else "string"
            )
        if dtype == "time":
            return as_time(text)
        return text.cast(
            {"number": "double", "boolean": "boolean", "text": "string"}[dtype]
        )

    profiles = (
        infer_column_types(df)
        .select("column_name", "inferred_kind", "longest")
        .collect()
    )
    return df.select(
        *[
            cast_column(named(name), dtype, max_len).alias(name)
            for name, dtype, max_len in profiles
        ]
    )
