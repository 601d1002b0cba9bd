"""Missing value imputation. A numeric value is missing if it is null, NaN or infinite."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from weirline.functions.numbers import finite
from weirline.operators.joins import lookup_join
from weirline.operators.quantiles import count_numbers, exact_quantiles
from weirline.operators.top import most_frequent


def column_means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values."""
    return (
        rows.agg(*[avg(finite(col(name))).alias(name) for name in columns])
        .first()
        .asDict()
    )


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values."""
    medians = exact_quantiles(
        count_numbers(rows, columns), "column_name", {"median": 0.5}
    )
    return dict.fromkeys(columns) | dict(medians.collect())


def column_modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's most frequent non-null value, breaking ties by the lowest value."""
    return {
        name: rows.groupBy(name).count().agg(most_frequent(name, "count")).first()[0]
        for name in columns
    }


def impute(
    rows: DataFrame,
    *,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
    constants: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Impute missing values with the column's mean, exact median, mode or a constant.

    ``filled_count`` is the number of values imputed in each row. A column with no values to compute
    its statistic from stays null.
    """
    fill_values = dict(constants or {})
    for columns, stat_fn in (
        (mean, column_means),
        (median, column_medians),
        (mode, column_modes),
    ):
        if columns:
            fill_values |= stat_fn(rows, columns)
    input_cols = {
        name: finite(col(name)) if name in (*mean, *median) else col(name)
        for name in fill_values
    }
    imputed_flags = [
        input_cols[name].isNull().cast("int")
        for name, value in fill_values.items()
        if value is not None
    ]
    return rows.withColumns(
        {
            name: coalesce(input_cols[name], lit(value))
            for name, value in fill_values.items()
        }
        | {"filled_count": sum(imputed_flags, lit(0))}
    )


def impute_by_group(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Impute a numeric column with its group mean, flagging imputed rows in ``was_filled``.

    Rows with a null key belong to no group. Only rows with a missing value go through the join.
    """
    cleaned_df = rows.withColumn(column, finite(col(column)))
    means = cleaned_df.groupBy(key).agg(avg(column).alias(column))
    needs_imputation = col(column).isNull() & col(key).isNotNull()
    imputed_df = lookup_join(
        cleaned_df.where(needs_imputation).drop(column), means, key, "left"
    )
    unchanged_df = cleaned_df.where(~needs_imputation).withColumn(
        "was_filled", lit(False)
    )
    return unchanged_df.unionByName(
        imputed_df.withColumn("was_filled", col(column).isNotNull())
    )
