"""Exact quantiles that, unlike Spark's ``percentile``, never collect a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from weirline.functions.numbers import finite
from weirline.operators.joins import lookup_join
from weirline.operators.ordered import running_sum, with_running
from weirline.sources.scratch import materialise


def count_values(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Count occurrences of each non-null value per group, returning the key, ``value`` and ``count`` columns."""
    non_null_df = df.where(col(value_column).isNotNull())
    return materialise(
        non_null_df.groupBy(key, col(value_column).alias("value")).count()
    )


def count_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``count_values`` to the finite values of several columns at once, keyed by ``column_name``."""
    finite_df = df.select(*[finite(col(name)).alias(name) for name in columns])
    return count_values(
        finite_df.unpivot([], list(columns), "column_name", "value"),
        "column_name",
        "value",
    )


def exact_quantiles(
    counts: DataFrame, key: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from ``count_values`` output, with one row per group and one column per named probability.

    For n sorted values, quantile p is at the 0-based position p * (n - 1), linearly interpolated
    between the two adjacent values. Null keys are excluded.
    """
    cumulative_df = with_running(
        counts, [key], [col("value")], {"through": running_sum(col("count"))}
    )
    group_sizes = counts.groupBy(key).agg(F.sum("count").alias("size"))

    def value_at(position: Column) -> Column:
        contains_position = (col("through") - col("count") <= position) & (
            position < col("through")
        )
        return F.max(when(contains_position, col("value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_columns = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        lookup_join(cumulative_df, group_sizes, key, sampled=counts)
        .groupBy(key)
        .agg(*quantile_columns)
    )
