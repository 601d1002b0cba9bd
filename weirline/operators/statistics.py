"""Statistics for exploratory charts: summaries, correlations, histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    call_function,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from weirline.functions.numbers import finite, sum_or_zero
from weirline.operators.columns import with_totals
from weirline.operators.joins import lookup_join
from weirline.operators.quantiles import count_numbers, count_values, exact_quantiles

WHISKER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""

    def summarise_column(name: str):
        value = finite(col(name))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary_df = df.agg(array(*map(summarise_column, columns)).alias("columns")).select(
        inline("columns")
    )
    quartiles = exact_quantiles(
        count_numbers(df, columns),
        "column_name",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )
    return summary_df.join(quartiles, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite.

    The result is null if either column is constant on those rows. A single scan computes the upper
    triangle of the matrix, which is then mirrored.
    """
    names = array(*map(lit, columns))
    last_index = lit(len(columns) - 1)
    values_df = df.select(
        array(*[finite(col(name)) for name in columns]).alias("values")
    )
    # An all-null row does not affect the statistics, but ensures a full matrix even for empty input.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None), len(columns))
    )
    pairs_df = (
        values_df.union(null_row_df)
        .select("values", posexplode("values").alias("a", "x"))
        .select("*", explode(sequence("a", last_index)).alias("b"))
        .select("a", "b", "x", get("values", col("b")).alias("y"))
    )
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    upper_triangle = pairs_df.groupBy("a", "b").agg(
        count(x).alias("pair_count"),
        when(both_vary, when(col("a") == col("b"), 1.0).otherwise(pearson)).alias(
            "correlation"
        ),
    )

    def label_pair(first: str, second: str):
        return struct(
            get(names, col(first)).alias("column_a"),
            get(names, col(second)).alias("column_b"),
        )

    return upper_triangle.select(
        inline(array_distinct(array(label_pair("a", "b"), label_pair("b", "a")))),
        "pair_count",
        "correlation",
    )


def histogram(df: DataFrame, column: str, num_bins: int, group_by: str) -> DataFrame:
    """Count rows per equal-width bin for each ``group_by`` value, including empty bins.

    All groups share the same bins, which span the minimum to the maximum finite value. The maximum
    falls in the last bin. Integers are binned without floating-point error.
    """
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    numeric_value = col(column).cast("bigint") if is_integer else finite(col(column))
    values_df = df.select(group_by, numeric_value.alias("value")).where(
        col("value").isNotNull()
    )
    bounds_df = values_df.agg(F.min("value").alias("low"), F.max("value").alias("high"))

    value = col("value")
    min_value = col("low")
    value_range = col("high") - col("low")
    scaled_offset = (value - min_value) * num_bins
    bin_index = (
        call_function("div", scaled_offset, value_range)
        if is_integer
        else floor(scaled_offset / value_range)
    )
    bin_number = (
        when(value == col("high"), num_bins).otherwise(bin_index + 1).cast("int")
    )
    bin_counts = (
        with_totals(values_df, bounds_df)
        .groupBy(group_by, "low", "high", bin_number.alias("bin"))
        .count()
    )

    counts_by_group = bin_counts.groupBy(group_by, "low", "high").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    return counts_by_group.withColumn(
        "bin", explode(sequence(lit(1), lit(num_bins)))
    ).select(
        group_by,
        "bin",
        (min_value + value_range * (col("bin") - 1) / num_bins).alias("bin_start"),
        (min_value + value_range * col("bin") / num_bins).alias("bin_end"),
        zeroifnull(try_element_at("counts", "bin")).alias("count"),
    )


def box_stats(df: DataFrame, column: str, group_by: str) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each non-null ``group_by`` value."""
    counts = count_values(
        df.where(col(group_by).isNotNull() & finite(col(column)).isNotNull()),
        group_by,
        column,
    )
    quartiles = exact_quantiles(
        counts, group_by, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    max_whisker_length = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = col("value").between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    return (
        lookup_join(counts, quartiles, group_by)
        .groupBy(group_by, "q1", "median", "q3")
        .agg(
            F.sum("count").alias("value_count"),
            F.min(when(is_inlier, col("value"))).alias("lower_whisker"),
            F.max(when(is_inlier, col("value"))).alias("upper_whisker"),
            sum_or_zero(when(~is_inlier, col("count"))).alias("outlier_count"),
        )
        .select(
            group_by,
            "value_count",
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            "outlier_count",
        )
    )
