"""Top-k, pagination and most frequent values. Each task keeps only its local top rows before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, row_number, struct, when


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``position`` column. ``order`` must have no ties."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def page(
    df: DataFrame, order: Sequence[Column], page_number: int, page_size: int
) -> DataFrame:
    """Return page ``page_number`` (1-based) of the sorted rows with their ``position``. Intended for early pages."""
    return top_k(df, order, page_number * page_size).where(
        col("position") > (page_number - 1) * page_size
    )


def last_page(
    df: DataFrame, reverse_order: Sequence[Column], page_size: int
) -> DataFrame:
    """Return the last ``page_size`` rows, using a top-k on the reverse order to avoid a full sort."""
    row_count = df.agg(count("*")).scalar()
    return top_k(df, reverse_order, page_size).withColumn(
        "position", row_count + 1 - col("position")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the rows with rank at most ``k`` in each group. Ties share a rank and are all kept.

    Spark applies the rank filter within each task first, so only candidate rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(col("_rank") <= k).drop("_rank")


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate value counts to the mode, ignoring null values. Ties go to the lowest value."""
    return min_by(
        value_column,
        when(col(value_column).isNotNull(), struct(-col(count_column), value_column)),
    )
