"""Whole-row comparison of two tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit, when


def compare_sets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct union of two tables with a ``side`` column: 'both', 'first_only' or 'second_only'.

    Filter on ``side`` to get the intersection or either difference from a single shuffle. Comparison is null-safe.
    """
    flagged_df = first.withColumn("_first", lit(True)).unionByName(
        second.withColumn("_first", lit(False))
    )
    side = (
        when(bool_and("_first"), "first_only")
        .when(bool_or("_first"), "both")
        .otherwise("second_only")
    )
    return flagged_df.groupBy(*first.columns).agg(side.alias("side"))
