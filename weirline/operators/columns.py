"""Column and union helpers shared by other operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed payloads, so that each is computed once per row.

    Predicate pushdown inlines a projection's expressions into filters, once per reference.
    Filters on a generator's output cannot be pushed down, so the columns are produced by a generator.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns], inline(array(computed))
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery instead of a join."""
    with_totals_df = rows.withColumn(
        "_totals", totals.select(struct(*totals.columns)).scalar()
    )
    return with_totals_df.select(*rows.columns, "_totals.*")


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
