"""Join line items to their orders, customers and products."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    date_format,
    lit,
    month,
    to_date,
    when,
    year,
)

from weirline.functions.numbers import MONEY_TYPE, finite, sum_or_zero
from weirline.functions.times import is_weekend
from weirline.operators.columns import union_all
from weirline.operators.joins import full_join, lookup_join
from weirline.sources.catalog import load_table

DISCOUNT_MULTIPLIER = Decimal("0.9")


def _tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load_table(spark, data_dir, name)
        for name in ("orders", "customer", "lineitem", "part")
    ]


def order_line_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line item with its total cost, its price after a 10% discount and order date attributes.

    The discounted price is rounded to cents in two columns: half-up and half-even (banker's rounding).
    """
    price = col("p_retailprice").try_cast(MONEY_TYPE)
    discounted_price = price * lit(DISCOUNT_MULTIPLIER)
    prices = load_table(spark, data_dir, "part").select(
        col("p_partkey").alias("l_partkey"),
        price.cast("double").alias("price"),
        F.round(discounted_price, 2).cast("double").alias("discounted_price"),
        bround(discounted_price, 2).cast("double").alias("discounted_price_even"),
    )
    order_dates = load_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"), to_date("o_orderdate").alias("day")
    )
    line_items = load_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"
    )
    with_prices = lookup_join(line_items, prices, "l_partkey", "left")
    return lookup_join(
        with_prices, order_dates, "l_orderkey", "left", sampled=line_items
    ).select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        (finite(col("l_quantity")) * col("price")).alias("total_cost"),
        "discounted_price",
        "discounted_price_even",
        year("day").alias("order_year"),
        month("day").alias("order_month"),
        date_format("day", "yyyyMMdd").alias("date_key"),
        date_format("day", "EEEE").alias("order_day"),
        is_weekend(col("day")).alias("is_weekend"),
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders, customers, line items and products into one denormalised table."""
    orders, customers, line_items, products = tables = _tables(spark, data_dir)
    orders_with_customers = full_join(orders, customers, "o_custkey", "c_custkey")
    items_with_products = full_join(line_items, products, "l_partkey", "p_partkey")
    joined = full_join(
        items_with_products,
        orders_with_customers,
        "l_orderkey",
        "o_orderkey",
        keys_from=line_items,
    )
    return joined.select(*[name for table in tables for name in table.columns])


def order_details_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of ``order_details`` without building that table.

    Each table is pre-aggregated by its foreign key before joining the referenced table, so every join is one-to-one.
    The product join causes no fan-out, so product counts are computed against the line items alone.
    """
    orders, customers, line_items, products = tables = _tables(spark, data_dir)
    item_counts = line_items.select(
        "l_orderkey",
        "l_partkey",
        lit(1).alias("rows"),
        *_non_null_counts(line_items, lit(1)),
    )
    with_orders = _join_counts(item_counts, "l_orderkey", orders, "o_orderkey")
    with_customers = _join_counts(with_orders, "o_custkey", customers, "c_custkey")
    with_products = _join_counts(
        item_counts.select("l_partkey", "rows"), "l_partkey", products, "p_partkey"
    )
    # Line items are already counted, so only unmatched products add to the row count.
    with_products = with_products.withColumn("rows", col("is_unmatched").cast("bigint"))

    column_names = [name for table in tables for name in table.columns]
    row_count = sum_or_zero("rows")
    null_counts = [
        (row_count - sum_or_zero(f"filled_{name}")).alias(name) for name in column_names
    ]
    totals = union_all([with_customers, with_products]).agg(
        row_count.alias("row_count"), *null_counts
    )
    per_column = totals.unpivot("row_count", column_names, "column_name", "null_count")
    return per_column.select("column_name", "null_count", "row_count")


def _non_null_counts(table: DataFrame, row_count: Column) -> list[Column]:
    return [
        when(col(name).isNotNull(), row_count).alias(f"filled_{name}")
        for name in table.columns
    ]


def _join_counts(
    counts: DataFrame, foreign_key: str, table: DataFrame, primary_key: str
) -> DataFrame:
    """Sum row and non-null counts by ``foreign_key``, full outer join to ``table`` and add its non-null counts."""
    count_columns = [
        "rows",
        *[name for name in counts.columns if name.startswith("filled_")],
    ]
    per_key = counts.groupBy(foreign_key).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    joined = per_key.join(table, col(foreign_key) == col(primary_key), "full")
    with_row_counts = joined.withColumns(
        {"is_unmatched": col("rows").isNull(), "rows": coalesce("rows", lit(1))}
    )
    return with_row_counts.select("*", *_non_null_counts(table, col("rows")))
