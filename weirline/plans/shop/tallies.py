"""Additive per-order deltas for updating the shop's KPIs incrementally.

The KPIs are defined over the join of orders, items and products. Revenue is each item's price times its order's
``num_of_item``, and duplicate records are counted each time they occur. Each input is pre-aggregated by join key
and the counts are multiplied, which avoids join fan-out from duplicate keys.

The input is the result of ``Ledger.lines_around`` for a delivery range. Each order is aggregated twice in one pass:
without the new entries (``sign`` -1) and with them (``sign`` 1). All sums are exact, so an order's previous
contribution is fully retracted and the result matches a full recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when, zeroifnull

from weirline.functions.numbers import split_into_decimals
from weirline.operators.joins import lookup_join
from weirline.plans.shop.ledger import ITEMS, ORDERS, PRODUCTS

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def compute_category_deltas(entries_df: DataFrame) -> DataFrame:
    """Compute each order's signed contributions to the aggregates per ``order_date`` and ``category``."""
    sign = col("sign")
    order_lines = col("order_lines")
    return (
        _aggregate_sales(entries_df, of_order=[], of_product=["category"])
        .dropna(subset="category")
        .select(
            "order_date",
            "category",
            sign.alias("orders"),
            (sign * col("is_returned").cast("int")).alias("returned_orders"),
            (sign * order_lines.cast(INTEGER_DECIMAL_TYPE) * col("priced_lines")).alias(
                "priced_lines"
            ),
            *split_into_decimals("prices", sign * order_lines * col("prices")),
            *split_into_decimals("revenue", sign * col("revenue")),
        )
    )


def compute_customer_order_deltas(entries_df: DataFrame) -> DataFrame:
    """Compute each order's signed contributions to the aggregates per ``order_date`` and ``user_id``."""
    sign = col("sign")
    return _aggregate_sales(entries_df, of_order=["user_id"], of_product=[]).select(
        "order_date",
        "order_id",
        "user_id",
        sign,
        "is_returned",
        (sign * col("units") * col("item_lines")).alias("items"),
        *split_into_decimals("revenue", sign * col("revenue")),
    )


def compute_order_deltas(sales_deltas_df: DataFrame) -> DataFrame:
    """Compute order and return count deltas, counting an order once even if it has multiple user IDs."""
    orders_df = sales_deltas_df.groupBy("order_date", "order_id", "sign").agg(
        bool_or("is_returned").alias("is_returned")
    )
    return orders_df.selectExpr(
        "order_date", "sign AS orders", "sign * int(is_returned) AS returned_orders"
    )


def compute_customer_deltas(
    prior_counts_df: DataFrame, count_deltas_df: DataFrame
) -> DataFrame:
    """Compute changes in daily distinct customers from each customer's prior order counts and their deltas."""
    combined_df = prior_counts_df.selectExpr(
        "order_date", "user_id", "orders AS before", "orders AS after"
    ).union(count_deltas_df.selectExpr("order_date", "user_id", "0", "orders"))
    customer_delta = (F.sum("after") > 0).cast("int") - (F.sum("before") > 0).cast(
        "int"
    )
    return (
        combined_df.groupBy("order_date", "user_id")
        .agg(customer_delta.alias("customers"))
        .drop("user_id")
    )


def _aggregate_sales(
    entries_df: DataFrame, *, of_order: Sequence[str], of_product: Sequence[str]
) -> DataFrame:
    """Aggregate joined orders, items and products by sign, order, date and the given order and product columns."""
    weight = col("weight")
    signs = when(col("is_new"), lit([1])).otherwise(lit([-1, 1]))
    orders_df, items_df, products_df = (
        entries_df.where(col("dataset") == name) for name in (ORDERS, ITEMS, PRODUCTS)
    )
    product_counts_df = (
        products_df.withColumn("sign", explode(signs))
        .groupBy("sign", "product_id", *of_product)
        .agg(F.sum(weight).alias("listings"))
        .where("listings > 0")
    )
    multiplicity = weight * col("listings")
    item_totals_df = (
        lookup_join(
            items_df.select("order_id", "product_id", "sale_price", "weight", "is_new"),
            product_counts_df,
            "product_id",
        )
        .where("sign = 1 OR NOT is_new")
        .groupBy("sign", "order_id", *of_product)
        .agg(
            F.sum(multiplicity).alias("item_lines"),
            F.sum(multiplicity * col("sale_price").isNotNull().cast("int")).alias(
                "priced_lines"
            ),
            zeroifnull(F.sum(col("sale_price") * multiplicity.cast("decimal(9,0)")))
            .cast("double")
            .alias("prices"),
        )
        .where("item_lines > 0")
    )
    order_totals_df = (
        orders_df.dropna(subset="order_date")
        .withColumn("sign", explode(signs))
        .groupBy("sign", "order_id", "order_date", *of_order)
        .agg(
            F.sum(weight).alias("order_lines"),
            F.sum((weight * col("num_of_item")).cast("decimal(18,0)")).alias("units"),
            (F.sum(weight * col("is_returned").cast("int")) > 0).alias("is_returned"),
        )
        .where("order_lines > 0")
    )
    return order_totals_df.join(item_totals_df, ["sign", "order_id"]).withColumn(
        "revenue", col("prices") * col("units")
    )
