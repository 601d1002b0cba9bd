"""Revenue by order, status and month. Amounts are summed as exact cents and only converted to doubles for output."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    first,
    lit,
    to_date,
    trunc,
    zeroifnull,
)

from weirline.functions.numbers import finite, hundredths, sum_or_zero
from weirline.operators.columns import union_labelled
from weirline.operators.custom import Values, reduce_by_key
from weirline.operators.ordered import nulls_last, running_sum, with_running
from weirline.plans.retail.orders import UNPAID_STATUSES
from weirline.sources.catalog import load_table, stable_row_id


def line_amount_cents() -> Column:
    """Return the line item amount in cents, or null if the price is missing or not finite."""
    return hundredths(col("l_extendedprice"))


def aggregate_revenue_by_key(items_df: DataFrame, key: str, alias: str) -> DataFrame:
    """Aggregate line items by key, with amounts in cents. Apply before joining to reduce skew from hot keys."""
    return items_df.groupBy(col(key).alias(alias)).agg(
        sum_or_zero(line_amount_cents()).alias("revenue"),
        count("*").alias("item_count"),
        F.min(line_amount_cents()).alias("min_subtotal"),
    )


def _compute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_revenue_by_key(
        load_table(spark, data_dir, "lineitem"), "l_orderkey", "o_orderkey"
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, item count and minimum subtotal of each order that has line items."""
    matched_df = _compute_order_totals(spark, data_dir).join(
        load_table(spark, data_dir, "orders"), "o_orderkey"
    )
    return matched_df.select(
        col("o_orderkey").alias("order_id"),
        (col("revenue") / 100).alias("total_revenue"),
        "item_count",
        (col("min_subtotal") / 100).alias("min_subtotal"),
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and revenue per status, including orders with no line items."""
    orders_df = load_table(spark, data_dir, "orders").join(
        _compute_order_totals(spark, data_dir), "o_orderkey", "left"
    )
    return orders_df.groupBy(col("o_orderstatus").alias("order_status")).agg(
        count("*").alias("order_count"),
        (sum_or_zero("revenue") / 100).alias("total_revenue"),
    )


def monthly_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaid amount for each month that has orders."""
    orders_df = load_table(spark, data_dir, "orders").where(
        col("o_orderdate").isNotNull()
    )
    orders_df = orders_df.withColumn("month", trunc(to_date("o_orderdate"), "month"))
    unpaid_df = orders_df.where(col("o_orderstatus").isin(*UNPAID_STATUSES)).join(
        _compute_order_totals(spark, data_dir), "o_orderkey"
    )
    amounts_df = unpaid_df.select("month", "revenue").unionByName(
        orders_df.select("month"), allowMissingColumns=True
    )
    monthly_df = amounts_df.groupBy("month").agg(
        (sum_or_zero("revenue") / 100).alias("outstanding_amount")
    )
    return monthly_df.select(
        date_format("month", "yyyy-MM").alias("order_month"), "outstanding_amount"
    )


def cumulative_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item with its order's running revenue. Duplicate rows are accumulated one at a time."""
    items_df = load_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("order_id"),
        col("l_linenumber").alias("line_number"),
        col("l_partkey").alias("product_id"),
        line_amount_cents().alias("subtotal"),
        stable_row_id().alias("copy"),
    )
    sort_keys = [*nulls_last("line_number", "product_id", "subtotal"), col("copy")]
    totals_df = with_running(
        items_df,
        ["order_id"],
        sort_keys,
        {"cumulative_revenue": running_sum(col("subtotal"))},
    )
    return totals_df.withColumns(
        {name: col(name) / 100 for name in ("subtotal", "cumulative_revenue")}
    ).drop("copy")


def combine_lines(left: Values, right: Values) -> Values:
    """Merge two partial aggregates of (line count, total cents, minimum cents, compound discount factor)."""
    return (
        left[0] + right[0],
        left[1] + right[1],
        np.minimum(left[2], right[2]),
        left[3] * right[3],
    )


def folded_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce priced line items with ``combine_lines`` into per-order totals and a grand total."""
    items_df = load_table(spark, data_dir, "lineitem").where(
        col("l_orderkey").isNotNull() & line_amount_cents().isNotNull()
    )
    measures_df = items_df.select(
        col("l_orderkey").alias("order_id"),
        lit(1).cast("bigint").alias("line_count"),
        line_amount_cents().alias("total_cents"),
        line_amount_cents().alias("min_cents"),
        (1 - zeroifnull(finite(col("l_discount")))).alias("kept_share"),
    )
    per_order_df = reduce_by_key(measures_df, ["order_id"], combine_lines)
    overall_df = reduce_by_key(per_order_df.drop("order_id"), [], combine_lines)
    # A global aggregation returns exactly one row, even when the input is empty.
    grand_total_df = overall_df.agg(
        *[
            first(name).alias(name)
            for name in ("line_count", "total_cents", "min_cents")
        ]
    )
    return union_labelled("scope", {"order": per_order_df, "all": grand_total_df})
