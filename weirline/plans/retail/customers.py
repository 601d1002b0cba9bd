"""Customer reports: order frequency, location and spending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number, to_date

from weirline.functions.numbers import sum_or_zero
from weirline.operators.ordered import with_rank
from weirline.operators.top import top_k
from weirline.plans.retail.revenue import aggregate_revenue_by_key
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise


def _count_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = load_table(spark, data_dir, "orders").where(col("o_custkey").isNotNull())
    return orders.groupBy(col("o_custkey").alias("customer_id")).agg(
        count("*").alias("order_count")
    )


def top_customers_by_orders(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` customers by order count, breaking ties by lowest customer ID."""
    return top_k(
        _count_orders_per_customer(spark, data_dir),
        [desc("order_count"), asc("customer_id")],
        k,
    )


def customers_with_n_orders(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (1, 10)
) -> DataFrame:
    """Return the customers whose order count is in ``counts``."""
    return _count_orders_per_customer(spark, data_dir).where(
        col("order_count").isin(*counts)
    )


def first_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each customer's first order."""
    orders_by_customer = load_table(spark, data_dir, "orders").groupBy(
        col("o_custkey").alias("customer_id")
    )
    return orders_by_customer.agg(
        to_date(F.min("o_orderdate")).alias("first_order_date")
    )


def orders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and orders per city, using the customer's nation name as the city."""
    customers = load_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "customer_id"
    )
    per_nation = (
        customers.join(
            _count_orders_per_customer(spark, data_dir), "customer_id", "left"
        )
        .groupBy(col("c_nationkey").alias("n_nationkey"))
        .agg(
            count("*").alias("customer_count"),
            sum_or_zero("order_count").alias("order_count"),
        )
    )
    return (
        per_nation.join(load_table(spark, data_dir, "nation"), "n_nationkey", "left")
        .groupBy(col("n_name").alias("city"))
        .agg(
            F.sum("customer_count").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
        )
    )


def customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state (the region of their nation) and rank the states by descending count."""
    per_nation = (
        load_table(spark, data_dir, "customer")
        .groupBy(col("c_nationkey").alias("n_nationkey"))
        .count()
    )
    per_state = (
        per_nation.join(load_table(spark, data_dir, "nation"), "n_nationkey")
        .join(
            load_table(spark, data_dir, "region"),
            col("n_regionkey") == col("r_regionkey"),
        )
        .groupBy(col("r_name").alias("state"))
        .agg(F.sum("count").alias("customer_count"))
    )
    # The unpartitioned window runs in a single task, which is fine for the small, fixed set of regions.
    return per_state.withColumn(
        "position", row_number().over(Window.orderBy(desc("customer_count"), "state"))
    )


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total spending, order count, average order value and dense rank by spending.

    Orders without line items are excluded.
    """
    order_totals = aggregate_revenue_by_key(
        load_table(spark, data_dir, "lineitem"), "l_orderkey", "o_orderkey"
    )
    orders = (
        load_table(spark, data_dir, "orders")
        .where(col("o_custkey").isNotNull())
        .join(order_totals, "o_orderkey")
    )
    per_customer = orders.groupBy(col("o_custkey").alias("customer_id")).agg(
        F.sum("revenue").alias("spending"), count("*").alias("total_orders")
    )
    spending = col("spending") / 100
    return with_rank(
        materialise(per_customer), "spend_rank", [-col("spending")], dense=True
    ).select(
        "customer_id",
        spending.alias("total_spending"),
        "total_orders",
        (spending / col("total_orders")).alias("average_order_value"),
        "spend_rank",
    )
