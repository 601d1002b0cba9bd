"""Product sales and pricing reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from weirline.functions.numbers import hundredths, sum_or_zero
from weirline.operators.ordered import with_row_number, with_rank
from weirline.operators.top import top_k, top_k_per_group
from weirline.plans.retail.revenue import aggregate_revenue_by_key
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {
        "p_partkey": "product_id",
        "p_name": "product_name",
        "p_type": "category",
        "p_retailprice": "product_price",
    }
    return load_table(spark, data_dir, "part").withColumnsRenamed(column_mapping)


def _compute_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    items_df = load_table(spark, data_dir, "lineitem")
    return aggregate_revenue_by_key(items_df, "l_partkey", "product_id").select(
        "product_id", "revenue"
    )


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue and overall revenue rank of each product with sales."""
    ranked_df = with_rank(
        materialise(_compute_product_revenue(spark, data_dir)),
        "revenue_rank",
        [-col("revenue")],
    )
    return ranked_df.select(
        "product_id", (col("revenue") / 100).alias("total_revenue"), "revenue_rank"
    )


def product_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product name, with row numbers in descending order of quantity."""
    items_by_product = load_table(spark, data_dir, "lineitem").groupBy(
        col("l_partkey").alias("product_id")
    )
    units_df = items_by_product.agg(F.sum(hundredths(col("l_quantity"))).alias("units"))
    joined_df = units_df.join(
        _load_products(spark, data_dir).where(col("product_name").isNotNull()),
        "product_id",
    )
    units_by_name_df = materialise(
        joined_df.groupBy("product_name").agg(sum_or_zero("units").alias("units"))
    )
    ranked_df = with_row_number(
        units_by_name_df, "position", [-col("units"), col("product_name")]
    )
    return ranked_df.select(
        "product_name", (col("units") / 100).alias("total_quantity"), "position"
    )


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue product in each category, including ties."""
    revenue_df = _compute_product_revenue(spark, data_dir).join(
        _load_products(spark, data_dir), "product_id"
    )
    top_df = top_k_per_group(revenue_df, ["category"], [desc("revenue")], 1)
    return top_df.select(
        "category",
        "product_id",
        "product_name",
        (col("revenue") / 100).alias("total_revenue"),
    )


def priciest_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most expensive products, breaking ties by lowest product ID."""
    products_df = _load_products(spark, data_dir).select(
        "product_id", "product_name", "product_price"
    )
    priced_df = products_df.dropna(subset="product_price")
    return top_k(priced_df, [desc("product_price"), asc("product_id")], k)
