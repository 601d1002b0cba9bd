"""Append-only ledger of valid shop records, indexed so a delivery can be joined to only the records it affects.

Deliveries are immutable, sequentially numbered batches. Each record has ``weight`` 1. When a file is redelivered,
the new delivery retracts its previous records with weight -1. Each delivery is then appended to four keyed tables:
orders and items by order ID, products by product ID, a product-to-order index and a file-to-delivery index.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    count_if,
    lit,
    regexp_replace,
    to_date,
    when,
)

from weirline.functions.forms import as_datetime, as_number
from weirline.operators.columns import union_all
from weirline.operators.file_checks import (
    filter_csv_lines,
    dataset_name,
    parse_well_formed_records,
)
from weirline.operators.joins import lookup_join
from weirline.session import run_concurrently
from weirline.sources.keyed import KeyedTable
from weirline.sources.scratch import materialise, materialise_with_metrics
from weirline.sources.tables import ParquetTable

ORDERS, ITEMS, PRODUCTS = DATASETS = "orders", "order_items", "products"
RETURNED = "Returned"
# Store prices as decimals so that a retraction cancels the original record exactly.
PRICE_TYPE = "decimal(28,12)"
# The keyed tables are append-only, and every delivery adds a file to each bucket it writes to.
LINES_PER_BUCKET = 10_000_000
_FIELDS = [
    "id",
    "order_id",
    "user_id",
    "num_of_item",
    "status",
    "created_at",
    "product_id",
    "sale_price",
    "category",
]
_SALE_SCHEMA = f"""
    dataset string, order_id bigint, user_id bigint, num_of_item bigint, is_returned boolean, order_date date,
    product_id bigint, sale_price {PRICE_TYPE}, weight int, delivery int
"""


def parse_kpi_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the KPI inputs of all three datasets into one schema. Columns that don't apply to a dataset are null."""

    def columns_for(*datasets: str, **columns: Column) -> list[Column]:
        return [
            when(col("dataset").isin(*datasets), column).alias(name)
            for name, column in columns.items()
        ]

    def try_cast_bigint(name: str) -> Column:
        return col(name).try_cast("bigint")

    created_at = as_datetime(regexp_replace("created_at", r" UTC\z", ""))
    product_id = when(col("dataset") == PRODUCTS, try_cast_bigint("id")).otherwise(
        try_cast_bigint("product_id")
    )
    records_df = parse_well_formed_records(
        filter_csv_lines(lines_df, *DATASETS), _FIELDS
    ).withColumn("dataset", dataset_name())
    return records_df.select(
        "file_path",
        "dataset",
        *columns_for(ORDERS, ITEMS, order_id=try_cast_bigint("order_id")),
        *columns_for(
            ORDERS,
            user_id=try_cast_bigint("user_id"),
            num_of_item=try_cast_bigint("num_of_item"),
            order_date=to_date(created_at),
        ),
        *columns_for(ORDERS, is_returned=col("status").eqNullSafe(RETURNED)),
        *columns_for(ITEMS, PRODUCTS, product_id=product_id),
        *columns_for(ITEMS, sale_price=as_number(col("sale_price"), PRICE_TYPE)),
        *columns_for(PRODUCTS, category=col("category")),
    )


class Ledger:
    """The delivery log and its keyed lookup tables, stored under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        def get_keyed_table(name: str, schema: str, key: str) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{base_path}/{name}",
                schema,
                [key],
                LINES_PER_BUCKET,
                fewest_buckets=1,
            )

        self.spark = spark
        delivery_schema = f"file_path string, category string, {_SALE_SCHEMA}"
        key_hash = F.hash("order_id", "product_id")
        self.deliveries = ParquetTable(
            spark,
            f"{base_path}/deliveries",
            delivery_schema,
            partition_by="delivery",
            lane=key_hash,
        )
        self.by_order = get_keyed_table("lines_by_order", _SALE_SCHEMA, "order_id")
        self.products = get_keyed_table(
            "products",
            "dataset string, product_id bigint, category string, weight int, delivery int",
            "product_id",
        )
        self.product_orders = get_keyed_table(
            "product_orders",
            "product_id bigint, order_id bigint, delivery int",
            "product_id",
        )
        self.files = get_keyed_table(
            "files", "file_path string, delivery int", "file_path"
        )

    @property
    def latest(self) -> int:
        """The latest delivery ID, or 0 if the ledger is empty."""
        return self.deliveries.recall("latest", 0)

    def entries(self, lines_df: DataFrame) -> DataFrame:
        """Build ledger entries from numbered file lines: parsed records plus retractions for redelivered files."""
        parsed_df = parse_kpi_lines(lines_df).withColumn("weight", lit(1))
        if not self.latest:
            return parsed_df
        self.file_away()
        return union_all(
            [
                parsed_df,
                self._last_copies(lines_df.where("line_no = 1")).withColumn(
                    "weight", lit(-1)
                ),
            ]
        )

    def add(self, entries_df: DataFrame) -> None:
        """Atomically write ``entries_df`` as the next delivery. The entries must cover complete files."""
        delivery_id = self.latest + 1
        row_counts = [count_if(col("dataset") == name) for name in DATASETS]
        delivery_df = entries_df.withColumn("delivery", lit(delivery_id))
        size_metrics = [*row_counts, approx_count_distinct("file_path")]
        self.deliveries.replace_partitions(
            delivery_df, [delivery_id], latest=delivery_id, sizes=array(*size_metrics)
        )

    def file_away(self) -> None:
        """Append the latest delivery to each keyed table that doesn't already contain it."""
        delivery_id = self.latest
        if delivery_id == self.deliveries.recall("filed", 0):
            return
        delivery_df = self.deliveries.read([delivery_id])
        order_count, item_count, product_count, file_count = self.deliveries.recall(
            "sizes"
        )
        appends = [
            (
                self.by_order,
                delivery_df.where(col("dataset") != PRODUCTS),
                order_count + item_count,
            ),
            (
                self.products,
                delivery_df.where(col("dataset") == PRODUCTS),
                product_count,
            ),
            (
                self.product_orders,
                delivery_df.where(col("dataset") == ITEMS).where("weight > 0"),
                item_count,
            ),
            (self.files, delivery_df.select("file_path").distinct(), file_count),
        ]
        run_concurrently(
            self.spark,
            [
                partial(table.append_once, df, "delivery", delivery_id, row_count)
                for table, df, row_count in appends
            ],
        )
        self.deliveries.remember(filed=delivery_id)

    def lines_around(self, after_id: int, through_id: int) -> DataFrame:
        """Return deliveries in ``(after_id, through_id]``, flagged ``is_new``, plus the history of affected orders.

        A product record affects every order containing that product. The affected orders' products are also included.
        """
        entries_df = self.deliveries.read(range(after_id + 1, through_id + 1)).drop(
            "file_path"
        )
        dataset = col("dataset")
        is_prior = col("delivery") <= after_id
        if after_id:
            product_orders_df = self.product_orders.find(
                entries_df.where(dataset == PRODUCTS)
            )
            sales_df = self.by_order.find(
                entries_df.select("order_id").union(
                    product_orders_df.select("order_id")
                )
            ).where(is_prior)
            products_df = self.products.find(
                union_all([entries_df, sales_df]).where(dataset == ITEMS)
            ).where(is_prior)
            entries_df = materialise(union_all([entries_df, sales_df, products_df]))
        return entries_df.withColumn("is_new", ~is_prior)

    def _last_copies(self, paths_df: DataFrame) -> DataFrame:
        """Return the records from each file's latest stored version, reading only the deliveries that contain one."""
        latest_df = (
            self.files.find(paths_df)
            .groupBy("file_path")
            .agg(F.max("delivery").alias("last"))
        )
        latest_df, metrics = materialise_with_metrics(
            latest_df, deliveries=collect_set("last")
        )
        if not metrics["deliveries"]:
            return self.deliveries.read([])
        versions_df = lookup_join(
            self.deliveries.read(metrics["deliveries"]), latest_df, "file_path"
        )
        return versions_df.where("delivery = last AND weight > 0").drop("last")
