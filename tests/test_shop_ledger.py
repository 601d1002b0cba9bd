"""Compare shop summaries after late and corrected files with a full recompute. All test data is synthetic."""

import random
from collections import defaultdict
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_job_paths,
    collect_sorted_rows,
    stopping_after,
    unreadable,
    write_lines,
)
from tests.test_shop import ITEMS_HEADER, ORDERS_HEADER, PRODUCTS_HEADER
from weirline.plans.shop import summaries
from weirline.plans.shop.ledger import Ledger
from weirline.session import overriding
from weirline.sources.tables import ParquetTable

LAYOUTS = {
    "orders": (ORDERS_HEADER, "{},{},{},2024-06-0{} 10:00:00,{}"),
    "order_items": (ITEMS_HEADER, "1,{},1,{},,{}"),
    "products": (PRODUCTS_HEADER, "{},,,{},,,"),
}


class ShopFixture:
    """Writes CSV files to the landing folder and tracks the latest contents of each file."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = {}
        self.publish = partial(
            summaries.publish_summaries,
            spark,
            **make_job_paths(folder, "landing", "output", "archive"),
        )

    def land(self, name: str, **rows: list[tuple]) -> None:
        for dataset, records in rows.items():
            header, row_template = LAYOUTS[dataset]
            path = self.folder / "landing" / dataset / "2024-06-01" / f"{name}.csv"
            write_lines(
                path, header, *[row_template.format(*record) for record in records]
            )
            self.files[dataset, name] = records

    def assert_summaries_are_those_of_one_load(self) -> None:
        orders, items, products = (
            [row for key in self.files if key[0] == dataset for row in self.files[key]]
            for dataset in LAYOUTS
        )
        sales_by_key = defaultdict(list)
        for order_id, user_id, status, day, units in orders:
            for _, product_id, price in (item for item in items if item[0] == order_id):
                for category in (
                    category
                    for catalog_id, category in products
                    if catalog_id == product_id
                ):
                    for key in {
                        (date(2024, 6, day),),
                        (date(2024, 6, day), category)[: 1 + bool(category)],
                    }:
                        sales_by_key[key].append(
                            (order_id, user_id, status, units, price)
                        )
        expected = {"order": [], "category": []}
        for key, sales in sorted(sales_by_key.items()):
            order_ids = {sale[0] for sale in sales}
            prices = [sale[4] for sale in sales if sale[4] != ""]
            revenue = pytest.approx(
                sum(sale[3] * (sale[4] or 0) for sale in sales), rel=1e-12
            )
            return_rate = len(
                {sale[0] for sale in sales if sale[2] == "Returned"}
            ) / len(order_ids)
            if len(key) == 1:
                user_ids = {sale[1] for sale in sales}
                expected["order"].append(
                    (
                        *key,
                        len(order_ids),
                        revenue,
                        sum(sale[3] for sale in sales),
                        return_rate,
                        len(user_ids),
                    )
                )
            else:
                avg_price = (
                    pytest.approx(sum(prices) / len(prices), rel=1e-12)
                    if prices
                    else None
                )
                expected["category"].append((*key, revenue, avg_price, return_rate))
        for name, rows in expected.items():
            assert (
                rows
                and collect_sorted_rows(
                    summaries.read_summary(
                        self.spark, str(self.folder / "output"), name
                    )
                )
                == rows
            )


def random_lines(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_rows(num_rows: int, *column_choices) -> list[tuple]:
        return [tuple(map(rng.choice, column_choices)) for _ in range(num_rows)]

    return {
        "orders": sample_rows(
            15, range(30), range(8), ["New", "Returned"], range(1, 5), range(4)
        ),
        "order_items": sample_rows(25, range(30), range(8), ["", 0.1, 19.99, 5]),
        "products": sample_rows(4, range(8), ["Hats", "Socks", ""]),
    }


def test_summaries_match_full_load_after_late_files_corrections_and_failures(
    spark, tmp_path
):
    shop = ShopFixture(spark, tmp_path)
    rng = random.Random(1)
    shop.land("a", **random_lines(rng))
    shop.publish(summaries=["order"])
    shop.land("b", **random_lines(rng))
    # Fail after every keyed table has appended its rows but before it has recorded its progress.
    with stopping_after(ParquetTable, "append"):
        shop.publish(summaries=["order"])
    shop.land("a", **random_lines(rng))
    shop.land("b", orders=random_lines(rng)["orders"])
    shop.publish()
    shop.assert_summaries_are_those_of_one_load()


def test_correcting_extreme_price_leaves_no_rounding_error(spark, tmp_path):
    shop = ShopFixture(spark, tmp_path)
    orders = [(1, 1, "New", 1, 3), (2, 2, "New", 1, 10**17)]
    shop.land("a", orders=orders, order_items=[(1, 1, 0.01)], products=[(1, "Hats")])
    for item in [(2, 1, 10**15 - 1), (1, 1, 0.02)]:
        shop.land("b", order_items=[item])
        shop.publish()
        shop.assert_summaries_are_those_of_one_load()


def test_late_file_reads_only_affected_buckets_and_date_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("weirline.plans.shop.ledger.LINES_PER_BUCKET", 30)
    shop = ShopFixture(spark, tmp_path)
    ledger = Ledger(spark, str(tmp_path / "output" / "ledger"))
    orders = [(i, i, "New", i % 5 + 1, 1) for i in range(200)]
    items = [(i, i, 2) for i in range(200)]
    shop.land(
        "a",
        orders=orders,
        order_items=items,
        products=[(i, "Hats") for i in range(200)],
    )
    shop.publish()
    affected_files = " ".join(
        file
        for keyed_table in (ledger.by_order, ledger.products)
        for file in keyed_table.find([7]).inputFiles()
    )
    existing_files = [
        *tmp_path.glob("output/ledger/[dlp]*/*/*.parquet"),
        *tmp_path.glob("output/*_summary/*[!3]/*.parquet"),
    ]
    unaffected_files = [
        path for path in existing_files if str(path) not in affected_files
    ]
    assert (
        len(existing_files) - len(unaffected_files) == 2 and len(unaffected_files) > 20
    )

    shop.land("late", order_items=[(7, 7, 40)])
    with unreadable(unaffected_files):
        shop.publish()
        assert ledger.lines_around(1, 2).count() == 4
    shop.assert_summaries_are_those_of_one_load()


def test_delivery_and_bucket_writes_are_split_across_tasks(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    num_rows = 4000
    items_df = spark.range(num_rows).selectExpr(
        "'a.csv' AS file_path",
        "'order_items' AS dataset",
        "id AS order_id",
        "id AS product_id",
        "1 AS weight",
    )
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ledger.add(
            ledger.deliveries.read().unionByName(items_df, allowMissingColumns=True)
        )
        ledger.file_away()
    for table_name in ("deliveries", "lines_by_order", "product_orders"):
        rows_per_file = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / table_name).rglob("*.parquet")
        ]
        assert sum(rows_per_file) == num_rows and max(rows_per_file) < num_rows / 2
    assert collect_sorted_rows(
        ledger.by_order.find([7, 3999]).select("product_id")
    ) == [(7,), (3999,)]
