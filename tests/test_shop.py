"""Tests for the shop jobs on plain CSV files. The data errors in the files are synthetic."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.support import (
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
    write_lines,
    write_parquet,
)
from weirline.plans.shop import lake, summaries, undeclared, validation
from weirline.sources.files import list_files
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import LINES_SCHEMA, read_lines

ORDERS_HEADER = "order_id,user_id,status,created_at,num_of_item"
ITEMS_HEADER = "id,order_id,user_id,product_id,created_at,sale_price"
PRODUCTS_HEADER = "id,sku,cost,category,name,retail_price,department"
VALID_FILES = {
    "order_items/2024-06-01/a.csv": [
        ITEMS_HEADER,
        "1,1,5,1,2024-06-01,10",
        "2,1,5,1,,30",
        "3,1,5,404,,99",
    ],
    "orders/2024-06-01/a.csv": [
        ORDERS_HEADER,
        "1,5,Returned,2024-06-01 10:00:00 UTC,2",
    ],
    "products/2024-06-01/a.csv": [PRODUCTS_HEADER, '1,s,1.5,"Hats, warm",n,2,d'],
}
INVALID_FILES = {
    "orders/2024-06-01/bad.csv": [
        ORDERS_HEADER,
        "1,6,Shipped,2024-06-01 11:00:00,1",
        "2,6,Shipped,yesterday,1",
    ]
}


@pytest.fixture
def land(tmp_path):
    def write_landing_files(files: dict[str, list[str]]) -> None:
        for file_path, lines in files.items():
            write_lines(tmp_path / "landing" / file_path, *lines)

    return write_landing_files


def test_file_promotion_is_all_or_nothing(spark, tmp_path, land):
    land(VALID_FILES | INVALID_FILES)
    counts = validation.promote_valid_files(
        spark, **make_job_paths(tmp_path, "landing", "ready", "report")
    )
    assert counts == {"orders": 1, "order_items": 1, "products": 1}
    assert list_relative_paths(tmp_path / "ready") == list(VALID_FILES)
    assert list_relative_paths(tmp_path / "landing") == list(INVALID_FILES)
    rejected_df = (
        validation.get_validation_table(spark, str(tmp_path / "report"))
        .read()
        .where("NOT is_valid")
    )
    assert collect_sorted_rows(rejected_df) == [
        ("orders/2024-06-01/bad.csv", "orders", 2, "", 0, 1, False)
    ]


def test_bundled_file_promotion_is_idempotent(spark, tmp_path):
    numbered_lines = [
        (file_path, *line)
        for file_path, lines in (VALID_FILES | INVALID_FILES).items()
        for line in enumerate(lines, start=1)
    ]
    write_parquet(tmp_path / "landing" / "night.parquet", numbered_lines, LINES_SCHEMA)
    for _ in range(2):
        validation.promote_valid_files(
            spark, **make_job_paths(tmp_path, "landing", "ready", "report")
        )
    promoted_df = spark.read.parquet(str(tmp_path / "ready"), recursiveFileLookup=True)
    assert collect_sorted_rows(promoted_df) == [
        line for line in numbered_lines if line[0] in VALID_FILES
    ]


def test_summaries_wait_for_all_datasets_and_overwrite_affected_dates(
    spark, tmp_path, land
):
    publish = partial(
        summaries.publish_summaries,
        spark,
        **make_job_paths(tmp_path, "landing", "output", "archive"),
    )

    def read_summary_rows(name: str) -> list[tuple]:
        return collect_sorted_rows(
            summaries.read_summary(spark, str(tmp_path / "output"), name)
        )

    land(
        {
            file_path: lines
            for file_path, lines in VALID_FILES.items()
            if not file_path.startswith("orders/")
        }
        | INVALID_FILES
    )
    assert not publish()
    land(VALID_FILES)
    with stopping_at(LandingFolder, "archive"):
        publish()
    assert publish() and not publish()
    assert read_summary_rows("category") == [
        (date(2024, 6, 1), "Hats, warm", 80.0, 20.0, 1.0)
    ]
    assert read_summary_rows("order") == [(date(2024, 6, 1), 1, 80.0, 4, 1.0, 1)]
    assert list_relative_paths(tmp_path / "archive") == list(VALID_FILES)
    assert list_relative_paths(tmp_path / "landing") == list(INVALID_FILES)


def test_lake_upsert_moves_rows_across_date_partitions_and_quarantines_invalid_lines(
    spark, tmp_path, land
):
    load = partial(
        lake.load_lake_table,
        spark,
        "orders",
        **make_job_paths(tmp_path, "landing", "lake", "quarantine", "archive"),
    )
    land(
        {
            "orders/2024-06-01/a.csv": [
                ORDERS_HEADER,
                "1,5,New,2024-06-01,2",
                "2,5,New,2024-06-01,2,extra",
            ]
        }
    )
    assert load() == 1
    land(
        {
            "orders/2024-06-02/a.csv": [
                ORDERS_HEADER,
                "1,5,,2024-06-01T23:00:00-02:00,3",
                "3,,New,2024-06-01,2",
            ]
        }
    )
    with stopping_at(LandingFolder, "archive"):
        load()
    land({"orders/2024-05-31/late.csv": [ORDERS_HEADER, "1,5,Stale,2024-05-31,1"]})
    assert (load(), load()) == (2, 0)

    orders_df = (
        lake.get_lake_table(spark, str(tmp_path / "lake"), "orders")
        .read()
        .drop(*lake.LINEAGE_COLUMNS)
    )
    assert collect_sorted_rows(orders_df) == [
        (1, 5, None, datetime(2024, 6, 2, 1), 3, date(2024, 6, 2))
    ]
    assert collect_sorted_rows(
        lake.get_quarantine_table(spark, str(tmp_path / "quarantine"), "orders")
        .read()
        .drop("line")
    ) == [
        ("orders/2024-06-01/a.csv", 3, "ragged line"),
        ("orders/2024-06-02/a.csv", 3, "user_id is no integer"),
    ]


def test_corrected_file_upserts_over_previous_version(spark, tmp_path, land):
    for lines in (["2,kept,,,,,", "1,wrong,,,,,"], ["1,corrected,,,,,"]):
        land({"products/2024-06-01/a.csv": [PRODUCTS_HEADER, *lines]})
        lake.load_lake_table(
            spark,
            "products",
            **make_job_paths(tmp_path, "landing", "lake", "quarantine", "archive"),
        )
    products_df = lake.get_lake_table(spark, str(tmp_path / "lake"), "products").read()
    assert collect_sorted_rows(products_df.select("product_id", "sku")) == [
        (1, "corrected"),
        (2, "kept"),
    ]


def test_undeclared_table_keeps_schema_inferred_on_first_run(spark, tmp_path, land):
    paths = make_job_paths(tmp_path, "landing", "lake", "quarantine", "archive")
    load = partial(
        undeclared.load_undeclared_table,
        spark,
        "till",
        ["id"],
        order_time="paid_at",
        **paths,
    )
    land(
        {
            "till/0.csv": [
                "id,paid_at,total",
                "1,2024-06-01 10:00:00,1.5",
                "x,no time,no number",
            ]
        }
    )
    land(
        {
            "till/1.csv": [
                "total,id,paid_at,Total,line_no,a `b`.c",
                "2.5,2,2024-06-01 11:00:00,7,, text",
            ]
        }
    )
    load()
    land(
        {
            "till/2.csv": [
                "total,id,paid_at,new",
                "3,1,2024-06-01,x",
                "4,001,2024-06-02,x",
                "free,2,2024-06-02,x",
            ]
        }
    )
    with stopping_at(LandingFolder, "archive"):
        load()
    load()
    till_df = spark.read.parquet(str(tmp_path / "lake" / "till")).select(
        "id", "total", "order_date"
    )
    assert collect_sorted_rows(till_df) == [
        (1, 4.0, date(2024, 6, 2)),
        (2, 2.5, date(2024, 6, 1)),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            undeclared.stored_cells(spark, paths["lake"], "till")
        )
        if row[0] == "2"
    ] == [
        ("Total", "integer", 7, None, None, None),
        ("a `b`.c", "text", None, None, None, " text"),
        ("id", "integer", 2, None, None, None),
        ("line_no", "text", None, None, None, None),
        ("paid_at", "time", None, None, datetime(2024, 6, 1, 11), None),
        ("total", "number", None, 2.5, None, None),
    ]
    assert collect_sorted_rows(
        lake.get_quarantine_table(spark, paths["quarantine"], "till")
        .read()
        .drop("line")
    ) == [
        ("till/0.csv", 3, "id is no integer"),
        ("till/2.csv", 4, "total is no number"),
    ]


def test_plain_and_bundled_files_have_same_validation_result(spark, tmp_path, land):
    file_path = "orders/2024-06-01/a.csv"
    lines = [ORDERS_HEADER, "1,5,New,,2", "", "2,5,New,,2"]
    land({file_path: lines})
    write_parquet(
        tmp_path / "bundled" / "a.parquet",
        [(file_path, *line) for line in enumerate(lines, start=1)],
        LINES_SCHEMA,
    )
    for folder in ("landing", "bundled"):
        validation_df = validation.validate_files(
            read_lines(spark, list_files(spark, str(tmp_path / folder)))
        )
        assert collect_sorted_rows(validation_df) == [
            (file_path, "orders", 3, "", 1, 0, False)
        ]


def test_quoted_line_breaks_validate_and_load_with_multiline_layout(
    spark, tmp_path, land
):
    land(
        {
            "products/2024-06-01/a.csv": [
                PRODUCTS_HEADER,
                '1,s,1,Hats,"Warm,',
                'and red",2,d',
                "2,s,1,Hats,Plain,2,d",
            ]
        }
    )
    promote = partial(
        validation.promote_valid_files,
        spark,
        **make_job_paths(tmp_path, "landing", "ready", "report"),
    )
    assert (promote()["products"], promote(layout="multi_line")["products"]) == (0, 1)
    paths = make_job_paths(tmp_path, "lake", "quarantine", "archive")
    lake.load_lake_table(
        spark, "products", str(tmp_path / "ready"), **paths, layout="multi_line"
    )
    products_df = lake.get_lake_table(spark, paths["lake"], "products").read()
    assert collect_sorted_rows(products_df.select("line_no", "name")) == [
        (2, "Warm,\nand red"),
        (4, "Plain"),
    ]


def test_redelivered_bundled_file_replaces_previous_version(spark, tmp_path):
    deliveries = [
        [ORDERS_HEADER, "1,5,Wrong,,2", "2,5,Wrong,,2"],
        [f"{ORDERS_HEADER},channel", "1,5,Right,,2,web"],
    ]
    for batch_id, lines in enumerate(deliveries):
        numbered_lines = [
            ("orders/2024-06-01/a.csv", *line) for line in enumerate(lines, start=1)
        ]
        write_parquet(
            tmp_path / "landing" / f"{batch_id}.parquet", numbered_lines, LINES_SCHEMA
        )
        validation.promote_valid_files(
            spark, **make_job_paths(tmp_path, "landing", "ready", "report")
        )
        assert (
            collect_sorted_rows(
                read_lines(spark, list_files(spark, str(tmp_path / "ready")))
            )
            == numbered_lines
        )


def test_incremental_summaries_match_full_load_after_late_and_corrected_files(
    spark, tmp_path, land
):
    paths = make_job_paths(tmp_path, "landing", "output", "archive")

    def publish_and_get_totals(files: dict[str, list[str]]) -> list[tuple]:
        land(files)
        assert summaries.publish_summaries(spark, **paths, summaries=["order"])
        summary_df = summaries.read_summary(spark, str(tmp_path / "output"), "order")
        return [
            (order_date.day, order_count, revenue)
            for order_date, order_count, revenue, *_ in collect_sorted_rows(summary_df)
        ]

    initial_files = {
        "orders/2024-06-01/a.csv": [
            ORDERS_HEADER,
            "1,5,New,2024-06-01 10:00:00,1",
            "2,5,New,2024-06-01 11:00:00,1",
        ],
        "order_items/2024-06-01/a.csv": [
            ITEMS_HEADER,
            "1,1,5,1,,100",
            "2,2,5,1,,200",
            "3,3,5,1,,5",
        ],
    }
    late_orders = [
        ORDERS_HEADER,
        "3,5,New,2024-06-01 12:00:00,1",
        "4,5,New,2024-06-02 12:00:00,1",
    ]
    assert publish_and_get_totals(VALID_FILES | initial_files) == [(1, 2, 300)]
    assert publish_and_get_totals({"orders/2024-06-02/a.csv": late_orders}) == [
        (1, 3, 305)
    ]
    late_items = {
        "order_items/2024-06-03/a.csv": [ITEMS_HEADER, "4,4,5,1,,7", "5,4,5,2,,10"]
    }
    assert publish_and_get_totals(late_items) == [(1, 3, 305), (2, 1, 7)]
    assert publish_and_get_totals(
        {"products/2024-06-04/a.csv": [PRODUCTS_HEADER, "2,,,,,,"]}
    ) == [(1, 3, 305), (2, 1, 17)]
    assert publish_and_get_totals({"orders/2024-06-02/a.csv": late_orders[:2]}) == [
        (1, 3, 305)
    ]
