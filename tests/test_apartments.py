import re
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    with_read_counter,
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
    table,
)
from weirline.plans.apartments import raw_zone, star, warehouse
from weirline.plans.apartments.changes import listing_changes
from weirline.plans.apartments.schemas import SOURCE_TABLES
from weirline.plans.apartments.star import StarSchema
from weirline.sources.bookmarks import ControlTable
from weirline.sources.csv_files import CsvFiles

VIEWINGS = "apartment_viewings"


def june(day: int) -> datetime:
    return datetime(2024, 6, day)


def make_viewing(
    user_id: int | None, day: int | None, is_wishlisted: str = "N", recorded: int = 1
) -> tuple:
    return user_id, 1, day and june(day), is_wishlisted, "none", june(recorded)


def source(spark, *viewings: tuple, price: int = 100, modified: int = 1) -> dict:
    rows_by_table = {
        "apartments": [
            {
                "id": 1,
                "title": f"At {price}",
                "price": Decimal(price),
                "last_modified_timestamp": june(modified),
            }
        ],
        "apartment_attributes": [{"id": 1, "fee": Decimal(5)}, {"id": 2}],
        VIEWINGS: viewings,
    }
    return {
        name: table(spark, rows_by_table[name], spec.columns)
        for name, spec in SOURCE_TABLES.items()
    }


def read_landed_user_ids(spark, landing_dir: str) -> list[int]:
    return [
        user_id
        for (user_id,) in collect_sorted_rows(
            CsvFiles.at(spark, landing_dir).read_by_name("user_id int")
        )
    ]


def test_incremental_extract_requires_load_column(spark, tmp_path):
    with pytest.raises(ValueError, match="no load column"):
        raw_zone.extract_table(
            spark,
            "apartment_attributes",
            "incremental",
            source(spark),
            **make_job_paths(tmp_path, "landing", "control"),
        )


def test_daily_extract_overwrites_only_its_partition(spark, tmp_path):
    extract = partial(raw_zone.extract_by_day, spark, VIEWINGS, landing=str(tmp_path))
    extract(
        "full",
        source(
            spark,
            make_viewing(1, 1),
            make_viewing(2, 2),
            make_viewing(3, 3),
            make_viewing(4, None),
        ),
    )
    extract(
        "incremental",
        source(spark, make_viewing(5, 2), make_viewing(6, 1)),
        day=date(2024, 6, 2),
    )
    extract("incremental", source(spark), day=date(2024, 6, 3))
    assert read_landed_user_ids(spark, str(tmp_path)) == [1, 5]


def test_repeated_load_does_not_duplicate_null_key_rows(spark, tmp_path):
    load = partial(
        raw_zone.load_raw_table,
        spark,
        VIEWINGS,
        **make_job_paths(tmp_path, "landing", "warehouse"),
    )
    raw_table = raw_zone.get_raw_table(spark, str(tmp_path / "warehouse"), VIEWINGS)
    initial_viewings = [make_viewing(None, 1), make_viewing(None, 1)]
    updated_source = source(
        spark,
        *initial_viewings,
        make_viewing(None, 2),
        make_viewing(7, 2, "Y"),
        make_viewing(7, 2, "N", recorded=2),
    )
    expected = [
        (None, june(1), "N"),
        (None, june(1), "N"),
        (None, june(2), "N"),
        (7, june(2), "N"),
    ]
    load("incremental", source(spark, *initial_viewings))
    with stopping_at(ControlTable, "record"):
        load("incremental", updated_source)
    for load_type in ("incremental", "full"):
        load(load_type, updated_source)
        assert (
            collect_sorted_rows(
                raw_table.read().select("user_id", "viewed_at", "is_wishlisted")
            )
            == expected
        )


def test_fact_upsert_preserves_existing_ids_and_assigns_higher_ids_to_inserts(
    spark, tmp_path
):
    star_schema = StarSchema(spark, str(tmp_path))

    def upsert_facts(*viewings: tuple, price: int) -> list[tuple]:
        apartments_df, attributes_df, viewings_df = source(
            spark, *viewings, price=price
        ).values()
        star_schema.merge_facts(viewings_df, apartments_df, attributes_df)
        return collect_sorted_rows(
            star_schema.fact_viewings.read().select(
                "user_id", "is_wishlisted", "price", "viewing_id"
            )
        )

    before = upsert_facts(
        make_viewing(1, 1),
        make_viewing(2, 2),
        make_viewing(3, 2),
        make_viewing(None, 2),
        price=100,
    )
    second_batch = [
        make_viewing(1, 1, "Y"),
        make_viewing(2, 2, "Y"),
        make_viewing(4, 2, "y"),
        make_viewing(5, 3),
    ]
    after = upsert_facts(*second_batch, price=200)
    assert [row[:3] for row in after] == [
        (1, False, 100),
        (2, True, 200),
        (3, False, 100),
        (4, False, 200),
        (5, False, 200),
    ]
    old_ids = [row[3] for row in before]
    ids = [row[3] for row in after]
    assert (
        ids[:3] == old_ids
        and min(ids[3:]) > max(old_ids)
        and len(set(ids)) == 5
        and min(ids) > 0
    )
    assert upsert_facts(*second_batch, price=200) == after


def test_failed_stage_does_not_advance_bookmarks_and_retry_completes_load(
    spark, tmp_path
):
    load = partial(
        warehouse.load_warehouse,
        spark,
        **make_job_paths(tmp_path, "landing", "warehouse"),
    )
    warehouse_dir = str(tmp_path / "warehouse")
    load(source(spark, make_viewing(1, 1)))
    updated_source = source(
        spark,
        make_viewing(1, 1),
        make_viewing(2, 3),
        make_viewing(None, 4),
        price=200,
        modified=2,
    )
    with stopping_at(StarSchema, "merge_facts"):
        load(updated_source, load_time=june(9))
    assert raw_zone.get_control_table(spark, warehouse_dir).states()[
        VIEWINGS
    ].bookmark == june(1)
    load(updated_source, load_time=june(9))

    assert collect_sorted_rows(warehouse.table_sizes(spark, warehouse_dir)) == [
        ("dim_apartments", 1, None),
        ("dim_users", 2, None),
        ("fact_viewings", 2, None),
        ("raw_apartments", 1, june(2)),
        ("raw_attributes", 2, None),
        ("raw_viewings", 3, june(4)),
    ]
    assert collect_sorted_rows(
        StarSchema(spark, warehouse_dir).dim_apartments.read().select("title")
    ) == [("At 200",)]
    assert collect_sorted_rows(
        raw_zone.get_raw_table(spark, warehouse_dir, "apartments")
        .read()
        .select("last_modified_timestamp")
    ) == [(june(9),)]


def test_load_prunes_viewing_partitions_and_does_not_rewrite_unchanged_data(
    spark, tmp_path, monkeypatch, capsys
):
    load = partial(
        warehouse.load_warehouse,
        spark,
        **make_job_paths(tmp_path, "landing", "warehouse"),
    )
    load(source(spark, make_viewing(1, 1), make_viewing(2, 5)))
    monkeypatch.setattr(
        StarSchema,
        "merge_facts",
        lambda _, viewings_df, *args: viewings_df.explain("formatted"),
    )
    load(source(spark, make_viewing(3, 6)))
    assert re.search(
        r"PartitionFilters: .*key_date#\d+ >= 2024-06-05", capsys.readouterr().out
    )
    assert not list(tmp_path.glob("warehouse/*.replaced"))
    assert collect_sorted_rows(
        StarSchema(spark, str(tmp_path / "warehouse")).dim_users.read()
    ) == [(1,), (2,), (3,)]


def test_listing_changes_are_joined_incrementally_and_published_once(
    spark, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")
    join_input_counts = []
    original_join = star.apartment_rows

    def load(*changes: dict, bedrooms: int = 1) -> None:
        listings = [
            {"id": i, "title": "Flat", "last_modified_timestamp": june(1)}
            for i in range(50)
        ]
        rows_by_table = {
            "apartments": listings
            + [
                listings[0] | {"last_modified_timestamp": june(2)} | change
                for change in changes
            ],
            "apartment_attributes": [
                {"id": i, "bedrooms": Decimal(bedrooms if i == 9 else 1)}
                for i in range(49)
            ],
            VIEWINGS: [],
        }
        tables = {
            name: table(spark, rows_by_table[name], spec.columns)
            for name, spec in SOURCE_TABLES.items()
        }
        warehouse.load_warehouse(
            spark, tables, **make_job_paths(tmp_path, "landing", "warehouse")
        )

    def join_and_count_inputs(*input_dfs):
        join_input_counts.append([df.count() for df in input_dfs])
        return original_join(*input_dfs)

    monkeypatch.setattr(star, "apartment_rows", join_and_count_inputs)
    changes = [
        {"id": 1, "title": None, "currency": "EUR"},
        {"id": 2, "price": Decimal(5)},
        {"id": 3},
    ]
    load()
    with stopping_at(StarSchema, "follow_listings"):
        load(*changes)
    load(*changes)
    load(*changes, bedrooms=2)
    assert join_input_counts == [[50, 49], [1, 1], [1, 1]]

    changes_df = listing_changes(spark, warehouse_dir)
    assert collect_sorted_rows(
        changes_df.where("load_no = 1").groupBy("dimension_action").count()
    ) == [("insert", 49), ("none", 1)]
    assert collect_sorted_rows(changes_df.where("load_no > 1")) == [
        (2, 1, "update", "title,currency", None, "Flat", None, None, "update"),
        (2, 2, "update", "price", "Flat", "Flat", Decimal(5), None, "none"),
    ]
    dimension_df = StarSchema(spark, warehouse_dir).dim_apartments.find([1, 9])
    assert collect_sorted_rows(
        dimension_df.select("apartment_id", "title", "bedrooms")
    ) == [(1, None, 1), (9, "Flat", 2)]


def test_full_extract_is_read_once_and_replaces_null_key_rows(spark, tmp_path):
    table_name = "apartment_attributes"
    merge = partial(
        raw_zone.merge_load,
        table=table_name,
        warehouse=str(tmp_path),
        load_time=june(1),
    )
    merge(
        table(
            spark,
            [{"id": 1}, {"id": 2}, {"id": 3}, {"id": None}],
            SOURCE_TABLES[table_name].columns,
        ),
        load_no=1,
    )
    extract_rows = [
        {"id": 1},
        {"id": 2, "state": "TX"},
        {"id": 4},
        {"id": 4},
        {"id": None, "state": "CA"},
    ]
    extract_df, read_counter = with_read_counter(
        table(spark, extract_rows, SOURCE_TABLES[table_name].columns)
    )
    merge(extract_df, load_no=2)
    assert read_counter.value == len(extract_rows)

    change_feed = raw_zone.get_raw_change_feed(spark, str(tmp_path), table_name)
    assert collect_sorted_rows(
        change_feed.read(after=1).select("id", "change_type")
    ) == [(2, "update"), (4, "insert"), (4, "insert")]
    stored_rows = collect_sorted_rows(change_feed.table.read().select("id", "state"))
    assert stored_rows == [
        (None, "CA"),
        (1, None),
        (2, "TX"),
        (3, None),
        (4, None),
        (4, None),
    ]


def test_add_users_reads_viewings_once(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    star_schema.add_users(source(spark, make_viewing(1, 1))[VIEWINGS])
    viewings = [
        make_viewing(1, 2),
        make_viewing(2, 2),
        make_viewing(2, 2),
        make_viewing(None, 2),
        make_viewing(3, None),
    ]
    viewings_df, read_counter = with_read_counter(source(spark, *viewings)[VIEWINGS])
    star_schema.add_users(viewings_df)
    assert read_counter.value == len(viewings)
    star_schema.add_users(source(spark)[VIEWINGS])
    assert collect_sorted_rows(star_schema.dim_users.read()) == [(1,), (2,), (3,)]


def test_dimension_refresh_joins_changed_listings_once(spark, tmp_path, monkeypatch):
    warehouse_dir = str(tmp_path)
    read_counters = []
    original_join = star.apartment_rows

    def join_and_count_reads(*input_dfs):
        joined_df, read_counter = with_read_counter(original_join(*input_dfs))
        read_counters.append(read_counter)
        return joined_df

    monkeypatch.setattr(star, "apartment_rows", join_and_count_reads)
    for load_no, price in enumerate([100, 200], start=1):
        for name in ("apartments", "apartment_attributes"):
            raw_zone.merge_load(
                source(spark, price=price)[name],
                name,
                warehouse_dir,
                load_no,
                june(load_no),
            )
        warehouse.refresh_apartments(spark, warehouse_dir, load_no)
    assert [read_counter.value for read_counter in read_counters] == [1, 1]
    assert collect_sorted_rows(
        StarSchema(spark, warehouse_dir)
        .dim_apartments.read()
        .select("apartment_id", "title")
    ) == [(1, "At 200")]


def test_fact_upsert_preserves_other_rows_from_latest_day(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    noon = datetime(2024, 6, 2, 12, 0, 0, 5)

    def upsert_facts(*viewings: tuple, price: int) -> list[tuple]:
        apartments_df, attributes_df, viewings_df = source(
            spark, *viewings, price=price
        ).values()
        star_schema.merge_facts(viewings_df, apartments_df, attributes_df)
        return collect_sorted_rows(
            star_schema.fact_viewings.read().select(
                "user_id", "viewed_at", "price", "viewing_id"
            )
        )

    noon_viewing = (1, 1, noon, "N", "none", june(2))
    later_viewing = (1, 1, noon.replace(hour=13), "N", "none", june(2))
    before = upsert_facts(make_viewing(1, 2), noon_viewing, price=100)
    after = upsert_facts(
        make_viewing(1, 2),
        noon_viewing,
        noon_viewing,
        later_viewing,
        make_viewing(2, None),
        (2, None, *noon_viewing[2:]),
        price=200,
    )
    assert [row[:3] for row in after] == [
        (1, june(2), 100),
        (1, noon, 200),
        (1, later_viewing[2], 200),
    ]
    assert [row[3] for row in after[:2]] == [row[3] for row in before]
