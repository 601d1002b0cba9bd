"""Tests for the physical plan properties that reports need in order to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    table,
    write_parquet,
)
from weirline.plans.music import kpis, tracks
from weirline.plans.music.duckdb_sql import HOURLY_KPIS
from weirline.plans.music.schemas import LISTENERS_SCHEMA, LISTENS_SCHEMA, SONGS_SCHEMA
from weirline.plans.retail import details, orders, products, revenue
from weirline.plans.shop import browsing, validation
from weirline.plans.subscribers import contract_rule, exploration, features
from weirline.plans.trips import records
from weirline.sources.catalog import load_table
from weirline.sources.keyed import KeyedTable
from weirline.sources.tables import ParquetTable, isin_null_safe


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "report",
    [
        kpis.hourly_kpis_report,
        orders.find_orders,
        orders.recent_orders,
        details.order_details,
        validation.shop_readiness_gate,
        exploration.subscriber_histograms,
        features.one_hot_encode,
        contract_rule.confusion_matrix,
    ],
    ids=lambda report: report.__name__,
)
def test_plan_has_no_cross_join_unchecked_broadcast_or_python_udf(
    spark, small_tables, large_table_paths, plan_of, report
):
    assert not re.search(
        "CartesianProduct|Broadcast|EvalPython", plan_of(report(spark, small_tables))
    )


def test_date_and_key_range_filters_are_pushed_down(spark, tmp_path, plan_of):
    history_table = KeyedTable(
        spark, str(tmp_path / "history"), "id bigint, day date", ["id"]
    )
    history_table.append(
        spark.range(1000).selectExpr(
            "id", "date_add(DATE '2024-06-01', int(id DIV 100)) AS day"
        )
    )
    matched_df = history_table.find(
        table(spark, [(i // 2,) for i in range(1200, 1800)] + [(None,)], "id bigint")
    )
    assert "GreaterThanOrEqual(id,600), LessThanOrEqual(id,899)" in plan_of(matched_df)
    assert collect_sorted_rows(matched_df.select("id")) == [
        (i,) for i in range(600, 900)
    ]
    assert history_table.find(spark.range(0)).isEmpty()
    assert "EqualTo(day,2024-06-02)" in plan_of(
        history_table.read().where(isin_null_safe(col("day"), [date(2024, 6, 2)]))
    )


def test_scans_prune_unused_columns(spark, small_tables, plan_of):
    assert "ReadSchema: struct<track_id:string,listen_time:string>" in plan_of(
        kpis.genre_kpis_report(spark, small_tables)
    )
    assert "ReadSchema: struct<l_orderkey:bigint,l_extendedprice:double>" in plan_of(
        revenue.order_revenue(spark, small_tables)
    )


def test_filters_are_pushed_down(spark, small_tables, plan_of):
    march_orders_df = orders.find_orders(
        spark, small_tables, {"march": orders.OrderSearch(month=(1997, 3))}
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(o_orderdate.*LessThan\(o_orderdate",
        plan_of(march_orders_df),
    )
    assert "StringStartsWith(file_path,orders/)" in plan_of(
        browsing.folder_union_by_name(spark, small_tables)
    )


def test_payloads_are_parsed_once(spark, small_tables, plan_of):
    assert (
        plan_of(records.trip_unmatched_ends(spark, small_tables)).count("from_json")
        == 1
    )


def test_rank_filters_apply_before_the_shuffle(spark, small_tables, plan_of):
    top_tracks_df = tracks.top_tracks(
        tracks.track_daily_kpis(spark, small_tables),
        load_table(spark, small_tables, "songs"),
    )
    assert len(re.findall(r"rank\(.*, Partial", plan_of(top_tracks_df))) == 2
    assert re.search(
        r"rank\(.*, Partial",
        plan_of(products.top_product_per_category(spark, small_tables)),
    )


def test_reading_selected_dates_prunes_partitions(spark, tmp_path, plan_of):
    partitioned_table = ParquetTable(
        spark, str(tmp_path / "t"), "id bigint, day date", partition_by="day"
    )
    partitioned_table.append(
        spark.range(3).selectExpr(
            "id", "date_add(date'0999-01-01', int(nullif(id, 2))) AS day"
        )
    )
    pruned_df = partitioned_table.read([date(999, 1, 1), None])
    assert re.search(r"PartitionFilters: \[.*0999-01-01", plan_of(pruned_df))
    assert collect_sorted_rows(pruned_df) == [(0, date(999, 1, 1)), (2, None)]


def test_hourly_kpis_scan_listens_once(spark, small_tables):
    hourly_df = kpis.hourly_kpis_report(spark, small_tables)
    hourly_df.collect()
    final_plan = (
        hourly_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*listen_time", final_plan)) == 1


@pytest.mark.parametrize("hot", ["track", "user"])
def test_hourly_kpis_scan_listens_once_with_hot_key(
    spark, tmp_path, large_table_paths, hot
):
    def make_listen(i: int) -> tuple:
        user, track = (
            0 if name == hot and i % 2 else i % cardinality
            for name, cardinality in (("user", 499), ("track", 301))
        )
        return user, f"t{track}", f"2024-06-01 0{i % 3}:00:{i % 60:02}"

    edge_cases = [
        (None, "t1", make_listen(1)[2]),
        (1, None, make_listen(1)[2]),
        (1, "t1", None),
        (1, "t1", "soon"),
        make_listen(1),
    ]
    songs = [
        {"track_id": f"t{i % 290}", "artists": f"a{i % 7}" if i % 9 else None}
        for i in range(300)
    ]
    listeners = [{"user_id": i % 490, "user_age": i % 110 or None} for i in range(500)]
    write_parquet(
        tmp_path / "listens.parquet",
        [*map(make_listen, range(10_000)), *edge_cases],
        LISTENS_SCHEMA,
    )
    write_parquet(tmp_path / "songs.parquet", [*songs, {"artists": "a1"}], SONGS_SCHEMA)
    write_parquet(tmp_path / "listeners.parquet", listeners, LISTENERS_SCHEMA)

    hourly_df = kpis.hourly_kpis_report(spark, str(tmp_path))
    assert_same_rows(hourly_df, connect_duckdb(str(tmp_path)).sql(HOURLY_KPIS))
    final_plan = (
        hourly_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        "_salt" in final_plan
        and len(re.findall(r"FileScan parquet \[[^]]*listen_time", final_plan)) == 1
    )
