"""Tests for key-based lookups and merges: data skipping, rewrite scope and recovery from interrupted writes."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.rough import EDGE_CASE_TEXTS
from tests.support import (
    sort_rows,
    list_relative_paths,
    collect_sorted_rows,
    collect_scan_metrics,
    stopping_after,
    stopping_at,
    table,
    unreadable,
)
from weirline.operators.merge import DuplicateKeyError
from weirline.sources import keyed, tables
from weirline.sources.changes import ChangeFeed
from weirline.sources.indexed import IndexedTable
from weirline.sources.keyed import KeyedTable
from weirline.sources.tables import ParquetTable

DAYS = [date(2024, 6, day) for day in range(1, 6)]
NUMBERED = "id bigint, n int"
DATED = "id int, version int, day date"


def make_range_df(spark, start: int, end: int, n: int = 0):
    return spark.range(start, end).withColumn("n", lit(n))


def test_lookup_prunes_buckets_and_pages(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path / "t"), NUMBERED, ["id"])
    target.append(spark.range(0, 2_000_000, 2).withColumn("n", lit(0)))
    assert collect_sorted_rows(target.find([123_456, 123_457, None])) == [(123_456, 0)]
    files_scanned, rows_scanned = collect_scan_metrics(
        target.find([123_456]), target.path
    )
    assert files_scanned == 1 and 0 < rows_scanned <= 20_000
    # These keys are within every file's min/max range, so only the Bloom filters can rule them out.
    assert (
        collect_scan_metrics(
            target.find([1_000_001, 1_000_003, 1_000_005]), target.path
        )[1]
        == 0
    )


@pytest.mark.parametrize("few_keys", [0, keyed.FEW_KEYS])
def test_lookup_supports_composite_keys_with_edge_case_values(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(keyed, "FEW_KEYS", few_keys)
    schema = "n int, name string, at timestamp_ntz"
    timestamps = [datetime(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 1)]
    rows = [
        (n, name, ts)
        for name in {*EDGE_CASE_TEXTS, "it's", ""} - {None}
        for n, ts in enumerate(timestamps)
    ]
    target = KeyedTable(spark, str(tmp_path / "t"), schema, ["name", "at"])
    target.append(table(spark, rows, schema))
    assert collect_sorted_rows(
        target.find(table(spark, rows[::3], schema))
    ) == sort_rows(rows[::3])


def test_single_key_merge_rewrites_few_rows_after_100x_growth(spark, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path / "t"), NUMBERED, ["id"], rows_per_bucket=200
    )
    bucket_counts = []
    for start, end in [(0, 200), (200, 2100), (2100, 2300), (2300, 20_000)]:
        target.merge(make_range_df(spark, start, end), ["id"])
        bucket_counts.append(target.buckets)
    assert bucket_counts == [8, 11, 12, 100]
    files_before = set(tmp_path.glob("t/*/*.parquet"))
    target.merge(make_range_df(spark, 7, 8, n=1), ["id"])
    # The table is at capacity, so this merge also splits one bucket.
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.glob("t/*/*.parquet")) - files_before
        )
        < 4 * 200
    )
    assert collect_sorted_rows(target.read()) == [
        (key, int(key == 7)) for key in range(20_000)
    ]
    for start in range(0, 20_000, 4000):
        assert target.find(range(start, start + 12)).count() == 12


def test_interrupted_bucket_split_keeps_all_rows_visible(spark, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path / "t"), NUMBERED, ["id"], rows_per_bucket=10
    )
    target.append(make_range_df(spark, 0, 80))
    with stopping_at(tables, "move"):
        target.append(make_range_df(spark, 80, 200))
    assert [target.find([key]).count() for key in range(6)] == [
        1
    ] * 6 and target.read().count() == 80
    target.insert_missing(make_range_df(spark, 70, 200, n=1), ["id"])
    assert collect_sorted_rows(target.read()) == [
        (key, int(key >= 80)) for key in range(200)
    ]


def test_append_once_is_idempotent_and_compacts_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_APPENDS", 2)
    target = KeyedTable(spark, str(tmp_path / "t"), NUMBERED, ["id"])
    with stopping_after(ParquetTable, "append"):
        target.append_once(spark.range(1), "n", 1)
    for batch_id in (1, 1, 2, 3, 2, 4):
        target.append_once(spark.range(1), "n", batch_id)
    assert collect_sorted_rows(target.read()) == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert len(list_relative_paths(tmp_path / "t", "*.parquet")) == 2


def test_upsert_requires_ordering_for_duplicate_source_keys(spark, tmp_path):
    target = IndexedTable(spark, str(tmp_path / "t"), DATED, ["id"], partition_by="day")
    source_df = table(spark, [(1, 2, DAYS[0]), (1, 1, DAYS[1]), (2, 1, None)], DATED)
    with pytest.raises(DuplicateKeyError, match="2 rows have the key {'id': 1}"):
        target.upsert(source_df, ["id"])
    assert not target.exists()
    target.upsert(source_df, ["id"], order=["version"])
    target.upsert(
        table(spark, [(2, 0, DAYS[0]), (None, 0, None), (None, 0, None)], DATED), ["id"]
    )
    assert collect_sorted_rows(target.read()) == [
        (None, 0, None),
        (None, 0, None),
        (1, 2, DAYS[0]),
        (2, 0, DAYS[0]),
    ]


def test_moved_row_is_found_without_scanning_other_partitions(spark, tmp_path):
    def restrict_reads_to(*days: date):
        return unreadable(
            path
            for path in tmp_path.glob("t/*/*.parquet")
            if path.parent.name[4:] not in map(str, days)
        )

    target = IndexedTable(spark, str(tmp_path / "t"), DATED, ["id"], partition_by="day")
    rows = [(key, 0, [*DAYS, None][key % 6]) for key in range(30)]
    target.append(table(spark, rows, DATED))
    for old_day, new_day in [
        (DAYS[0], DAYS[1]),
        (DAYS[1], DAYS[2]),
        (DAYS[2], DAYS[0]),
    ]:
        with restrict_reads_to(old_day, new_day):
            target.upsert(table(spark, [(0, 1, new_day)], DATED), ["id"])
        with restrict_reads_to(new_day):
            assert collect_sorted_rows(target.find([0, 99])) == [(0, 1, new_day)]
    assert collect_sorted_rows(target.read()) == [(0, 1, DAYS[0]), *rows[1:]]


def test_stale_index_catches_up_with_table(spark, tmp_path):
    table(spark, [(1, 0, DAYS[0]), (2, 0, DAYS[0])], DATED).write.parquet(
        str(tmp_path / "t"), partitionBy="day"
    )
    target = IndexedTable(spark, str(tmp_path / "t"), DATED, ["id"], partition_by="day")
    assert collect_sorted_rows(target.find([1])) == [(1, 0, DAYS[0])]
    target.upsert(table(spark, [(1, 1, DAYS[1])], DATED), ["id"])
    with stopping_at(KeyedTable, "append"):
        target.upsert(table(spark, [(1, 2, None)], DATED), ["id"])
    assert collect_sorted_rows(target.find([1])) == [(1, 2, None)]
    target.upsert(table(spark, [(1, 3, DAYS[2])], DATED), ["id"])
    assert collect_sorted_rows(target.read()) == [(1, 3, DAYS[2]), (2, 0, DAYS[0])]


def test_upsert_without_partition_changes_adds_no_index_entries(spark, tmp_path):
    target = IndexedTable(spark, str(tmp_path / "t"), DATED, ["id"], partition_by="day")
    target.append(table(spark, [(1, 5, DAYS[0]), (2, 5, None)], DATED))
    # The first source row has an older version than the target row, so its partition date is ignored.
    target.upsert(
        table(spark, [(1, 4, DAYS[1]), (2, 6, None)], DATED), ["id"], order=["version"]
    )
    assert target.index.read().count() == 2
    assert collect_sorted_rows(target.find([1, 2])) == [(1, 5, DAYS[0]), (2, 6, None)]


def test_change_feed_records_each_change_exactly_once(spark, tmp_path):
    feed = ChangeFeed(
        KeyedTable(spark, str(tmp_path / "t"), NUMBERED, ["id"]),
        compared=["n"],
        shown=["n"],
    )
    feed.merge(table(spark, [(1, None), (2, None)], NUMBERED), load_no=1)
    position = feed.position
    updates_df = table(spark, [(1, None), (2, 5), (3, None)], NUMBERED)
    with stopping_at(KeyedTable, "merge"):
        feed.merge(updates_df, load_no=2)
    assert feed.read(position).isEmpty()
    for _ in range(2):
        feed.merge(updates_df, load_no=2)
    assert collect_sorted_rows(feed.read(position).drop("merge_no")) == [
        (2, "update", ["n"], 5, None, 2),
        (3, "insert", None, None, None, 2),
    ]
    assert collect_sorted_rows(feed.table.read()) == collect_sorted_rows(updates_df)


def test_full_extract_rewrites_only_changed_bucket(spark, tmp_path):
    feed = ChangeFeed(
        KeyedTable(spark, str(tmp_path / "t"), NUMBERED, ["id"], rows_per_bucket=10),
        compared=["n"],
    )
    feed.merge(make_range_df(spark, 0, 195), load_no=1)
    feed.merge(spark.range(195).selectExpr("id", "int(id = 7) AS n"), load_no=2)
    assert (
        len(list(tmp_path.glob("t/key_bucket=*"))) == 20
        and len(list(tmp_path.glob("_t.replaced/*/*"))) == 1
    )
    assert collect_sorted_rows(feed.table.read()) == [
        (key, int(key == 7)) for key in range(195)
    ]
