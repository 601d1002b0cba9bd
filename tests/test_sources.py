import json
import os
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.rough import EDGE_CASE_TEXTS
from tests.support import (
    sort_rows,
    list_relative_paths,
    collect_sorted_rows,
    table,
    write_lines,
)
from weirline.operators.merge import keep_latest, latest_per_key
from weirline.plans.quality.tables import inspect_csv
from weirline.session import run_concurrently
from weirline.sources import csv_files, landing, tables, updates
from weirline.sources.csv_files import CsvFiles, write_csv
from weirline.sources.files import list_files, move, move_files, write_note
from weirline.sources.indexed import IndexedTable
from weirline.sources.line_files import read_lines
from weirline.sources.registry import read_dataset
from weirline.sources.scratch import (
    materialise,
    materialise_result,
    allocate_scratch_folder,
    scratch_scope,
)
from weirline.sources.snapshots import SnapshotStore
from weirline.sources.tables import ParquetTable

VALUES_SCHEMA = (
    "id int, text string, amount decimal(10,7), at timestamp_ntz, flag boolean"
)
EDGE_CASE_ROWS = [
    (i, text, Decimal("-0.0000001"), datetime(2024, 3, 10, 2, 30, 0, i), i % 2 == 0)
    for i, text in enumerate([*EDGE_CASE_TEXTS, "x" * 20_000])
] + [(None, None, None, None, None)]
DAYS = [date(2024, 6, day) for day in (1, 2, 3)]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    write_csv(table(spark, EDGE_CASE_ROWS, VALUES_SCHEMA), str(tmp_path / "out"))
    files = CsvFiles.at(spark, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(files.read_by_position(VALUES_SCHEMA))
        == collect_sorted_rows(files.read_by_name(VALUES_SCHEMA))
        == sort_rows(EDGE_CASE_ROWS)
    )


def test_columns_are_matched_by_name(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "id,name", "1,one")
    write_lines(
        tmp_path / "deep [er]" / "b *.csv",
        '\ufeffname,"extra",id,name\r',
        "two,x,2,ignored\r",
    )
    write_lines(tmp_path / "c.csv", "id,NAME", "three,3")
    write_lines(tmp_path / "d.csv.tmp", "id,name", "4,four")
    write_lines(tmp_path / "empty.csv")
    files = CsvFiles.at(spark, str(tmp_path))
    assert collect_sorted_rows(files.read_by_name("id int, name string")) == [
        (None, None),
        (1, "one"),
        (2, "two"),
    ]
    assert list(files.missing_columns(["id", "name"]).values()) == [["name"]]


def test_latest_file_is_selected_by_modification_time(spark, tmp_path):
    for name, mtime in {"a": 300, "b": 100}.items():
        write_lines(tmp_path / f"{name}.csv", "name", name)
        os.utime(tmp_path / f"{name}.csv", (mtime, mtime))
    assert collect_sorted_rows(
        CsvFiles.at(spark, str(tmp_path)).latest().read_inferred()
    ) == [("a",)]


@pytest.mark.parametrize("filling", [0, 999])
def test_record_parsing_is_independent_of_file_size(
    spark, tmp_path, tiny_splits, filling
):
    write_lines(
        tmp_path / "a.csv",
        "id,a,b,c",
        '-1,5" disk,"line one\nline two",7" tray',
        *["0,a,b,c"] * filling,
    )
    rows = collect_sorted_rows(
        CsvFiles.at(spark, str(tmp_path)).read_by_name(
            "id int, a string, b string, c string"
        )
    )
    assert rows == [
        (-1, '5" disk', "line one\nline two", '7" tray'),
        *[(0, "a", "b", "c")] * filling,
    ]


def test_large_file_is_split_across_partitions_in_single_line_mode(
    spark, tmp_path, tiny_splits
):
    write_lines(
        tmp_path / "big.csv", "id,name", *[f'{i},"a ""b"""' for i in range(1000)]
    )
    df = CsvFiles.at(spark, str(tmp_path), "single_line").read_by_name(
        "id int, name string"
    )
    assert df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(df) == [(i, 'a "b"') for i in range(1000)]


def test_types_are_inferred_from_text_format_across_different_headers(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        "big,unit,nan,a.b,at,flag,none",
        f"{10**19},1d,NaN,1,2024-06-01,true,",
    )
    write_lines(tmp_path / "b.csv", "a.b,big,unit", "2.5e1,-1,2f", ',"",')
    assert [
        row[2:]
        for row in sorted(
            collect_sorted_rows(inspect_csv(spark, str(tmp_path))),
            key=lambda row: row[1],
        )
    ] == [
        *[("integer", 2), ("text", 2), ("text", 1), ("number", 2)],
        *[("time", 1), ("boolean", 1), ("text", 0)],
    ]
    typed_rows = collect_sorted_rows(CsvFiles.at(spark, str(tmp_path)).read_inferred())
    assert typed_rows[-1] == (
        10**19,
        "1d",
        "NaN",
        1.0,
        datetime(2024, 6, 1),
        True,
        None,
    )


def test_headers_of_many_small_files_are_read_on_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "FEW_FILES", 2)
    monkeypatch.delattr(csv_files, "read_first_line")
    for i, header in enumerate(["a,b", "\ufeffa,b\r", "b,a"]):
        write_lines(tmp_path / "né 100%+" / f"{i}.csv", header, "1,2")
    files_by_header = CsvFiles.at(spark, str(tmp_path)).by_header
    assert {header: len(files) for header, files in files_by_header.items()} == {
        ("a", "b"): 2,
        ("b", "a"): 1,
    }


def test_line_numbers_are_stable_when_split_size_changes_between_passes(
    spark, tmp_path, tiny_splits, monkeypatch
):
    def materialise_then_change_split_size(df):
        materialised_df = materialise(df)
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(split_sizes))
        return materialised_df

    split_sizes = count(3000, 700)
    monkeypatch.setattr(
        "weirline.sources.line_files.materialise", materialise_then_change_split_size
    )
    files = {
        "a/long 100%+.csv": [f"line {i}" for i in range(1500)],
        "b.csv": ["head", "", "tail"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in box" / name, *lines)
    expected = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(
            read_lines(spark, list_files(spark, str(tmp_path / "in box")))
        )
        == expected
    )


def test_interrupted_archiving_resumes_before_listing_pending_files(
    spark, tmp_path, monkeypatch
):
    def move_first_file_then_fail(session, files, target):
        move_files(session, files[:1], target)
        raise OSError("stopped")

    for name in ("a.csv", "b.csv"):
        write_lines(tmp_path / "in" / name, "id")
    folder = landing.LandingFolder(
        spark, str(tmp_path / "in"), str(tmp_path / "archive")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(landing, "move_files", move_first_file_then_fail)
        folder.archive(folder.waiting_files())

    write_lines(tmp_path / "in" / "a.csv", "id", "1")
    pending_files = folder.waiting_files()
    assert [file.name for file in pending_files] == ["a.csv"]
    folder.archive(pending_files)
    assert list_relative_paths(tmp_path / "archive") == ["a.csv", "a~1.csv", "b.csv"]


def test_rejects_archive_inside_landing_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside"):
        landing.LandingFolder(spark, str(tmp_path), str(tmp_path / "done"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "id int, version int, day date"
    target_table = IndexedTable(
        spark, str(tmp_path / "t"), schema, ["id"], partition_by="day"
    )
    merge = partial(
        target_table.merge, keys=["id"], combine=partial(keep_latest, order=["version"])
    )
    merge(
        table(
            spark,
            [(1, 1, DAYS[0]), (2, 5, DAYS[1]), (3, 1, None), (4, 1, DAYS[2])],
            schema,
        )
    )
    unaffected_files = list_relative_paths(
        tmp_path / "t" / "day=2024-06-03", "*.parquet"
    )

    # Two rows move out of their partitions, emptying them. The third update is stale and must not repopulate one.
    for _ in range(2):
        merge(table(spark, [(1, 2, DAYS[1]), (3, 2, DAYS[1]), (2, 4, DAYS[0])], schema))
        assert collect_sorted_rows(target_table.read()) == [
            (1, 2, DAYS[1]),
            (2, 5, DAYS[1]),
            (3, 2, DAYS[1]),
            (4, 1, DAYS[2]),
        ]
    assert (
        list_relative_paths(tmp_path / "t" / "day=2024-06-03", "*.parquet")
        == unaffected_files
    )
    assert spark.read.parquet(target_table.path).count() == 4


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path, request):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    request.addfinalizer(
        partial(spark.conf.unset, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    df = spark.range(200_000, numPartitions=8).withColumn("day", lit(DAYS[0]))
    ParquetTable(
        spark, str(tmp_path / "t"), "id bigint, day date", partition_by="day"
    ).append(df)
    assert len(list_relative_paths(tmp_path / "t" / "day=2024-06-01", "*.parquet")) >= 4


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_merge_leaves_table_unchanged(spark, tmp_path, partition_by):
    target_table = ParquetTable(
        spark, str(tmp_path / "t"), "id int, day date", partition_by=partition_by
    )
    df = table(spark, [(1, DAYS[0])], "id int, day date")
    target_table.merge(df, ["id"])
    with pytest.raises(Exception, match="task died"):
        target_table.merge(
            df,
            ["id"],
            lambda target_df, *_: target_df.withColumn("id", raise_error("task died")),
        )
    assert collect_sorted_rows(target_table.read()) == [(1, DAYS[0])]


@pytest.mark.parametrize("partition_by", [None, "day"])
@pytest.mark.parametrize("next_write", ["merge", "insert_missing"])
def test_table_recovers_from_failure_during_file_replacement(
    spark, tmp_path, monkeypatch, partition_by, next_write
):
    def write_marker_then_truncate_and_fail(session, location, text):
        write_note(session, location, text)
        truncated_path = (
            tmp_path / "t" / "day=2024-06-01" if partition_by else tmp_path / "t"
        )
        table(spark, [], "id int").write.parquet(str(truncated_path), mode="overwrite")
        raise OSError("stopped")

    schema = "id int, day date"
    rows = [(1, DAYS[0]), (2, DAYS[1]), (3, DAYS[0]), (4, DAYS[2])]
    target_table = ParquetTable(
        spark, str(tmp_path / "t"), schema, partition_by=partition_by
    )
    target_table.merge(table(spark, rows[:2], schema), ["id"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "weirline.sources.notes.write_note", write_marker_then_truncate_and_fail
        )
        target_table.merge(table(spark, rows[2:3], schema), ["id"])

    assert collect_sorted_rows(target_table.read()) == rows[:3]
    getattr(target_table, next_write)(table(spark, rows[3:], schema), ["id"])
    assert (
        collect_sorted_rows(spark.read.parquet(target_table.path))
        == collect_sorted_rows(target_table.read())
        == rows
    )


@pytest.mark.parametrize("moves_done", [1, 2, 3])
def test_recovery_moves_staged_files_without_rewriting_them(
    spark, tmp_path, monkeypatch, moves_done
):
    def move_until_failure(*args):
        if next(move_counter) == moves_done:
            raise OSError("stopped")
        move(*args)

    schema, move_counter = "id int, day date", count()
    target_table = ParquetTable(spark, str(tmp_path / "t"), schema, partition_by="day")
    rows = [(1, DAYS[0]), (2, DAYS[1]), (3, DAYS[0]), (4, DAYS[1])]
    target_table.merge(table(spark, rows[:2], schema), ["id"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "move", move_until_failure)
        target_table.merge(table(spark, rows[2:], schema), ["id"])
    written_files = {path.name for path in tmp_path.rglob("*.parquet")}
    assert collect_sorted_rows(target_table.read()) == rows
    assert target_table.last_partition() == "2024-06-02"
    assert collect_sorted_rows(spark.read.parquet(target_table.path)) == rows
    assert {path.name for path in tmp_path.rglob("*.parquet")} == written_files


def test_tiered_compaction_preserves_resolved_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "FAN_IN", 2)
    deduplicate = partial(latest_per_key, keys=["id"], order=["version"])
    update_table = updates.UpdateTable(
        spark, str(tmp_path), "id int, version int", deduplicate
    )
    for version in (1, 5, 3, 5, 2):
        update_table.append(
            table(spark, [(0, version), (version, 0)], "id int, version int")
        )
    assert collect_sorted_rows(update_table.read()) == [
        (0, 5),
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 0),
    ]
    assert {Path(file).parent.name for file in update_table.updates().inputFiles()} == {
        "updates-0-3",
        "updates-4-4",
    }


def test_read_dataset_applies_registry_schema_and_skips_incomplete_rows(
    spark, tmp_path
):
    columns = [
        {"column_name": "name", "column_position": 2},
        {"column_name": "id", "column_position": 1, "data_type": "int"},
    ]
    write_lines(
        tmp_path / "schemas.json",
        json.dumps({"things": columns, "absent": columns}, indent=1),
    )
    write_lines(tmp_path / "things" / "part-00000", '1,"a,b"', "2", "3,")
    write_lines(tmp_path / "things" / "notes", "4,d")
    read = partial(
        read_dataset, spark, str(tmp_path), registry=str(tmp_path / "schemas.json")
    )
    assert collect_sorted_rows(read("things")) == [(1, "a,b"), (3, None)]
    assert read("things").select("id").count() == 2
    with pytest.raises(FileNotFoundError):
        read("absent")


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), "fares", "n int")
    assert snapshots.latest() is None
    for version in (1, 2):
        snapshots.write(table(spark, [(version,)], "n int"))
    write_lines(tmp_path / "fares_9999" / "part-0.json", '{"n": 3}')
    assert collect_sorted_rows(snapshots.latest()) == [(2,)]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert allocate_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def list_scratch_folders() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("weirline/*"))

    outer_df = materialise(spark.range(3))
    initial_folders = list_scratch_folders()
    with scratch_scope():
        run_concurrently(spark, [partial(materialise, spark.range(3))] * 2)
        assert len(list_scratch_folders() - initial_folders) == 2
    assert list_scratch_folders() == initial_folders and outer_df.count() == 3
    assert (
        materialise_result(spark, lambda: materialise(outer_df).union(outer_df)).count()
        == 6
    )
    assert len(list_scratch_folders() - initial_folders) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(cluster_session, "x")
