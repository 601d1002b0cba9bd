"""Tests for table metadata and its consistency after interrupted writes."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, stopping_at
from weirline.sources import notes, tables
from weirline.sources.files import write_note
from weirline.sources.notes import DurableJsonStore
from weirline.sources.scratch import ScratchFolder
from weirline.sources.tables import ParquetTable


@pytest.mark.parametrize("written", [0, 1, -1])
def test_truncated_write_preserves_previous_metadata(
    spark, tmp_path, monkeypatch, written
):
    store = DurableJsonStore(spark, str(tmp_path / "note"))
    expected = {}
    for updates in [{"a": 1}, {"b": [None]}, {"a": 3}]:
        with monkeypatch.context() as patch:
            patch.setattr(
                notes,
                "write_note",
                lambda session, path, text: write_note(session, path, text[:written]),
            )
            store.update({"a": "lost"})
            store.update({"b": "lost"})
        assert store.read() == expected
        store.update(updates)
        expected |= updates
        assert store.read() == expected


@pytest.mark.parametrize(
    "stop, ids",
    [((notes, "write_note"), 2), ((tables, "move"), 6), ((ScratchFolder, "remove"), 6)],
)
def test_metrics_are_committed_atomically_with_rows(spark, tmp_path, stop, ids):
    def overwrite_partitions(row_count: int, partitions: list[int]) -> None:
        target_table.replace_partitions(
            spark.range(row_count).selectExpr("id", "id % 2 AS part"),
            partitions,
            last=F.max("id"),
        )

    target_table = ParquetTable(
        spark, str(tmp_path / "t"), "id bigint, part int", partition_by="part"
    )
    expected = [(i, i % 2) for i in range(ids)]
    overwrite_partitions(2, [0, 1])
    with stopping_at(*stop):
        overwrite_partitions(6, [0, 1])
    assert (
        collect_sorted_rows(target_table.read()) == expected
        and target_table.recall("last") == ids - 1
    )

    overwrite_partitions(0, [])
    target_table.remember(other=True)
    assert (
        collect_sorted_rows(spark.read.parquet(target_table.path)) == expected
        and target_table.recall("last") == ids - 1
    )
