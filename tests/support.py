"""Helpers for comparing DataFrames and building small test inputs."""

import base64
import json
import math
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from weirline.sources.catalog import as_struct


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected, estimated: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows match a DuckDB result, ignoring row order.

    Floats are compared with a tolerance of 1e-9. Approximate counts in the ``estimated`` columns
    may differ by 25% or by 5, whichever is larger.
    """
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = pa.table(expected)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows where {len(expected_table)} were expected"

    approx_columns = [
        field.name
        for field in actual_table.schema
        if pa.types.is_floating(field.type) or field.name in estimated
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            actual_table.column_names, key=lambda name: name in approx_columns
        )
    ]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if actual_table[name].equals(expected_table[name]):
            continue
        tolerance = (
            {"rel_tol": 0.25, "abs_tol": 5}
            if name in estimated
            else {"rel_tol": 1e-9, "abs_tol": 1e-9}
        )
        for i, (left, right) in enumerate(
            zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
        ):
            if name in approx_columns and None not in (left, right):
                is_match = math.isclose(left, right, **tolerance) or (
                    math.isnan(left) and math.isnan(right)
                )
            else:
                is_match = left == right
            assert (
                is_match
            ), f"{name}: got {actual_table.slice(i, 1).to_pylist()}, expected {expected_table.slice(i, 1).to_pylist()}"


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct_type = as_struct(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def table(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), as_struct(schema))


def write_parquet(path: Path, rows: Iterable[tuple | dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_relative_paths(base_dir: Path, pattern: str = "*.csv") -> list[str]:
    return sorted(str(path.relative_to(base_dir)) for path in base_dir.rglob(pattern))


def encoded(payload: dict | str) -> str:
    """Base64-encode a stream record payload. Dicts are serialized to JSON; strings are used as is."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return base64.b64encode(text.encode()).decode()


def make_job_paths(base_dir: Path, *names: str) -> dict[str, str]:
    """Map each name to a path under ``base_dir``, for use as a job's keyword arguments."""
    return {name: str(base_dir / name) for name in names}


def collect_scan_metrics(df: DataFrame, directory: str) -> tuple[int, int]:
    """Run the query and return the file count and output row count of its Parquet scans under ``directory``."""

    def find_scans(node) -> Iterator:
        if node.nodeName().startswith("Scan parquet"):
            yield from (
                [node]
                if directory in node.relation().location().rootPaths().head().toString()
                else []
            )
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from find_scans(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_scans(node.plan())
        for i in range(node.children().size()):
            yield from find_scans(node.children().apply(i))

    df.collect()
    metrics = [
        scan.metrics() for scan in find_scans(df._jdf.queryExecution().executedPlan())
    ]
    return tuple(
        sum(scan.apply(name).value() for scan in metrics)
        for name in ("numFiles", "numOutputRows")
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting the rows that later jobs read from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read(row: Row) -> Row:
        read_counter.add(1)
        return row

    return df.rdd.map(count_read).toDF(df.schema), read_counter


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the block so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made unreadable for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@contextmanager
def stopping_at(owner, name: str) -> Iterator[None]:
    """Patch the named function to raise instead of running, and assert that the block fails with that error."""
    with patch.object(
        owner, name, side_effect=RuntimeError("stopped here")
    ), pytest.raises(Exception, match="stopped here"):
        yield


@contextmanager
def stopping_after(owner, name: str) -> Iterator[None]:
    """Patch the named function to raise after it completes, and assert that the block fails with that error."""
    original_func = getattr(owner, name)

    def call_then_raise(*args, **kwargs):
        original_func(*args, **kwargs)
        raise RuntimeError("stopped here")

    with patch.object(owner, name, call_then_raise), pytest.raises(
        Exception, match="stopped here"
    ):
        yield
