"""Tests for multiline CSV records, using Python's csv reader as the reference. All files and errors are synthetic."""

import csv
import io
import random
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import (
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
)
from weirline.functions.delimited import split_record
from weirline.plans.quality import intake
from weirline.session import overriding
from weirline.sources.files import list_files
from weirline.sources.landing import LandingFolder
from weirline.sources.line_files import read_lines


def write(directory, **contents: str) -> None:
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())


def read_multiline_records(spark, directory, max_partition_bytes: int):
    with overriding(
        spark, "spark.sql.files.maxPartitionBytes", str(max_partition_bytes)
    ):
        return read_lines(spark, list_files(spark, str(directory)), "multi_line")


def random_csv_text(rng: random.Random, line_ending: str) -> str:
    def random_field() -> str:
        quoted = "".join(
            rng.choices(
                ['""', ",", "\n", "\n", "\r\n", "\r", "é ", "\\"],
                k=rng.choice([0, 3, 9, 150]),
            )
        )
        return rng.choice([f'"{quoted}"', f'"{quoted}"', "", "plain", '5" disk'])

    return "".join(
        ",".join(random_field() for _ in range(rng.randint(2, 4))) + line_ending
        for _ in range(25)
    )


@pytest.mark.parametrize("block_bytes", [97, 1 << 20])
def test_records_and_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, block_bytes
):
    rng = random.Random(1)
    contents = {
        "a": random_csv_text(rng, "\n"),
        "b": random_csv_text(rng, "\r\n").removesuffix("\r\n"),
    }
    write(tmp_path, **contents)
    expected = []
    for name, text in contents.items():
        reader = csv.reader(io.StringIO(text, newline="\n"))
        start_line = 1
        for fields in reader:
            expected.append((f"{name}.csv", start_line, fields))
            start_line = reader.line_num + 1
    records_df = read_multiline_records(spark, tmp_path, block_bytes)
    assert (
        collect_sorted_rows(records_df.withColumn("line", split_record(col("line"))))
        == expected
    )


def test_unterminated_quote_yields_one_record_with_null_text(spark, tmp_path):
    write(tmp_path, a='h,i\n"x\ny",1\n2,"open\n' + "3,more\n" * 50, b='"')
    expected = [
        ("a.csv", 1, "h,i"),
        ("a.csv", 2, '"x\ny",1'),
        ("a.csv", 4, None),
        ("b.csv", 1, None),
    ]
    assert collect_sorted_rows(read_multiline_records(spark, tmp_path, 64)) == expected


def test_file_load_is_all_or_nothing_and_corrected_file_clears_its_errors(
    spark, tmp_path
):
    required_columns = {"id": "integer", "status": "text", "seen at": "time"}
    paths = make_job_paths(tmp_path, "landing", "ready", "table", "faults")
    load = partial(
        intake.load_csv_files,
        spark,
        list(required_columns),
        list(required_columns.values()),
        **paths,
    )
    header = "id,status,seen at\n"
    error_table = intake.get_error_table(spark, paths["faults"])
    write(
        tmp_path / "landing",
        good='﻿seen at,"un\nused",status,id\n2024-06-01,," a ""b""\r\n\\",1\n,,"",2\n',
        faulty=f'{header}3,"two\nlines",\n,no id,\n4,"x\n",,extra\n5,"never closed,\n6,,\n',
        narrow="id\n7\n",
    )
    with stopping_at(LandingFolder, "archive"):
        load()
    assert load() == 1 and list_relative_paths(tmp_path / "ready") == ["good.csv"]
    assert collect_sorted_rows(error_table.read().drop("line")) == [
        ("faulty.csv", 4, "bad"),
        ("faulty.csv", 5, "ragged"),
        ("faulty.csv", 7, "ragged"),
        ("narrow.csv", 1, "missing_columns"),
    ]

    write(tmp_path / "landing", faulty=f"{header}3,mended,\n")
    assert load() == 1 and list_relative_paths(tmp_path / "landing") == ["narrow.csv"]
    assert collect_sorted_rows(error_table.read().select("file_path")) == [
        ("narrow.csv",)
    ]
    assert collect_sorted_rows(
        intake.get_loaded_table(spark, paths["table"], required_columns).read()
    ) == [
        (1, ' a "b"\r\n\\', datetime(2024, 6, 1), "good.csv", 3),
        (2, None, None, "good.csv", 5),
        (3, "mended", None, "faulty.csv", 2),
    ]
