from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tests.support import (
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
    table,
    write_lines,
)
from weirline.plans.flights import lakehouse, loads
from weirline.plans.flights.schemas import TABLE_SCHEMAS
from weirline.sources.landing import LandingFolder


def test_bulk_load_maps_columns_by_position_and_keeps_first_row_per_key(
    spark, tmp_path
):
    load = partial(
        loads.bulk_load,
        spark,
        "flight_logistics",
        **make_job_paths(tmp_path, "files", "database")
    )
    source_table = loads.get_source_table(
        spark, str(tmp_path / "database"), "flight_logistics"
    )
    write_lines(
        tmp_path / "files" / "1.csv",
        "any,names,will,do,here",
        '"F1","1.5",1,0,',
        "F1,2,0,0,0",
    )
    load()
    write_lines(tmp_path / "files" / "2.csv", "a,b,c,d,e", "F1,3,0,0,0", "F2,4,0,0,0")
    load()
    expected = [("F1", Decimal("1.5"), 1, 0, None), ("F2", Decimal(4), 0, 0, 0)]
    assert collect_sorted_rows(source_table.read()) == expected

    for bad_line in ("F4,much,0,0,0", ",1,0,0,0"):
        write_lines(tmp_path / "files" / "3.csv", "a,b,c,d,e", "F3,1,0,0,0", bad_line)
        with pytest.raises(Exception, match="MALFORMED_RECORD|no flight_id"):
            load()
        assert collect_sorted_rows(source_table.read()) == expected


def test_daily_extracts_are_merged_into_lake(spark, tmp_path):
    merge = partial(
        loads.merge_into_lake,
        spark,
        "flights",
        **make_job_paths(tmp_path, "landing", "lake", "archive")
    )

    def extract(day: int, *flights: tuple) -> None:
        rows = [
            {
                "flight_id": flight_id,
                "gate": gate,
                "created_at": datetime(2024, 6, created_day),
            }
            for flight_id, gate, created_day in flights
        ]
        source = {"flights": table(spark, rows, TABLE_SCHEMAS["flights"])}
        loads.extract_day(
            spark, "flights", date(2024, 6, day), source, str(tmp_path / "landing")
        )

    extract(1, ("F1", "A1", 1), ("F2", "", 1), ("F3", "C3", 2))
    merge()
    extract(2, ("F1", None, 2))
    with stopping_at(LandingFolder, "archive"):
        merge()
    merge()

    lake_df = (
        loads.get_lake_table(spark, str(tmp_path / "lake"), "flights")
        .read()
        .select("flight_id", "gate", "flight_date")
    )
    assert collect_sorted_rows(lake_df) == [
        ("F1", None, date(2024, 6, 2)),
        ("F2", "", date(2024, 6, 1)),
    ]
    assert list_relative_paths(tmp_path / "landing") == []


def test_table_without_date_column_is_extracted_in_full(spark, tmp_path):
    table_name = "passenger_experience"
    for count in (100, 120):
        source = {
            table_name: table(
                spark,
                [{"flight_id": "F1", "passenger_count": count}],
                TABLE_SCHEMAS[table_name],
            )
        }
        loads.extract_day(
            spark, table_name, date(1999, 1, 1), source, str(tmp_path / "landing")
        )
        loads.merge_into_lake(
            spark, table_name, **make_job_paths(tmp_path, "landing", "lake", "archive")
        )
    lake_df = loads.get_lake_table(spark, str(tmp_path / "lake"), table_name).read()
    assert collect_sorted_rows(lake_df.select("flight_id", "passenger_count")) == [
        ("F1", 120)
    ]


def test_interrupted_lakehouse_load_reports_same_counts_on_resume(spark, tmp_path):
    load = partial(
        lakehouse.load_lakehouse,
        spark,
        **make_job_paths(tmp_path, "landing", "lake", "archive")
    )

    def make_source(errors: dict[str, int | None]) -> dict:
        rows = {
            "flights": [
                {"flight_id": "F1", "created_at": datetime(2024, 6, 1)},
                {"flight_id": "undated"},
            ],
            "flight_logistics": [
                {"flight_id": key, "baggage_errors": count}
                for key, count in errors.items()
            ],
            "passenger_experience": [{"flight_id": "F9"}],
        }
        return {
            name: table(spark, rows[name], TABLE_SCHEMAS[name])
            for name in TABLE_SCHEMAS
        }

    load(make_source({"F1": None, "F2": 1}))
    updated_source = make_source({"F1": None, "F2": None, "F3": 300})
    day = date(2024, 6, 2)
    with stopping_at(LandingFolder, "archive"):
        load(updated_source, first_day=day)
    with pytest.raises(RuntimeError, match="stopped midway"):
        load(updated_source)
    assert collect_sorted_rows(load(updated_source, first_day=day)) == [
        ("flight_logistics", 3, 1, 1, 3),
        ("flights", 0, 0, 0, 1),
        ("passenger_experience", 1, 0, 0, 1),
    ]
    facts_df = lakehouse.flight_side_facts(spark, str(tmp_path / "lake")).where(
        "flight_id > 'F1'"
    )
    assert collect_sorted_rows(
        facts_df.select(
            "flight_id", "has_logistics", "baggage_errors", "has_experience"
        )
    ) == [
        ("F2", True, None, False),
        ("F3", True, 300, False),
        ("F9", False, None, True),
    ]
