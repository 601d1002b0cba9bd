import json
import os
import time
from datetime import date, datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import minute, raise_error

from tests.support import (
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
    unreadable,
    write_lines,
    write_parquet,
)
from weirline.plans.coverage import aggregates, capture, dashboard
from weirline.streaming import positions, windows
from weirline.streaming.runs import Pace, await_all, open_stream
from weirline.streaming.sinks import append_to_folder

COVERAGE_LOGS_SCHEMA = (
    "sequence_number bigint, arrived_at timestamp_ntz, payload string"
)
AREA = {
    "postal_code": "007",
    "operator": "Op",
    "provider": "gps/a",
    "status": "0",
    "satellites": "n/a",
}


@pytest.fixture
def send(spark, tmp_path):
    sequence_numbers = count(1)

    def write_readings(*readings: tuple[str, str]) -> None:
        payloads = [
            json.dumps(
                {
                    "hour": f"{event_time}:00",
                    "signal": value,
                    "precission": value,
                    **AREA,
                }
            )
            for event_time, value in readings
        ]
        rows = [
            (next(sequence_numbers), datetime(2023, 1, 1), payload)
            for payload in payloads
        ]
        write_parquet(
            tmp_path / "logs" / f"{rows[0][0]}.parquet", rows, COVERAGE_LOGS_SCHEMA
        )

    return write_readings


def test_open_windows_retain_state_across_restart(spark, tmp_path, send):
    for readings in (
        [("10:00", "2"), ("10:11", "9")],
        [("10:01", "3"), ("10:01", ""), ("10:12", "9")],
    ):
        send(*readings)
        await_all(
            aggregates.start_coverage(
                spark, **make_job_paths(tmp_path, "logs", "output", "checkpoint")
            )
        )

    window = datetime(2023, 1, 1, 10), datetime(2023, 1, 1, 10, 2), "10"
    assert collect_sorted_rows(
        dashboard.dashboard(spark, str(tmp_path / "output"))
    ) == [
        ("gps", *window, None, "gps/a", None, 2.5, None, None),
        ("signal", *window, "007", "Op", 3.0, None, None, None),
        ("status", *window, "007", "0", None, None, None, 3),
    ]
    assert (
        tmp_path / "output" / "signal" / "partition_hour=10" / "postal_code=007"
    ).is_dir()


def test_late_readings_for_closed_windows_are_dropped_and_reported(
    spark, tmp_path, send
):
    def run_batch(*event_times: str) -> int:
        send(*[(event_time, "1") for event_time in event_times])
        return await_all(
            aggregates.start_coverage(
                spark,
                **make_job_paths(tmp_path, "logs", "output", "checkpoint"),
                tables=["volume"],
            )
        )

    assert [
        run_batch("10:00", "10:30"),
        run_batch(*["10:01"] * 499, "10:19", "10:25", "10:36"),
    ] == [0, 500]
    volume_df = aggregates.read_coverage_table(
        spark, str(tmp_path / "output"), "volume"
    )
    assert collect_sorted_rows(
        volume_df.select(minute("window_start"), "reading_count")
    ) == [(0, 1), (24, 1)]


def test_late_event_count_is_logged_as_estimate_above_window_limit(
    spark, tmp_path, send, monkeypatch, caplog
):
    monkeypatch.setattr(windows, "_WINDOWS_COUNTED", 2)
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    for event_times in (["10:30"], ["10:01", "10:03", "10:05"]):
        send(*[(event_time, "1") for event_time in event_times])
        await_all(aggregates.start_coverage(spark, **paths, tables=["volume"]))
    assert "dropped an estimated 3 late events" in caplog.text


def test_average_of_extreme_readings_does_not_overflow(spark, tmp_path, send):
    max_value = "9" * 15
    send(
        ("10:00", max_value),
        *[("10:02", f"-{max_value}")] * 2000,
        ("10:04", "0.1"),
        ("10:04", "0.2"),
        ("11:00", "0"),
    )
    await_all(
        aggregates.start_coverage(
            spark,
            **make_job_paths(tmp_path, "logs", "output", "checkpoint"),
            tables=["signal"],
        )
    )
    signal_df = aggregates.read_coverage_table(
        spark, str(tmp_path / "output"), "signal"
    )
    assert collect_sorted_rows(signal_df.select("average_signal")) == [
        (-float(max_value),),
        (0.15,),
        (float(max_value),),
    ]


@pytest.mark.parametrize("backlog", [0, 3])
def test_start_at_latest_skips_backlog_once_without_reading_it(
    spark, tmp_path, send, backlog
):
    def run_capture() -> list[tuple]:
        paths = make_job_paths(tmp_path, "logs", "table", "checkpoint")
        await_all(
            [
                capture.start_capture(
                    spark, **paths, start_at="latest", pace=Pace(files_per_batch=1)
                )
            ]
        )
        return collect_sorted_rows(
            capture.captured_records(spark, paths["table"]).drop("payload")
        )

    (tmp_path / "logs").mkdir()
    for i in range(backlog):
        write_lines(
            tmp_path / "logs" / f"old-{i}.parquet", "made unreadable for the test"
        )
    assert run_capture() == []
    send(("06:00", "1"))
    send(("25:00", "1"))
    # Backdate the new files' modification times to before the backlog. The first file's event time is also older.
    for name in ("1.parquet", "2.parquet"):
        os.utime(tmp_path / "logs" / name, (0, time.time() - 3600))
    assert (
        run_capture()
        == run_capture()
        == [(1, 2, datetime(2023, 1, 1, 6)), (2, 2, None)]
    )
    assert len(list((tmp_path / "logs").iterdir())) == backlog + 2


def test_checkpoint_started_at_earliest_never_skips_records(spark, tmp_path, send):
    start_query = partial(
        capture.start_capture,
        spark,
        **make_job_paths(tmp_path, "logs", "table", "checkpoint"),
    )
    for position in ("earliest", "latest"):
        send(("10:00", "1"))
        await_all([start_query(start_at=position)])
    assert collect_sorted_rows(
        capture.captured_records(spark, str(tmp_path / "table")).select("run_no")
    ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="start position"):
        start_query(start_at="newest")


def test_windowed_aggregation_starts_at_latest_after_failed_first_start(
    spark, tmp_path, send
):
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    start_queries = partial(
        aggregates.start_coverage, spark, **paths, tables=["volume"], start_at="latest"
    )
    send(("10:00", "1"), ("13:00", "1"))
    with unreadable(tmp_path.glob("logs/*")):
        with stopping_at(positions, "open_stream"):
            start_queries()
        await_all(start_queries())
        send(("10:01", "1"), ("10:30", "1"))
        await_all(start_queries())
    assert collect_sorted_rows(
        aggregates.read_coverage_table(spark, paths["output"], "volume").select(
            "reading_count"
        )
    ) == [(1,)]


def test_query_failure_stops_other_active_queries(spark, tmp_path, send):
    send(("10:00", "1"))
    live_pace = Pace(live=True)
    healthy_queries = aggregates.start_coverage(
        spark,
        **make_job_paths(tmp_path, "logs", "output", "checkpoint"),
        tables=["gps"],
        pace=live_pace,
    )
    failing_df = open_stream(
        spark, str(tmp_path / "logs"), COVERAGE_LOGS_SCHEMA, live_pace, "parquet"
    ).select(raise_error("made to fail").cast("int").alias("never"))
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_all(
            [
                *healthy_queries,
                append_to_folder(
                    failing_df,
                    str(tmp_path / "none"),
                    str(tmp_path / "none-checkpoint"),
                    live_pace,
                ),
            ]
        )
    assert not healthy_queries[0].isActive


def test_state_partitions_apply_to_query_without_changing_session_config(
    spark, tmp_path, send
):
    send(("10:00", "1"))
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    await_all(
        aggregates.start_coverage(
            spark, **paths, tables=["volume"], pace=Pace(state_partitions=2)
        )
    )
    assert (
        len(list((tmp_path / "checkpoint" / "volume" / "state" / "0").glob("[0-9]*")))
        == 2
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_json_lines_use_configured_event_date(spark, tmp_path):
    write_lines(
        tmp_path / "logs" / "1.json", '{"hour": "02:30:00"}', '{"hour": "03:00:00"}'
    )
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    await_all(
        aggregates.start_coverage(
            spark, **paths, tables=["volume"], day=date(2024, 3, 10), log_format="text"
        )
    )
    volume_df = aggregates.read_coverage_table(spark, paths["output"], "volume")
    assert collect_sorted_rows(volume_df) == [
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 32), 1)
    ]


def test_aggregated_and_dropped_counts_reconcile_within_one_run(spark, tmp_path, send):
    for event_times in (
        ["10:00", "10:30"],
        ["10:01"] * 3 + ["10:50"],
        ["10:01"] * 7 + ["10:30"] * 5,
        ["10:31"] * 9,
    ):
        send(*[(event_time, "1") for event_time in event_times])
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    dropped_count = await_all(
        aggregates.start_coverage(
            spark, **paths, tables=["volume"], pace=Pace(files_per_batch=1)
        )
    )
    aggregated_count = (
        aggregates.read_coverage_table(spark, paths["output"], "volume")
        .agg(F.sum("reading_count"))
        .first()[0]
    )
    assert dropped_count > 0 and aggregated_count + dropped_count == 26


def test_each_partition_value_maps_to_distinct_directory(spark, tmp_path):
    providers = ["Telefónica", "x" * 100, "/" * 100, "y" * 300]
    readings = [{"hour": "02:00:00", "provider": name} for name in providers] + [
        {"hour": "03:00:00"}
    ]
    write_lines(tmp_path / "logs" / "1.json", *map(json.dumps, readings))
    paths = make_job_paths(tmp_path, "logs", "output", "checkpoint")
    await_all(
        aggregates.start_coverage(spark, **paths, tables=["gps"], log_format="text")
    )
    partition_values = {
        path.name.removeprefix("provider=")
        for path in tmp_path.glob("output/gps/*/provider=*")
    }
    assert len(partition_values) == 4 and set(providers[:2]) < partition_values
    gps_df = aggregates.read_coverage_table(spark, paths["output"], "gps")
    assert collect_sorted_rows(gps_df.select("provider")) == [
        (name,) for name in sorted(providers)
    ]
