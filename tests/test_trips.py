"""Tests for the trip jobs, restarting them between micro-batches. The malformed records are synthetic."""

import hashlib
import logging
import random
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest

from tests.support import (
    assert_same_rows,
    with_read_counter,
    connect_duckdb,
    encoded,
    sort_rows,
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    collect_scan_metrics,
    stopping_at,
    table,
    unreadable,
    write_parquet,
)
from weirline.plans.trips import duckdb_sql, fares, items, lookups, records, tracking
from weirline.session import overriding
from weirline.sources.snapshots import SnapshotStore
from weirline.sources.updates import UpdateTable
from weirline.streaming import sinks
from weirline.streaming.runs import await_all
from weirline.streaming.sinks import read_output


def start(trip: str, day: int = 1, **fields) -> tuple[str, dict]:
    return "trip_start", {
        "trip_id": trip,
        "estimated_fare_amount": "9",
        "pickup_datetime": f"2024-06-0{day} 08:00:00",
        **fields,
    }


def end(trip: str, **fields) -> tuple[str, dict]:
    return "trip_end", {"trip_id": trip, **fields}


def random_ids(num_ids: int) -> list[str]:
    return [hashlib.sha1(b"%d" % i).hexdigest() for i in range(num_ids)]


@pytest.fixture
def send(spark, tmp_path):
    sequence_numbers = count(1)

    def write_events(*events: tuple) -> None:
        rows = [
            (next(sequence_numbers), stream, datetime(2024, 6, 1), encoded(payload))
            for stream, payload in events
        ]
        write_parquet(
            tmp_path / "records" / f"{rows[0][0]}.parquet",
            rows,
            records.TRIP_RECORD_SCHEMA,
        )

    return write_events


def test_invalid_records_are_quarantined_once_and_counted(
    spark, tmp_path, send, caplog
):
    def run() -> None:
        await_all(
            [
                records.start_decoding(
                    spark,
                    **make_job_paths(
                        tmp_path, "records", "output", "rejects", "checkpoint"
                    ),
                )
            ]
        )

    send(start("a"), ("trip_end", "heartbeat"), end(""), end("a", tip_amount=None))
    # Fail after both writes, so the whole batch is replayed.
    with stopping_at(sinks.log, "info"):
        run()
    send(end("a"))
    with caplog.at_level(logging.INFO, "weirline"):
        run()

    assert collect_sorted_rows(
        read_output(spark, str(tmp_path / "output"), "sequence_number bigint")
    ) == [(1,), (5,)]
    rejects = collect_sorted_rows(
        read_output(
            spark,
            str(tmp_path / "rejects"),
            "sequence_number bigint, status string, data string",
        )
    )
    assert [row[1] for row in rejects] == ["undecodable", "no_trip_id", "bad_amount"]
    assert rejects[0][2] == encoded("heartbeat")
    assert "Batch 0: 1 records processed, 3 failed" in caplog.text


def test_latest_start_event_overwrites_entire_row(spark, tmp_path, send):
    for events in (
        [start("a", pickup_zone="Z1")],
        [start("a", day=2), start("a", estimated_fare_amount="n/a")],
    ):
        send(*events)
        await_all(
            [
                tracking.start_latest_starts(
                    spark,
                    **make_job_paths(
                        tmp_path, "records", "table", "rejects", "checkpoint"
                    ),
                )
            ]
        )
    starts_df = tracking.get_starts_table(spark, str(tmp_path / "table")).read()
    assert collect_sorted_rows(starts_df) == [
        ("a", "2024-06-02 08:00:00", None, Decimal(9), 2)
    ]


def test_trips_and_fares_handle_out_of_order_events(spark, tmp_path, send):
    def run() -> list[tuple]:
        await_all(
            [
                tracking.start_trip_tracking(
                    spark,
                    **make_job_paths(
                        tmp_path, "records", "table", "rejects", "checkpoint", "fares"
                    ),
                )
            ]
        )
        return collect_sorted_rows(
            fares.FareStore(spark, str(tmp_path / "fares")).snapshots.latest()
        )

    send(
        end("early", fare_amount="9.995", payment_type="card"),
        end("alone", fare_amount="1"),
        start("moved", day=3),
    )
    assert run() == [("2024-06-03", 0.0, 1, 0.0, 0.0, 0.0)]
    send(
        start("early"),
        start("open"),
        start("apart", day=5),
        end("moved", fare_amount=20, payment_type="cash"),
    )
    run()
    send(start("moved"), start("early"), end("early", payment_type=None))
    with stopping_at(UpdateTable, "append"):
        run()
    assert run() == [
        ("2024-06-01", 30.0, 3, 20.0, 0.0, 10.0),
        ("2024-06-05", 0.0, 1, 0.0, 0.0, 0.0),
    ]

    trips_df = tracking.get_started_trips(
        tracking.get_trips_table(spark, str(tmp_path / "table")).read()
    )
    assert collect_sorted_rows(
        trips_df.select("trip_id", "fare_amount", "payment_type", "has_end")
    ) == [
        ("apart", None, None, False),
        ("early", Decimal(10), None, True),
        ("moved", Decimal(20), "cash", True),
        ("open", None, None, False),
    ]


def test_daily_fares_can_exclude_incomplete_trips(spark):
    rows = [
        ("2024-06-01", Decimal(10), True),
        ("2024-06-01", None, False),
        (None, Decimal(5), True),
    ]
    trips_df = table(
        spark,
        rows,
        "pickup_datetime string, fare_amount decimal(18,2), has_end boolean",
    )
    assert collect_sorted_rows(tracking.daily_fares(trips_df, completed_only=True)) == [
        ("2024-06-01", 10.0, 1, 10.0, 10.0, 10.0)
    ]


@pytest.mark.parametrize("outputs", [["table"], ["table", "fares"]], ids="-".join)
def test_batch_does_not_scan_unaffected_history(spark, tmp_path, send, outputs):
    paths = make_job_paths(tmp_path, "records", "rejects", "checkpoint", *outputs)
    trip_ids = random_ids(20)
    send(start(trip_ids[0]), *[start(trip_id, day=2) for trip_id in trip_ids[1:]])
    await_all([tracking.start_trip_tracking(spark, **paths)])
    existing_files = [
        path for name in outputs for path in (tmp_path / name).rglob("*.parquet")
    ]
    with unreadable(
        path for path in existing_files if path.parent.name != "day=2024-06-01"
    ):
        send(end(trip_ids[0], fare_amount="3"))
        await_all([tracking.start_trip_tracking(spark, **paths)])
    trips_df = tracking.get_started_trips(
        tracking.get_trips_table(spark, paths["table"]).read()
    )
    assert collect_sorted_rows(trips_df.select("trip_id", "fare_amount").dropna()) == [
        (trip_ids[0], Decimal(3))
    ]
    if "fares" in outputs:
        snapshot_df = fares.FareStore(spark, paths["fares"]).snapshots.latest()
        assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
            tracking.daily_fares(trips_df)
        )


def test_state_store_lookups_stay_constant_as_history_grows(spark, tmp_path, send):
    def run(*events: tuple) -> tuple[int, int, int]:
        send(*events)
        query = fares.start_fare_changes(
            spark,
            **make_job_paths(tmp_path, "records", "fares", "rejects", "checkpoint"),
        )
        await_all([query])
        (state,) = query.lastProgress.stateOperators
        return (
            state.numRowsTotal,
            state.numRowsUpdated,
            state.customMetrics["rocksdbGetCount"],
        )

    trip_ids, state_metrics = random_ids(2000), []
    for new_trip_ids in (trip_ids[:200], trip_ids[200:]):
        run(*map(start, new_trip_ids))
        state_metrics.append(
            run(*[end(trip_id, fare_amount="5") for trip_id in new_trip_ids[:10]])
        )
    assert state_metrics == [
        (200, 10, state_metrics[0][2]),
        (2000, 10, state_metrics[0][2]),
    ]


def test_retractions_update_daily_fares_and_are_idempotent_on_replay(
    spark, tmp_path, send
):
    fare_store = fares.FareStore(spark, str(tmp_path / "fares"))

    def run() -> list[tuple]:
        await_all(
            [
                fares.start_fare_changes(
                    spark,
                    **make_job_paths(
                        tmp_path, "records", "fares", "rejects", "checkpoint"
                    ),
                )
            ]
        )
        return collect_sorted_rows(fare_store.snapshots.latest())

    send(
        end("a", fare_amount="50"),
        start("a"),
        start("b"),
        end("b", fare_amount="7"),
        start("c", pickup_datetime=""),
    )
    assert run() == [
        ("", 0.0, 1, 0.0, 0.0, 0.0),
        ("2024-06-01", 57.0, 2, 50.0, 7.0, 28.5),
    ]
    send(
        start("a", day=2),
        start("b"),
        end("b", tip_amount="1"),
        start("c", pickup_datetime=None),
    )
    # Fail after the batch has already been applied to the counts.
    with stopping_at(SnapshotStore, "write"):
        run()
    assert run() == [
        ("2024-06-01", 7.0, 1, 7.0, 7.0, 7.0),
        ("2024-06-02", 50.0, 1, 50.0, 50.0, 50.0),
    ]
    assert collect_sorted_rows(fare_store.changes()) == [
        (2, 1, "a", "2024-06-01", 50),
        (3, 1, "b", "2024-06-01", 0),
        (4, -1, "b", "2024-06-01", 0),
        (4, 1, "b", "2024-06-01", 7),
        (5, 1, "c", "", 0),
        (6, -1, "a", "2024-06-01", 50),
        (6, 1, "a", "2024-06-02", 50),
        (9, -1, "c", "", 0),
    ]


def test_fare_changes_match_reference_sql_with_hot_key_and_duplicates(
    spark, tmp_path, large_table_paths
):
    rng, rows = random.Random(1), []
    for sequence_number in range(1500):
        trip_id = rng.choice(["hot", *rng.sample(random_ids(150), 2)])
        candidate_events = (
            start(trip_id, rng.randint(1, 3)),
            start(trip_id, pickup_datetime=None),
            end(trip_id, fare_amount=sequence_number % 4),
        )
        stream, payload = rng.choice(
            [*candidate_events, end(trip_id), end(trip_id, fare_amount=None)]
        )
        rows.append((sequence_number, stream, datetime(2024, 6, 1), encoded(payload)))
    write_parquet(
        tmp_path / "tables" / "trip_records.parquet", rows, records.TRIP_RECORD_SCHEMA
    )
    paths = make_job_paths(tmp_path, "records", "fares", "rejects", "checkpoint")
    for sequence_number, batch_rows in enumerate([rows[:700], rows[600:] + rows[-5:]]):
        write_parquet(
            tmp_path / "records" / f"{sequence_number}.parquet",
            batch_rows,
            records.TRIP_RECORD_SCHEMA,
        )
        await_all([fares.start_fare_changes(spark, **paths)])
    fare_store = fares.FareStore(spark, paths["fares"])
    connection = connect_duckdb(str(tmp_path / "tables"))
    assert_same_rows(fare_store.changes(), connection.sql(duckdb_sql.FARE_CHANGES))
    assert_same_rows(
        fare_store.snapshots.latest(), connection.sql(duckdb_sql.DAILY_FARES)
    )


def test_trip_lookup_prunes_unrelated_files(spark, tmp_path, send):
    trip_ids = random_ids(4000)
    paths = make_job_paths(tmp_path, "records", "table")
    send(
        *map(start, trip_ids),
        start(trip_ids[0], day=2),
        start(trip_ids[0], estimated_fare_amount="n/a"),
        end("only-ended"),
    )
    lookups.store_trips(spark, **paths, rows_per_bucket=64)
    result_df = lookups.look_up_trips(
        spark,
        paths["table"],
        [trip_ids[0], trip_ids[0], trip_ids[1].upper(), "only-ended"],
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [
            (trip_ids[0], True, 4001, "2024-06-02 08:00:00", None, Decimal(9)),
            (trip_ids[1].upper(), False, None, None, None, None),
            ("only-ended", False, None, None, None, None),
        ]
    )
    files_scanned, _ = collect_scan_metrics(
        lookups.look_up_trips(spark, paths["table"], trip_ids[:10]), paths["table"]
    )
    assert (
        0
        < files_scanned
        <= 10
        < 60
        < len(list_relative_paths(tmp_path / "table", "*.parquet"))
    )
    all_trips_df = lookups.look_up_trips(
        spark, paths["table"], table(spark, zip(trip_ids), "trip_id string")
    )
    assert all_trips_df.where("is_found").count() == len(trip_ids)


def test_items_merge_arbitrary_fields_from_latest_start_and_all_end_events(
    spark, tmp_path, send
):
    paths = make_job_paths(tmp_path, "records", "table", "rejects", "checkpoint")
    send(
        end("a", rating=5, note="early"),
        end("alone", rating=1),
        start("a", forgotten="x"),
    )
    with stopping_at(sinks.log, "info"):
        await_all([items.start_trip_items(spark, **paths)])
    late_end_json = '{"trip_id": "a", "rating": null, "stops": [1.50, {"x": 2}], "paid": false, "paid": true}'
    send(start("a", day=2, note="overruled"), ("trip_end", late_end_json))
    await_all([items.start_trip_items(spark, **paths)])
    assert collect_sorted_rows(items.trip_items(spark, paths["table"])) == [
        ("a", "estimated_fare_amount", "9", 4),
        ("a", "note", "early", 1),
        ("a", "paid", "true", 5),
        ("a", "pickup_datetime", "2024-06-02 08:00:00", 4),
        ("a", "rating", None, 5),
        ("a", "stops", '[1.50,{"x":2}]', 5),
    ]


def test_fare_state_avoids_pandas_udfs_and_handles_repeated_corrections(
    spark, tmp_path, send, capsys
):
    paths = make_job_paths(tmp_path, "records", "fares", "rejects", "checkpoint")
    with overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        for base_fare in (1, 4, 7):
            send(
                start("a"),
                *[
                    end("a", fare_amount=base_fare + increment)
                    for increment in range(3)
                ],
            )
            await_all([query := fares.start_fare_changes(spark, **paths)])
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan
    changes_df = (
        fares.FareStore(spark, paths["fares"]).changes().select("weight", "fare")
    )
    assert collect_sorted_rows(changes_df) == [(-1, fare) for fare in range(9)] + [
        (1, fare) for fare in range(10)
    ]


def test_daily_fares_read_stored_changes_once(spark, tmp_path, send, monkeypatch):
    paths = make_job_paths(tmp_path, "records", "fares", "rejects", "checkpoint")
    read_counters = []

    def write_batch_with_read_counter(*args):
        df, read_counter = with_read_counter(sinks.write_batch(*args))
        read_counters.append(read_counter)
        return df

    def run(*events: tuple[str, dict]) -> list[tuple]:
        send(*events)
        await_all([fares.start_fare_changes(spark, **paths)])
        return collect_sorted_rows(
            fares.FareStore(spark, paths["fares"]).snapshots.latest()
        )

    monkeypatch.setattr(fares, "write_batch", write_batch_with_read_counter)
    invalid_date_events = [
        start("c", pickup_datetime="soon"),
        start("d", pickup_datetime=None),
    ]
    initial_snapshot = run(
        start("a"),
        start("a"),
        start("b"),
        end("b", fare_amount="7"),
        *invalid_date_events,
    )
    assert initial_snapshot == [
        ("2024-06-01", 7.0, 2, 7.0, 0.0, 3.5),
        ("soon", 0.0, 1, 0.0, 0.0, 0.0),
    ]
    # Run a batch whose changes cancel out, then a batch with no changes.
    assert run(start("a", day=2), start("a")) == run(start("b")) == initial_snapshot
    assert [read_counter.value for read_counter in read_counters] == [5, 4, 0]


def test_fare_batch_retains_payload_only_for_rejected_records(
    spark, tmp_path, send, monkeypatch
):
    paths = make_job_paths(tmp_path, "records", "fares", "rejects", "checkpoint")
    batches = []
    monkeypatch.setattr(
        fares.FareStore,
        "enter",
        lambda _, batch_df, batch_id: batches.append(batch_df.collect()),
    )
    invalid_events = [start(""), end("a", fare_amount=None)]
    send(start("a"), *invalid_events)
    await_all([fares.start_fare_changes(spark, **paths)])
    ((valid_row,),) = batches
    assert (
        valid_row.key == "a" and valid_row.data is None and "members" not in valid_row
    )
    assert collect_sorted_rows(
        read_output(spark, paths["rejects"], "status string, data string")
    ) == [
        ("bad_amount", encoded(invalid_events[1][1])),
        ("no_trip_id", encoded(invalid_events[0][1])),
    ]
