import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    list_relative_paths,
    make_job_paths,
    collect_sorted_rows,
    stopping_at,
    table,
    write_lines,
)
from weirline.plans.music import ingest, kpis, live, tracks
from weirline.plans.music.schemas import LISTENERS_SCHEMA, LISTENS_SCHEMA, SONGS_SCHEMA
from weirline.session import overriding
from weirline.sources.catalog import as_struct
from weirline.sources.csv_files import CsvFiles
from weirline.sources.landing import LandingFolder
from weirline.streaming.runs import await_all
from weirline.streaming.sinks import read_output

HEADER = "user_id,track_id,listen_time"
FIRST, SECOND = date(2024, 6, 1), date(2024, 6, 2)
CATALOGUE = [
    {
        "track_id": "a",
        "artists": "Ann",
        "album_name": "A",
        "track_genre": "pop",
        "duration_ms": 1000,
    },
    {
        "track_id": "b",
        "artists": "Bo",
        "album_name": "B",
        "track_genre": "pop",
        "duration_ms": 3000,
    },
]


@pytest.fixture
def folder(spark, tmp_path):
    """Return a directory with CSV files for the song catalogue and one synthetic listener."""
    columns = as_struct(SONGS_SCHEMA).names
    song_lines = [
        ",".join(str(song.get(column, "")) for column in columns) for song in CATALOGUE
    ]
    write_lines(tmp_path / "songs" / "songs.csv", ",".join(columns), *song_lines)
    write_lines(
        tmp_path / "listeners" / "users.csv",
        ",".join(as_struct(LISTENERS_SCHEMA).names),
        "1,Kim,30,Nowhere,2020-01-01",
    )
    return tmp_path


def test_genre_kpis_count_unknown_tracks_in_daily_total_and_break_ties_by_lowest_track_id(
    spark,
):
    listens_df = table(
        spark,
        [(1, track, "2024-06-01 10:00:00") for track in "bbaa?"] + [(1, "b", "soon")],
        LISTENS_SCHEMA,
    )
    assert collect_sorted_rows(
        kpis.genre_kpis(listens_df, table(spark, CATALOGUE, SONGS_SCHEMA))
    ) == [(FIRST, "pop", 4, 0.8, 2.0, "a")]


def test_hourly_kpis_compute_age_bands_and_sessions(spark):
    ages = [0, 12, 25, 26, 100, 101]
    listeners_df = table(
        spark,
        [{"user_id": user, "user_age": age} for user, age in enumerate(ages)],
        LISTENERS_SCHEMA,
    )
    plays = [("a", "00"), ("b", "00"), ("b", "30")]
    listens = [
        (user, track, f"2024-06-01 0{user}:{minute}:00")
        for user in range(len(ages))
        for track, minute in plays
    ]
    hourly_rows = collect_sorted_rows(
        kpis.hourly_kpis(
            table(spark, listens, LISTENS_SCHEMA),
            table(spark, CATALOGUE, SONGS_SCHEMA),
            listeners_df,
        )
    )
    assert [row[-1] for row in hourly_rows] == [
        None,
        "18-25",
        "18-25",
        "26-35",
        "66+",
        None,
    ]
    assert hourly_rows[1] == (FIRST, 1, 1, 2, "Bo", 2.0, 2 / 3, "18-25")


def test_late_file_recomputes_kpis_for_its_date_from_all_listens(spark, folder):
    publish = partial(
        kpis.publish_kpis,
        spark,
        **make_job_paths(folder, "listens", "songs", "listeners", "output", "archive"),
    )
    write_lines(
        folder / "listens" / "1.csv",
        HEADER,
        "1,a,2024-06-01 10:00:00",
        "1,a,2024-06-02 10:00:00",
    )
    assert publish()
    write_lines(
        folder / "listens" / "2.csv",
        "listen_time,track_id,user_id",
        *["2024-06-01 10:05:00,b,1"] * 2,
    )
    with stopping_at(LandingFolder, "archive"):
        publish()
    assert publish()
    assert not publish()

    genre_df, hourly_df = (
        kpis.get_kpi_table(spark, str(folder / "output"), name).read()
        for name in ("genre", "hourly")
    )
    assert collect_sorted_rows(
        genre_df.select("listen_date", "listen_count", "most_popular_track_id")
    ) == [
        (FIRST, 3, "b"),
        (SECOND, 1, "a"),
    ]
    assert collect_sorted_rows(hourly_df.select("listen_date", "top_artist")) == [
        (FIRST, "Bo"),
        (SECOND, "Ann"),
    ]
    assert list_relative_paths(folder / "archive") == ["1.csv", "2.csv"]


def test_missing_column_prevents_publishing(spark, folder):
    write_lines(folder / "listens" / "1.csv", HEADER, "1,a,2024-06-01 10:00:00")
    write_lines(folder / "listeners" / "more.csv", "user_id", "2")
    assert not kpis.publish_kpis(
        spark,
        **make_job_paths(folder, "listens", "songs", "listeners", "output", "archive"),
    )
    assert not (folder / "output").exists()
    assert list_relative_paths(folder / "listens") == ["1.csv"]


def test_each_file_delivery_is_ingested_exactly_once(spark, tmp_path):
    run_ingest = partial(
        ingest.ingest_listens,
        spark,
        **make_job_paths(tmp_path, "landing", "raw", "archive"),
    )
    repeated_lines = ["1,a,2024-06-01 10:00:00"] * 2 + [",,never"]
    write_lines(tmp_path / "landing" / "today.csv", HEADER, *repeated_lines)
    with stopping_at(LandingFolder, "archive"):
        run_ingest()
    write_lines(tmp_path / "landing" / "other.csv", HEADER, *repeated_lines)
    assert (run_ingest(), run_ingest()) == (2, 0)
    write_lines(tmp_path / "landing" / "other.csv", HEADER, *repeated_lines)
    write_lines(tmp_path / "landing" / "today.csv", HEADER, "1,b,2024-06-01 11:00:00")
    assert run_ingest() == 2

    raw_df = ingest.raw_listens(spark, str(tmp_path / "raw")).read()
    assert collect_sorted_rows(raw_df.groupBy("listen_date", "track_id").count()) == [
        (None, None, 2),
        (FIRST, "a", 4),
        (FIRST, "b", 1),
    ]


def test_track_report_is_published_and_upserted(spark, folder):
    publish = partial(
        tracks.publish_top_tracks,
        spark,
        **make_job_paths(folder, "listens", "songs", "report", "archive"),
    )
    load = partial(
        tracks.load_track_report,
        spark,
        **make_job_paths(folder, "report", "table", "skipped"),
    )
    metrics_table = tracks.get_track_metrics_table(spark, str(folder / "table"))
    write_lines(folder / "listens" / "0.csv", HEADER)
    assert not publish()
    write_lines(
        folder / "listens" / "1.csv",
        HEADER,
        "1,a,1970-01-01 00:00:10",
        "2,a,1970-01-01 00:00:20",
    )
    assert publish() and not publish()
    assert load() == 0
    assert collect_sorted_rows(metrics_table.read()) == [
        ("a", date(1970, 1, 1), 2, 2, 30, 15.0, None, None)
    ]

    metrics_table.merge(
        metrics_table.read().withColumn("note", lit("seen")), tracks.TRACK_DAY_KEY
    )
    header = ",".join([*tracks.TRACK_DAY_KEY, *tracks.METRICS])
    write_lines(
        folder / "report" / "more.csv",
        header,
        "a,1970-01-01,3,2,60,20",
        "b,1970-01-01,1,n/a,5,5",
    )
    assert load() == load() == 1
    assert collect_sorted_rows(metrics_table.read()) == [
        ("a", date(1970, 1, 1), 3, 2, 60, 20.0, "seen", None)
    ]
    assert collect_sorted_rows(
        CsvFiles.at(spark, str(folder / "skipped")).read_by_name("unique_users string")
    ) == [("n/a",)]


def test_track_workflow_waits_for_all_inputs_and_archives_only_after_load(
    spark, folder
):
    paths = make_job_paths(
        folder, "listens", "songs", "listeners", "report", "table", "archive"
    )
    run_workflow = partial(tracks.run_track_workflow, spark, **paths)
    write_lines(
        folder / "listens" / "1.csv",
        HEADER,
        *["1,a,2024-06-01 10:00:00"] * 2,
        "1,b,2024-06-01 10:00:00",
    )
    assert not run_workflow(listeners=str(folder / "nowhere"), run_no=1)
    assert not (folder / "report").exists() and run_workflow(run_no=2)

    write_lines(
        folder / "listens" / "2.csv", HEADER, "2,a,2024-06-01 11:00:00", "2,a,never"
    )
    with stopping_at(tracks, "load_track_report"):
        run_workflow(run_no=3)
    assert list_relative_paths(folder / "listens") == ["2.csv"]
    assert run_workflow(run_no=3) and not run_workflow(run_no=4)
    metrics_df = tracks.get_track_metrics_table(spark, paths["table"]).read()
    assert collect_sorted_rows(
        metrics_df.select("track_id", "run_no", "total_listens")
    ) == [("a", 3, 1), ("b", 2, 1)]


@pytest.mark.parametrize("is_large", [False, True])
def test_song_windows_are_emitted_once_across_restarts(
    spark, folder, request, is_large
):
    if is_large:
        request.getfixturevalue("large_table_paths")

    def run_stream(file_name: str, *listens: tuple) -> list[tuple]:
        records = [
            {
                "user_id": user,
                "track_id": track,
                "listen_time": f"2024-06-01 {event_time}:00",
            }
            for user, track, event_time in listens
        ]
        write_lines(
            folder / "listens" / file_name,
            *map(json.dumps, records),
            "a made-up broken record",
        )
        await_all(
            [
                live.start_song_metrics(
                    spark,
                    **make_job_paths(
                        folder, "listens", "songs", "output", "checkpoint"
                    ),
                )
            ]
        )
        return collect_sorted_rows(
            read_output(spark, str(folder / "output"), live.SONG_METRICS_SCHEMA)
        )

    closed_windows = [
        (
            datetime(2024, 6, 1, 10),
            datetime(2024, 6, 1, 10, 30),
            "a",
            "Ann",
            "A",
            3,
            2,
            1000.0,
        )
    ]
    assert (
        run_stream("1.json", (1, "a", "10:00"), (None, "a", "10:01"), (1, "b", "10:39"))
        == []
    )
    # A listen with a null track_id still advances the watermark, and user_id may arrive as a JSON string.
    assert (
        run_stream("2.json", (1, "a", "10:29"), ("2", "a", "10:29"), (1, None, "10:40"))
        == closed_windows
    )
    assert run_stream("3.json", (3, "a", "10:02")) == closed_windows


def test_song_metrics_avoid_broadcast_and_use_rocksdb_state_store(
    spark, folder, capsys
):
    listens = [
        {"user_id": 1, "track_id": "a", "listen_time": f"2024-06-01 {hour}:00:00"}
        for hour in (10, 11, 12)
    ]
    write_lines(folder / "listens" / "1.json", *map(json.dumps, listens))
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        query = live.start_song_metrics(
            spark, **make_job_paths(folder, "listens", "songs", "output", "checkpoint")
        )
        await_all([query])
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "BroadcastExchange" not in plan
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert (
        read_output(spark, str(folder / "output"), live.SONG_METRICS_SCHEMA).count()
        == 2
    )
