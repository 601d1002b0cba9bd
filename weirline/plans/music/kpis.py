"""The daily KPI job: listening metrics per genre and day, and audience metrics per hour.

A track that appears twice in the catalogue, or a user exported twice, causes each matching listen to
count twice. To avoid join fan-out, each side is pre-aggregated to one row per key with a count, and
the counts are multiplied.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    hour,
    lit,
    to_date,
    try_divide,
    when,
)

from weirline.functions.forms import as_datetime
from weirline.functions.numbers import bin_index
from weirline.operators.columns import evaluate_once
from weirline.operators.joins import lookup_join
from weirline.operators.merge import all_not_null
from weirline.operators.top import most_frequent
from weirline.plans.music.ingest import raw_listens, store_listens
from weirline.plans.music.schemas import LISTENERS_SCHEMA, LISTENS_SCHEMA, SONGS_SCHEMA
from weirline.sources.catalog import as_struct, load_table
from weirline.sources.csv_files import CsvFiles, Layout
from weirline.sources.landing import LandingFolder
from weirline.sources.scratch import scratch_scope
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Each age band excludes its lower edge and includes its upper edge.
AGE_EDGES = (0, 25, 35, 45, 55, 65, 100)
AGE_BANDS = ("18-25", "26-35", "36-45", "46-55", "56-65", "66+")

GENRE_KEY = ["listen_date", "track_genre"]
HOUR_KEY = ["listen_date", "listen_hour"]
REPORT_SCHEMAS = {
    "genre": """
        listen_date date, track_genre string, listen_count bigint, popularity_index double,
        average_duration double, most_popular_track_id string
    """,
    "hourly": """
        listen_date date, listen_hour int, unique_listeners bigint, listen_counts bigint, top_artist string,
        avg_sessions_per_user double, diversity_index double, most_engaged_age_group string
    """,
}


def parse_listen_times(listens: DataFrame) -> DataFrame:
    """Parse ``listen_time`` into ``time``, drop rows where parsing fails, and add the date and hour."""
    parsed = evaluate_once(listens, time=as_datetime(col("listen_time"))).select(
        "user_id", "track_id", "time"
    )
    valid_listens = parsed.where(col("time").isNotNull())
    return valid_listens.withColumns(
        {"listen_date": to_date("time"), "listen_hour": hour("time")}
    )


def aggregate_catalogue(songs: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the row count, non-null duration count and total duration per track and ``group_columns``."""
    return songs.groupBy("track_id", *group_columns).agg(
        count("*").alias("listings"),
        count("duration_ms").alias("timed_listings"),
        F.sum("duration_ms").cast("double").alias("listed_ms"),
    )


def genre_kpis(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute listen count, share of daily listens, mean track duration in seconds and top track per day and genre.

    Listens of unknown tracks produce no output row but count towards the daily total, so shares can sum to under 1.
    """
    plays = (
        parse_listen_times(listens)
        .groupBy("listen_date", "track_id")
        .agg(count("*").alias("plays"))
    )
    tracks = plays.join(aggregate_catalogue(songs, "track_genre"), "track_id", "left")
    tracks = tracks.withColumn("listens", col("plays") * coalesce("listings", lit(1)))
    mean_ms = try_divide(
        F.sum(col("plays") * col("listed_ms")),
        F.sum(col("plays") * col("timed_listings")),
    )
    genres = tracks.groupBy(*GENRE_KEY).agg(
        F.sum("listens").alias("listen_count"),
        (mean_ms / 1000).alias("average_duration"),
        most_frequent("track_id", "listens").alias("most_popular_track_id"),
    )
    # The window partitions are small: after aggregation, each day has one row per genre.
    daily_total = F.sum("listen_count").over(Window.partitionBy("listen_date"))
    return (
        genres.withColumn("popularity_index", col("listen_count") / daily_total)
        .where(col("track_genre").isNotNull())
        .select(
            *GENRE_KEY,
            "listen_count",
            "popularity_index",
            "average_duration",
            "most_popular_track_id",
        )
    )


def hourly_kpis(
    listens: DataFrame, songs: DataFrame, listeners: DataFrame
) -> DataFrame:
    """Compute hourly audience and play metrics for listens that match both a track and a user.

    ``listen_counts`` is the top artist's listen count, and a session is a distinct (user, timestamp) pair.
    Ties go to the first artist in code point order and to the youngest age band.
    """
    # Both branches reuse this shuffle, so the listens are scanned and parsed once. Filter nulls from all downstream
    # join keys here. Otherwise Spark would add those filters only to an unsalted branch and run the shuffle twice.
    valid_listens = parse_listen_times(listens).where(
        all_not_null(["user_id", "track_id", *HOUR_KEY])
    )
    grouped_listens = valid_listens.groupBy(*valid_listens.columns).agg(
        count("*").alias("copies")
    )
    age_band_index = bin_index(col("user_age"), AGE_EDGES)
    users = listeners.groupBy("user_id").agg(
        count("*").alias("exports"),
        *[
            count_if(age_band_index == index).alias(name)
            for index, name in enumerate(AGE_BANDS)
        ],
    )
    known_track_listens = lookup_join(
        grouped_listens,
        aggregate_catalogue(songs).select("track_id", "listings"),
        "track_id",
        sampled=listens,
    )
    known_user_listens = lookup_join(
        grouped_listens, users.select("user_id", "exports"), "user_id", sampled=listens
    )
    audience_metrics = _hourly_audience(known_track_listens, users)
    play_metrics = _hourly_play_metrics(known_user_listens, songs)
    return audience_metrics.join(play_metrics, HOUR_KEY).select(
        *as_struct(REPORT_SCHEMAS["hourly"]).names
    )


def _hourly_audience(listens: DataFrame, users: DataFrame) -> DataFrame:
    per_user = listens.groupBy(*HOUR_KEY, "user_id").agg(
        count_distinct("time").alias("sessions"),
        F.sum(col("listings") * col("copies")).alias("listens"),
    )
    band_totals = array(*[F.sum(col("listens") * col(name)) for name in AGE_BANDS])
    top_age_band = get(
        lit(list(AGE_BANDS)),
        array_position(band_totals, array_max(band_totals)).cast("int") - 1,
    )
    return (
        per_user.join(users, "user_id")
        .groupBy(*HOUR_KEY)
        .agg(
            count("*").alias("unique_listeners"),
            avg("sessions").alias("avg_sessions_per_user"),
            when(array_max(band_totals) > 0, top_age_band).alias(
                "most_engaged_age_group"
            ),
        )
    )


def _hourly_play_metrics(listens: DataFrame, songs: DataFrame) -> DataFrame:
    track_artists = aggregate_catalogue(songs, "artists")
    per_track = listens.groupBy(*HOUR_KEY, "track_id").agg(
        F.sum(col("exports") * col("copies")).alias("plays")
    )
    # A track can have several artist rows. Flag only the first so that the track is counted once.
    first_artists = track_artists.groupBy("track_id").agg(
        F.min("artists").alias("first_credit")
    )
    flagged_artists = lookup_join(
        track_artists, first_artists, "track_id", sampled=songs
    ).select(
        "track_id",
        "artists",
        "listings",
        col("artists").eqNullSafe(col("first_credit")).alias("is_first"),
    )
    per_artist = (
        per_track.join(flagged_artists, "track_id")
        .groupBy(*HOUR_KEY, "artists")
        .agg(
            F.sum(col("plays") * col("listings")).alias("listens"),
            count_if("is_first").alias("tracks"),
        )
    )
    return per_artist.groupBy(*HOUR_KEY).agg(
        F.max(when(col("artists").isNotNull(), col("listens"))).alias("listen_counts"),
        most_frequent("artists", "listens").alias("top_artist"),
        (F.sum("tracks") / F.sum("listens")).alias("diversity_index"),
    )


def get_kpi_table(spark: SparkSession, output: str, report: str) -> ParquetTable:
    """Return the reporting table for the ``genre`` or ``hourly`` KPIs."""
    return ParquetTable(spark, f"{output}/{report}_kpis", REPORT_SCHEMAS[report])


@scratch_scope()
def publish_kpis(
    spark: SparkSession,
    listens: str,
    songs: str,
    output: str,
    archive: str,
    listeners: str | None = None,
    reports: Sequence[str] = ("genre", "hourly"),
    layout: Layout = "multi_line",
) -> bool:
    """Validate the landed CSV files, update the KPI tables for the affected dates, and archive the listen files.

    Listens are stored in a raw table under ``output``, so the dates in a late-arriving file are recomputed
    from all their listens. Nothing is published or archived if an input or a required column is missing.
    ``listeners`` is required only for the hourly report, and ``layout`` applies to the listen files.
    Returns whether anything was published.
    """
    tables = {report: get_kpi_table(spark, output, report) for report in reports}
    folder = LandingFolder(spark, listens, archive)
    pending_files = folder.waiting_files()
    inputs = {
        "listens": CsvFiles(spark, pending_files, layout),
        "songs": CsvFiles.at(spark, songs),
    }
    if "hourly" in tables:
        inputs["listeners"] = (
            CsvFiles.at(spark, listeners) if listeners else CsvFiles(spark, [])
        )
    if errors := _find_input_errors(inputs):
        log.warning("No KPIs are published: %s", "; ".join(errors))
        return False

    raw_table = raw_listens(spark, f"{output}/raw_listens")
    dates = store_listens(inputs["listens"], raw_table)
    affected_listens = raw_table.read([day for day in dates if day is not None])
    catalogue = inputs["songs"].read_by_name(SONGS_SCHEMA)
    if "genre" in tables:
        tables["genre"].merge(genre_kpis(affected_listens, catalogue), GENRE_KEY)
    if "hourly" in tables:
        tables["hourly"].merge(
            hourly_kpis(
                affected_listens,
                catalogue,
                inputs["listeners"].read_by_name(LISTENERS_SCHEMA),
            ),
            HOUR_KEY,
        )
    folder.archive(pending_files)
    return True


def _find_input_errors(inputs: dict[str, CsvFiles]) -> list[str]:
    schemas = {
        "listens": LISTENS_SCHEMA,
        "songs": SONGS_SCHEMA,
        "listeners": LISTENERS_SCHEMA,
    }
    errors = [
        f"there is no file of {name}"
        for name, files in inputs.items()
        if not files.files
    ]
    for name, files in inputs.items():
        missing = files.missing_columns(as_struct(schemas[name]).names)
        errors += [
            f"{path} lacks {', '.join(columns)}" for path, columns in missing.items()
        ]
    return errors


def genre_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``genre_kpis`` over all stored listens, for backfills and ad-hoc queries."""
    return genre_kpis(
        load_table(spark, data_dir, "listens"), load_table(spark, data_dir, "songs")
    )


def hourly_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``hourly_kpis`` over all stored listens."""
    return hourly_kpis(
        *[
            load_table(spark, data_dir, name)
            for name in ("listens", "songs", "listeners")
        ]
    )
