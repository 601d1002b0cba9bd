"""Compute daily track KPIs, publish the top tracks report and upsert it into a keyed table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    to_date,
)

from weirline.functions.forms import as_datetime, as_integer
from weirline.functions.times import epoch_seconds
from weirline.operators.merge import all_not_null, latest_per_key, update_columns
from weirline.operators.top import top_k_per_group
from weirline.plans.music.schemas import LISTENERS_SCHEMA, LISTENS_SCHEMA, SONGS_SCHEMA
from weirline.session import cached
from weirline.sources.catalog import load_table
from weirline.sources.csv_files import CsvFiles, Layout, write_csv
from weirline.sources.landing import LandingFolder
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

TRACK_DAY_KEY = ["track_id", "report_date"]
INTEGER_METRICS = ["total_listens", "unique_users", "total_listening_time"]
METRICS = [*INTEGER_METRICS, "avg_listening_time_per_user"]
_METRICS_SCHEMA = """
    total_listens bigint, unique_users bigint, total_listening_time bigint, avg_listening_time_per_user double
"""
TOP_TRACKS_SCHEMA = f"""
    report_date date, track_id string, track_name string, artists string, track_genre string, {_METRICS_SCHEMA}
"""


def track_kpis(listens: DataFrame, *, exact: bool = False) -> DataFrame:
    """Count listens and unique users per track and day. Listens with an unparseable timestamp get a null date.

    ``unique_users`` is a HyperLogLog estimate unless ``exact`` is set. The two listening time metrics are the
    sum and average of the listen timestamps in epoch seconds, not durations.
    """
    parsed = listens.where(col("track_id").isNotNull()).withColumn(
        "time", as_datetime(col("listen_time"))
    )
    seconds = epoch_seconds(col("time"))
    return parsed.groupBy("track_id", to_date("time").alias("report_date")).agg(
        count("*").alias("total_listens"),
        (count_distinct if exact else approx_count_distinct)("user_id").alias(
            "unique_users"
        ),
        F.sum(seconds).alias("total_listening_time"),
        avg(seconds).alias("avg_listening_time_per_user"),
    )


def top_tracks(
    kpis: DataFrame, songs: DataFrame, per_genre: int = 3, per_day: int = 5
) -> DataFrame:
    """Return each day's most played tracks, with at most ``per_genre`` ranks per genre. Ties are included."""
    candidates = kpis.join(
        songs.select("track_id", "track_name", "artists", "track_genre"), "track_id"
    )
    order_by = [desc("total_listens")]
    top_per_genre = top_k_per_group(
        candidates, ["report_date", "track_genre"], order_by, per_genre
    )
    top_per_day = top_k_per_group(top_per_genre, ["report_date"], order_by, per_day)
    return top_per_day.select(
        "report_date", "track_id", "track_name", "artists", "track_genre", *METRICS
    )


def publish_top_tracks(
    spark: SparkSession,
    listens: str,
    songs: str,
    report: str,
    archive: str,
    layout: Layout = "multi_line",
) -> bool:
    """Read the pending listen files using ``layout``, overwrite the top tracks CSV report and archive the files.

    The run is skipped if an input is missing or empty. Returns whether a report was written.
    """
    landing_folder = LandingFolder(spark, listens, archive)
    pending_files = landing_folder.waiting_files()
    listens_df = CsvFiles(spark, pending_files, layout).read_by_name(LISTENS_SCHEMA)
    songs_df = CsvFiles.at(spark, songs).read_by_name(SONGS_SCHEMA)
    if listens_df.isEmpty() or songs_df.isEmpty():
        log.warning(
            "The track report is skipped: it needs rows in both %s and %s",
            listens,
            songs,
        )
        return False
    write_csv(top_tracks(track_kpis(listens_df), songs_df), report)
    landing_folder.archive(pending_files)
    return True


def get_track_metrics_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of daily track metrics and the run that wrote them. Loads preserve the user-owned ``note``."""
    schema = (
        f"track_id string, report_date date, {_METRICS_SCHEMA}, note string, run_no int"
    )
    return ParquetTable(spark, path, schema, partition_by="report_date")


def load_track_report(
    spark: SparkSession,
    report: str,
    table: str,
    skipped: str | None = None,
    run_no: int | None = None,
) -> int:
    """Upsert the metrics from all files of a CSV report into the keyed table, tagged with ``run_no``.

    Rows with a null key or an invalid integer are skipped and, if a ``skipped`` path is given,
    written there unchanged. Returns the number of skipped rows.
    """
    string_schema = ", ".join(f"{name} string" for name in [*TRACK_DAY_KEY, *METRICS])
    raw_df = CsvFiles.at(spark, report).read_by_name(string_schema)
    typed_df = raw_df.select(
        struct("*").alias("line"),
        "track_id",
        col("report_date").try_cast("date"),
        *[as_integer(col(name)).alias(name) for name in INTEGER_METRICS],
        col("avg_listening_time_per_user").try_cast("double"),
    )
    is_valid = all_not_null([*TRACK_DAY_KEY, *INTEGER_METRICS])
    with cached(typed_df):
        invalid_df = typed_df.where(~is_valid).select("line.*")
        skipped_count = invalid_df.count()
        if skipped:
            write_csv(invalid_df, skipped)
        # Deduplicate, because the report repeats a track's row for each of its genres.
        metrics_df = latest_per_key(
            typed_df.where(is_valid).drop("line"), TRACK_DAY_KEY, METRICS
        )
        updates_df = metrics_df.withColumn("run_no", lit(run_no).cast("int"))
        get_track_metrics_table(spark, table).merge(
            updates_df, TRACK_DAY_KEY, update_columns
        )
    log.info("Loaded %s and skipped %d of its lines", report, skipped_count)
    return skipped_count


def run_track_workflow(
    spark: SparkSession,
    listens: str,
    songs: str,
    listeners: str,
    report: str,
    table: str,
    archive: str,
    run_no: int,
    layout: Layout = "multi_line",
) -> bool:
    """Validate the inputs, build the top tracks report from pending listen files, load it and archive the files.

    If any of the three inputs is empty, the run is a no-op and the files stay pending. A failing stage raises
    before the files are archived, so retries are idempotent. Metrics overwrite those of earlier runs rather
    than accumulating. Returns False if the run was skipped, otherwise True.
    """
    landing_folder = LandingFolder(spark, listens, archive)
    pending_files = landing_folder.waiting_files()
    listens_df = CsvFiles(spark, pending_files, layout).read_by_name(LISTENS_SCHEMA)
    songs_df = CsvFiles.at(spark, songs).read_by_name(SONGS_SCHEMA)
    inputs = {
        listens: listens_df,
        songs: songs_df,
        listeners: CsvFiles.at(spark, listeners).read_by_name(LISTENERS_SCHEMA),
    }
    if empty_paths := [path for path, df in inputs.items() if df.isEmpty()]:
        log.warning(
            "Run %d is skipped: there are no rows in %s", run_no, ", ".join(empty_paths)
        )
        return False
    write_csv(
        top_tracks(track_kpis(listens_df).dropna(subset="report_date"), songs_df),
        report,
    )
    load_track_report(spark, report, table, run_no=run_no)
    landing_folder.archive(pending_files)
    return True


def track_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``track_kpis`` over the full listens table."""
    return track_kpis(load_table(spark, data_dir, "listens"))
