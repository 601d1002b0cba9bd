"""Extract a source table to CSV in the landing zone, by calendar day or incrementally from a bookmark."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from weirline.functions.times import timestamp_ntz_literal, on_day
from weirline.sources.bookmarks import LoadState
from weirline.sources.csv_files import write_csv

EXTRACT_DATE = "extract_date"


def get_load_folder(df: DataFrame, column: str, day: date, folder: str) -> None:
    """Overwrite the partition for ``day`` with that day's rows, leaving other partitions unchanged."""
    write_csv(df.where(on_day(col(column), day)), f"{folder}/{EXTRACT_DATE}={day}")


def land_all_days(df: DataFrame, column: str, folder: str) -> None:
    """Backfill all date partitions in a single scan, as if calling ``get_load_folder`` for each date."""
    dated_df = df.where(col(column).isNotNull()).withColumn(
        EXTRACT_DATE, to_date(column)
    )
    write_csv(dated_df, folder, partition_by=EXTRACT_DATE)


def load_folder(landing: str, state: LoadState) -> str:
    """Return the landing folder of the load that produced ``state``."""
    return f"{landing}/{state.table_name}/load_no={state.load_no}"


def land_next_load(
    df: DataFrame, state: LoadState, landing: str, *, incremental: bool
) -> LoadState:
    """Write a table's next load to the landing zone and return the state to commit once the load succeeds.

    An incremental load selects rows strictly after the bookmark, or all rows if there is no bookmark yet.
    The new bookmark is observed during the write, so concurrent source changes cannot advance it past
    the written rows. Until the state is committed, a retry overwrites the same folder.
    """
    if incremental and state.load_column is None:
        raise ValueError(
            f"{state.table_name} has no load column, so it cannot be extracted incrementally"
        )
    if incremental and state.bookmark is not None:
        df = df.where(col(state.load_column) > timestamp_ntz_literal(state.bookmark))
    observation = Observation()
    load_time = col(state.load_column) if state.load_column else lit(None)
    observed_df = df.observe(
        observation,
        F.max(load_time.cast("timestamp_ntz")).cast("string").alias("greatest"),
    )
    write_csv(observed_df, load_folder(landing, state.after_load(None)))
    max_timestamp = observation.get["greatest"]
    return state.after_load(
        datetime.fromisoformat(max_timestamp) if max_timestamp else None
    )
