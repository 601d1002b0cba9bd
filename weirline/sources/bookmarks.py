"""The control table that tracks incremental load progress for each source table."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirline.operators.merge import latest_per_key
from weirline.sources.catalog import create_literal_df
from weirline.sources.tables import ParquetTable

CONTROL_SCHEMA = (
    "table_name string, load_column string, load_no int, bookmark timestamp_ntz"
)


@dataclass(frozen=True)
class LoadState:
    """State of a source table after ``load_no`` completed loads. ``bookmark`` is the high-water mark timestamp."""

    table_name: str
    load_column: str | None
    load_no: int = 0
    bookmark: datetime | None = None

    def after_load(self, max_timestamp: datetime | None) -> "LoadState":
        """Return the state after one more load, up to ``max_timestamp``. The bookmark never decreases."""
        timestamps = [
            timestamp
            for timestamp in (self.bookmark, max_timestamp)
            if timestamp is not None
        ]
        return replace(
            self, load_no=self.load_no + 1, bookmark=max(timestamps, default=None)
        )


class ControlTable:
    """Load history with one row per completed load of each table.

    The table is append-only and each call writes a single file, so multiple bookmarks are updated
    atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = ParquetTable(spark, path, CONTROL_SCHEMA)

    def history(self) -> DataFrame:
        """Return the state of each table after each of its loads."""
        return self._table.read()

    def states(self) -> dict[str, LoadState]:
        """Return the latest state of each tracked table, keyed by table name."""
        if not self._table.exists():
            return {}
        latest_states = latest_per_key(self.history(), ["table_name"], ["load_no"])
        return {row.table_name: LoadState(*row) for row in latest_states.collect()}

    def record(self, states: Iterable[LoadState]) -> None:
        """Record the given loads as completed."""
        self._table.append(
            create_literal_df(
                self.spark, [astuple(state) for state in states], CONTROL_SCHEMA
            )
        )
