"""Store small summaries as a series of timestamped JSON snapshots."""

from pyspark.sql import DataFrame, SparkSession

from weirline.functions.times import utc_now
from weirline.sources.catalog import Schema
from weirline.sources.files import exists, list_names


class SnapshotStore:
    """Immutable JSON Lines snapshots, each stored in ``<folder>/<name>_<UTC time>``."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: Schema):
        self.spark = spark
        self.folder = folder
        self.prefix = f"{name}_"
        self.schema = schema

    def write(self, rows: DataFrame) -> None:
        """Write a new snapshot named with the current UTC timestamp."""
        timestamp = utc_now().strftime("%Y%m%dT%H%M%S.%fZ")
        writer = rows.hint("rebalance").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.json(f"{self.folder}/{self.prefix}{timestamp}")

    def latest(self) -> DataFrame | None:
        """Return the latest snapshot with a ``_SUCCESS`` marker, or ``None`` if there is none."""
        for name in sorted(list_names(self.spark, self.folder), reverse=True):
            if name.startswith(self.prefix) and exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                return self.spark.read.json(f"{self.folder}/{name}", schema=self.schema)
        return None
