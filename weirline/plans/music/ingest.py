"""Exactly-once ingestion of listen files from the landing zone into the raw table.

Each row has a ``delivery`` ID: a hash of its source file's path and full content. The table itself
therefore tracks which files have been ingested. A file reprocessed after an interrupted run replaces
its own rows, while a file that reuses a name with different content is a new delivery.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct, to_date, xxhash64

from weirline.functions.forms import as_datetime
from weirline.operators.joins import lookup_join
from weirline.plans.music.schemas import LISTENS_SCHEMA
from weirline.sources.catalog import as_struct
from weirline.sources.csv_files import CsvFiles, Layout
from weirline.sources.landing import LandingFolder
from weirline.sources.scratch import materialise, scratch_scope
from weirline.sources.tables import ParquetTable

log = logging.getLogger(__name__)

LANDED_LISTENS_SCHEMA = f"{LISTENS_SCHEMA}, arrived_at timestamp_ntz"


def raw_listens(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of all ingested listens, partitioned by ``listen_date`` (null for unparseable timestamps)."""
    return ParquetTable(
        spark,
        path,
        f"{LANDED_LISTENS_SCHEMA}, delivery bigint, listen_date date",
        partition_by="listen_date",
    )


@scratch_scope()
def store_listens(files: CsvFiles, raw: ParquetTable) -> Sequence[date | None]:
    """Write the files' rows to the raw table and return the affected dates. The files are parsed only once."""
    if not files.files:
        return []
    listens = files.read_by_name(
        LANDED_LISTENS_SCHEMA, col("_metadata.file_path").alias("file")
    )
    listens = materialise(
        listens.withColumn("listen_date", to_date(as_datetime(col("listen_time"))))
    )
    content_hash = F.sum(
        xxhash64(*as_struct(LANDED_LISTENS_SCHEMA).names).cast("decimal(20,0)")
    )
    deliveries = materialise(
        listens.groupBy("file").agg(
            xxhash64("file", content_hash).alias("delivery"),
            collect_set(struct("listen_date")).alias("dates"),
        )
    )
    # Safe to collect: there is one value per calendar day, regardless of the number of listens.
    dates = [
        row.listen_date
        for row in deliveries.select(inline("dates")).distinct().collect()
    ]
    incoming = lookup_join(listens, deliveries.drop("dates"), "file").drop("file")

    stored = raw.read(dates)
    delivery_ids = deliveries.select("delivery")
    if (
        raw.exists()
        and lookup_join(
            stored.select("delivery"), delivery_ids, "delivery", "left_semi"
        ).count()
    ):
        # An interrupted run already wrote some or all of these rows. Replace them to avoid duplicates.
        raw.replace_partitions(
            lookup_join(stored, delivery_ids, "delivery", "left_anti").unionByName(
                incoming
            ),
            dates,
        )
    else:
        raw.append(incoming)
    return dates


def ingest_listens(
    spark: SparkSession,
    landing: str,
    raw: str,
    archive: str,
    layout: Layout = "multi_line",
) -> int:
    """Ingest pending listen files from a landing folder into the raw table, then archive them.

    Set ``layout`` to 'single_line' to split large files across tasks. Returns the number of files processed.
    """
    folder = LandingFolder(spark, landing, archive)
    pending_files = folder.waiting_files()
    files = CsvFiles(spark, pending_files, layout)
    if missing := files.missing_columns(as_struct(LISTENS_SCHEMA).names):
        raise ValueError(f"Listen files lack required columns: {missing}")
    dates = store_listens(files, raw_listens(spark, raw))
    folder.archive(pending_files)
    log.info(
        "Ingested %d files with listens on %d dates", len(pending_files), len(dates)
    )
    return len(pending_files)
