"""Exactly-once sinks: no rows are lost or duplicated when a query resumes from its checkpoint."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_count,
    sha2,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from weirline.session import cached, run_concurrently
from weirline.sources.catalog import Schema, as_struct, create_empty_df
from weirline.sources.files import exists
from weirline.streaming.runs import Pace, start

log = logging.getLogger(__name__)

STATUS_OK = "ok"
_MAX_NAME_LENGTH = 255
# Characters that Spark percent-encodes in partition directory names, so each takes three bytes.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def append_to_folder(
    rows: DataFrame,
    folder: str,
    checkpoint: str,
    pace: Pace,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory. Aggregate rows are emitted when their window closes.

    ``partition_by`` lists string columns, and each value gets its own directory. If a value is not a valid
    directory name, its SHA-256 hash is used instead and the original value is stored in the row.
    """
    for name in partition_by:
        value = col(name)
        name_bytes = (
            len(f"{name}=")
            + octet_length(value)
            + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
        )
        is_invalid_name = (name_bytes > _MAX_NAME_LENGTH) | value.contains("\0")
        folder_name = when(
            is_invalid_name, concat(lit("sha256-"), sha2(value, 256))
        ).otherwise(value)
        rows = rows.withColumns(
            {f"unfit_{name}": when(is_invalid_name, value), name: folder_name}
        )
    writer = (
        rows.writeStream.format("parquet").option("path", folder).outputMode("append")
    )
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    return start(rows.sparkSession, writer, checkpoint, pace, settings)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch to its own subdirectory and read it back. A committed batch is not rewritten on replay."""
    batch_path = f"{folder}/batch_id={batch_id}"
    if not exists(rows.sparkSession, f"{batch_path}/_SUCCESS"):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(batch_path, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(batch_path)


def read_output(
    spark: SparkSession, folder: str, schema: Schema, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a sink's output so far, preserving the exact original partition values, such as ``007``."""
    output_schema = as_struct(schema)
    if not exists(spark, folder):
        return create_empty_df(spark, output_schema)
    stored_schema = StructType(
        [
            *output_schema,
            *[StructField(f"unfit_{name}", StringType()) for name in partition_by],
        ]
    )
    output_cols = [
        coalesce(f"unfit_{name}", name).alias(name) if name in partition_by else name
        for name in output_schema.names
    ]
    return spark.read.schema(stored_schema).parquet(folder).select(*output_cols)


def route_by_status(
    records_df: DataFrame,
    process_valid: Callable[[DataFrame, int], object],
    *,
    rejects: str,
    reject_columns: Sequence[str],
    checkpoint: str,
    pace: Pace,
    settings: Mapping[str, str] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each batch's valid records to ``process_valid``, write the others to ``rejects`` and log both counts.

    Valid records have ``status`` 'ok'. Rows with a null status are not counted and are only passed along with valid
    records. A restart can replay the last batch with the same ID, so ``process_valid`` must be idempotent.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == STATUS_OK
        with cached(batch_df):
            valid_count, rejected_count = batch_df.agg(
                count_if(is_valid), count_if(~is_valid)
            ).first()
            rejected_df = batch_df.where(~is_valid).select(*reject_columns)
            steps = (
                [partial(write_batch, rejected_df, rejects, batch_id)]
                if rejected_count
                else []
            )
            steps += (
                [
                    partial(
                        process_valid,
                        batch_df.where(is_valid | is_valid.isNull()),
                        batch_id,
                    )
                ]
                if valid_count
                else []
            )
            run_concurrently(batch_df.sparkSession, steps)
        log.info(
            "Batch %d: %d records processed, %d failed",
            batch_id,
            valid_count,
            rejected_count,
        )

    writer = records_df.writeStream.outputMode(output_mode).foreachBatch(route_batch)
    return start(records_df.sparkSession, writer, checkpoint, pace, settings)
