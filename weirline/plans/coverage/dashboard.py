"""The dashboard's three panels, each showing the latest rows of one coverage table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from weirline.plans.coverage.aggregates import (
    AGGREGATES,
    DASHBOARD_TABLES,
    WATERMARK_DELAY,
    read_coverage_table,
)
from weirline.plans.coverage.readings import parse_readings
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise
from weirline.streaming.windows import filter_closed_windows

LATEST_ROWS_SQL = """
(SELECT 'signal' AS panel, window_start, window_end, partition_hour, postal_code, operator AS group_name,
        round(average_signal, 0) AS average_signal, double(NULL) AS average_precision,
        double(NULL) AS average_satellites, bigint(NULL) AS status_count
 FROM coverage_signal
 ORDER BY window_start DESC, postal_code NULLS LAST, operator NULLS LAST LIMIT :rows)
UNION ALL
(SELECT 'gps', window_start, window_end, partition_hour, NULL, provider,
        NULL, round(average_precision, 2), round(average_satellites, 2), NULL
 FROM coverage_gps
 ORDER BY window_start DESC, provider NULLS LAST LIMIT :rows)
UNION ALL
(SELECT 'status', window_start, window_end, partition_hour, postal_code, status, NULL, NULL, NULL, status_count
 FROM coverage_status
 ORDER BY window_start DESC, postal_code NULLS LAST, status NULLS LAST LIMIT :rows)
"""


def get_latest_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], rows: int = 10
) -> DataFrame:
    """Return the latest rows of each aggregate, leaving its ``coverage_<name>`` temp view available for SQL."""
    for name in DASHBOARD_TABLES:
        tables[name].createOrReplaceTempView(f"coverage_{name}")
    return spark.sql(LATEST_ROWS_SQL, args={"rows": rows})


def dashboard(spark: SparkSession, output: str, rows: int = 10) -> DataFrame:
    """Build the dashboard panels from the tables that the streaming job wrote to ``output``."""
    return get_latest_rows(
        spark,
        {name: read_coverage_table(spark, output, name) for name in DASHBOARD_TABLES},
        rows,
    )


def latest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard panels in batch from all stored logs, without running the streaming job."""
    readings = materialise(
        parse_readings(load_table(spark, data_dir, "coverage_logs").select("payload"))
    )
    tables = {
        name: filter_closed_windows(
            AGGREGATES[name].compute(readings), readings, "event_time", WATERMARK_DELAY
        )
        for name in DASHBOARD_TABLES
    }
    return get_latest_rows(spark, tables)
