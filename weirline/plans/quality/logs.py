"""Count application log lines by level. Each line starts with its log level and a colon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, substring_index

LEVELS = ("INFO", "WARNING", "ERROR")


def count_levels(lines: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Count the lines in the ``value`` column per log level, including levels with a count of 0."""
    level = substring_index("value", ":", 1)
    counts = lines.agg(*[count_if(level == name).alias(name) for name in levels])
    return counts.unpivot([], list(levels), "level", "line_count")


def count_log_files(
    spark: SparkSession, logs: str, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Recursively read the log files under ``logs`` and count their lines per log level."""
    return count_levels(spark.read.text(logs, recursiveFileLookup=True), levels)
