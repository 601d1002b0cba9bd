"""Profile the JSON keys in schemaless click records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    col,
    count,
    explode,
    lit,
    map_keys,
    when,
)

from weirline.functions.numbers import sum_or_zero
from weirline.sources.catalog import load_table
from weirline.sources.scratch import materialise
from weirline.streaming.decoding import with_decoded_fields

PII_KEYS = ["ip_address"]


def profile_keys(records: DataFrame, excluded_keys: Sequence[str] = ()) -> DataFrame:
    """Return the present, absent, null, empty and distinct value counts for each top-level JSON key."""
    json_fields = col("members")
    keys = array_except(
        map_keys(json_fields), lit(list(excluded_keys)).cast("array<string>")
    )
    # Append a null sentinel key to each object. Its group gives the total object count without a second pass.
    entries = (
        with_decoded_fields(records)
        .where(json_fields.isNotNull())
        .select(json_fields, explode(array_append(keys, None)).alias("field_name"))
    )
    value_counts = entries.groupBy(
        "field_name", json_fields[col("field_name")].alias("value")
    ).count()
    field_stats = materialise(
        value_counts.groupBy("field_name").agg(
            F.sum("count").alias("present_count"),
            sum_or_zero(when(col("value").isNull(), col("count"))).alias("null_count"),
            sum_or_zero(when(col("value") == "", col("count"))).alias("empty_count"),
            count("value").alias("distinct_values"),
        )
    )
    object_count = field_stats.agg(F.max("present_count")).scalar()
    return field_stats.where(col("field_name").isNotNull()).select(
        "field_name",
        "present_count",
        (object_count - col("present_count")).alias("absent_count"),
        "null_count",
        "empty_count",
        "distinct_values",
    )


def click_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``profile_keys`` over all stored click records, excluding PII fields."""
    return profile_keys(load_table(spark, data_dir, "click_records"), PII_KEYS)
