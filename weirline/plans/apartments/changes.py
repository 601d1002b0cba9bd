"""Listing changes per load and their effect on the apartment dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_join, coalesce, col, lit, min_by

from weirline.plans.apartments.raw_zone import get_raw_change_feed
from weirline.plans.apartments.star import StarSchema
from weirline.sources.changes import INSERT


def listing_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every listing inserted or updated by a raw zone merge, with its old and new title and price.

    ``dimension_action`` is the operation applied to the dimension in the same load: 'insert', 'update', or 'none' if
    the listing has no attributes or its title is unchanged. A newer modification time alone does not count as a change.
    """
    dim_changes = StarSchema(spark, warehouse).apartment_changes.read()
    dim_changes = dim_changes.where(
        (col("change_type") == INSERT) | array_contains("changed_columns", "title")
    )
    dim_actions = dim_changes.groupBy("load_no", "apartment_id").agg(
        min_by("change_type", "merge_no").alias("action")
    )
    raw_changes = (
        get_raw_change_feed(spark, warehouse, "apartments")
        .read()
        .withColumnRenamed("id", "apartment_id")
    )
    return raw_changes.join(dim_actions, ["load_no", "apartment_id"], "left").select(
        "load_no",
        "apartment_id",
        "change_type",
        array_join("changed_columns", ",").alias("changed_columns"),
        "title",
        "previous_title",
        "price",
        "previous_price",
        coalesce("action", lit("none")).alias("dimension_action"),
    )
