"""Listing reports: free-text cleanup, amenities, sizes and audience metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    length,
    size,
    sort_array,
    substring,
    substring_index,
    trim,
    try_divide,
    when,
)

from weirline.functions.text import (
    capitalise,
    digits_as_integer,
    count_occurrences,
    split_list,
)
from weirline.operators.custom import measure_groups
from weirline.operators.imputation import impute_by_group
from weirline.sources.catalog import load_table

TEASER_LENGTH = 40


def clean_text(attributes: DataFrame) -> DataFrame:
    """Normalise each listing's free-text fields for search and display."""
    city = capitalise(trim("cityname"))
    return attributes.select(
        "id",
        city.alias("city"),
        concat_ws(", ", "address", city, "state").alias("full_address"),
        substring_index("category", "/", -1).alias("category_leaf"),
        col("category").startswith("rental/").alias("is_rental"),
        digits_as_integer(col("price_display"), ignore="$, ").alias("price_amount"),
        length("body").alias("body_length"),
        substring("body", 1, TEASER_LENGTH).alias("body_start"),
        count_occurrences(col("body"), "garden").alias("garden_mentions"),
    )


def summarise_amenities(attributes: DataFrame) -> DataFrame:
    """Compute metrics and derived lists from each listing's amenities. Lists are returned as pipe-delimited strings."""
    amenities = col("amenities")
    parsed_df = attributes.withColumn("amenities", split_list(amenities))
    photo_tag = array(when(col("has_photo") == "Yes", "Photo"))
    no_fee_tag = array(when(col("fee") == 0, "No Fee"))
    return parsed_df.select(
        "id",
        size(amenities).alias("amenity_count"),
        array_join(F.slice(amenities, 1, 3), "|").alias("first_three"),
        array_position(amenities, "Pool").cast("int").alias("pool_position"),
        (size(amenities) - size(array_remove(amenities, "Parking"))).alias(
            "parking_count"
        ),
        array_join(sort_array(array_distinct(amenities)), "|").alias("distinct_sorted"),
        array_join(concat(photo_tag, amenities, no_fee_tag), "|").alias(
            "extended_list"
        ),
    )


def audience(viewings: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for the audience metrics of a group of viewings."""
    viewer_count = count_distinct(viewings.user_id)
    wishlist_user_count = count_distinct(
        when(viewings.is_wishlisted == "Y", viewings.user_id)
    )
    return {
        "viewing_count": count("*"),
        "viewer_count": viewer_count,
        "wishlist_rate": try_divide(wishlist_user_count, viewer_count),
        "last_viewed_at": F.max(viewings.viewed_at),
    }


def listing_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``clean_text`` to all listings."""
    return clean_text(load_table(spark, data_dir, "apartment_attributes"))


def listing_amenity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``summarise_amenities`` to all listings."""
    return summarise_amenities(load_table(spark, data_dir, "apartment_attributes"))


def listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's floor area, imputing missing values with the category mean."""
    sizes = load_table(spark, data_dir, "apartment_attributes").select(
        "id", "category", "square_feet"
    )
    return impute_by_group(sizes, "square_feet", "category")


def listing_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewed apartment's viewing count, distinct viewers and fraction of viewers who wishlisted it."""
    viewings = load_table(spark, data_dir, "apartment_viewings").where(
        col("apartment_id").isNotNull()
    )
    return measure_groups(viewings, ["apartment_id"], audience)
