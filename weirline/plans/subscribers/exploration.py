"""Exploratory analysis of subscribers: segments, sampling, frequencies and distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from weirline.functions.numbers import finite
from weirline.operators.columns import union_labelled
from weirline.operators.profiling import value_frequencies
from weirline.operators.sampling import sample_rows
from weirline.operators.statistics import box_stats, histogram
from weirline.sources.catalog import load_table

# SQL predicate for each segment. Comparisons with null never match, and segments may overlap.
SEGMENTS = {
    "senior_male_electronic": "gender = 'Male' AND senior_citizen = 1 AND payment_method = 'Electronic check'",
    "long_or_costly": "tenure > 70 OR monthly_charges > 100",
    "two_year_mailed_churned": "contract = 'Two year' AND payment_method = 'Mailed check' AND churn = 'Yes'",
    "mid_charges": "monthly_charges BETWEEN 50 AND 80",
    "not_monthly": "contract != 'Monthly'",
}


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's subscriber count and monthly charge statistics in a single scan."""
    charges = col("monthly_charges")

    def summarise_segment(name: str, is_member: Column) -> Column:
        segment_charges = when(is_member, charges)
        return struct(
            lit(name).alias("segment"),
            count_if(is_member).alias("subscriber_count"),
            F.sum(segment_charges).alias("sum_charges"),
            F.min(segment_charges).alias("min_charges"),
            F.max(segment_charges).alias("max_charges"),
        )

    subscribers = load_table(spark, data_dir, "subscribers").withColumn(
        "monthly_charges", finite(charges)
    )
    segments = array(
        *[
            summarise_segment(name, expr(condition))
            for name, condition in SEGMENTS.items()
        ]
    )
    return subscribers.agg(segments.alias("segments")).select(inline("segments"))


def sample_subscribers(
    spark: SparkSession, data_dir: str, size: int = 333, seed: int = 42
) -> DataFrame:
    """Draw a random sample of an exact size, deterministic for a given seed and input."""
    accounts_df = load_table(spark, data_dir, "subscribers").select(
        "customer_id", "gender", "tenure", "contract", "monthly_charges", "churn"
    )
    return sample_rows(accounts_df, "customer_id", size, seed)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each internet service, churn and country value."""
    subscribers = load_table(spark, data_dir, "subscribers")
    return value_frequencies(
        subscribers, ["internet_service", "churn", "native_country"]
    )


def subscriber_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of tenure for all subscribers and of age by churn status."""
    subscribers = load_table(spark, data_dir, "subscribers")
    overall_df = subscribers.withColumn("class_label", lit("all"))
    by_churn_df = subscribers.where(col("churn").isin("Yes", "No")).withColumnRenamed(
        "churn", "class_label"
    )
    histograms = {
        "tenure": histogram(overall_df, "tenure", 30, "class_label"),
        "age": histogram(by_churn_df, "age", 20, "class_label"),
    }
    return union_labelled("chart", histograms).withColumnRenamed(
        "count", "subscriber_count"
    )


def tenure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of tenure for each contract type."""
    return box_stats(load_table(spark, data_dir, "subscribers"), "tenure", "contract")
