"""Exploratory analysis of the song catalogue and its audio features."""

from pyspark.sql import DataFrame, SparkSession

from weirline.ml.clustering import k_means
from weirline.operators.profiling import profile_columns
from weirline.operators.statistics import correlations, describe
from weirline.sources.catalog import load_table

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)
MEASURES = ("popularity", "duration_ms", *AUDIO_FEATURES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalogue column: its type category, null count and, for string columns, distinct count."""
    return profile_columns(load_table(spark, data_dir, "songs")).select(
        "column_name",
        "position",
        "column_kind",
        "null_count",
        "distinct_values",
        "row_count",
        "total_nulls",
        "columns_with_nulls",
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the catalogue's measures."""
    return describe(load_table(spark, data_dir, "songs"), MEASURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the catalogue's measures, with one row per column pair."""
    return correlations(load_table(spark, data_dir, "songs"), MEASURES)


def song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster songs by audio features using k-means (k=2), including each song's distance from its centroid."""
    return k_means(
        load_table(spark, data_dir, "songs"), "id", AUDIO_FEATURES, k=2, seed=42
    )
