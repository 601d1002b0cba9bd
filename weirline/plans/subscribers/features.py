"""Subscriber feature engineering, producing plain tables that any ML tool can consume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.functions.numbers import finite, recode
from weirline.ml.encoding import one_hot, with_label_codes
from weirline.ml.features import Features
from weirline.ml.models import SEED
from weirline.ml.scaling import fit_scalers
from weirline.operators.sampling import is_held_out
from weirline.sources.catalog import load_table

KEY = "customer_id"


def churn_label() -> Column:
    """Encode churn as 1 for 'Yes', 0 for 'No' and null for any other value."""
    return recode(col("churn"), {"Yes": 1, "No": 0})


def build_labelled_examples(
    subscribers: DataFrame, label: Column, features: Features, test_share: float
) -> DataFrame:
    """Select subscribers whose label and numeric features are all finite, flagging a random share as ``is_test``."""
    is_test = is_held_out(KEY, test_share, SEED)
    examples_df = subscribers.select(
        KEY, *features.names, label.alias("label"), is_test.alias("is_test")
    )
    for name in ["label", *features.numeric]:
        examples_df = examples_df.where(finite(col(name)).isNotNull())
    return examples_df


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical columns, assigning codes in sorted order."""
    columns = ["contract", "workclass", "education", "occupation", "native_country"]
    encoded_df = with_label_codes(
        load_table(spark, data_dir, "subscribers").select(KEY, *columns), columns
    )
    return encoded_df.select(KEY, *[f"{name}_code" for name in columns])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical account columns."""
    return one_hot(
        load_table(spark, data_dir, "subscribers"),
        KEY,
        ["internet_service", "contract", "payment_method"],
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale tenure and charges for all subscribers, fitting the scalers only on rows with a churn label."""
    subscribers = load_table(spark, data_dir, "subscribers").withColumn(
        "is_training", churn_label().isNotNull()
    )
    columns = {"tenure": "tenure", "charges": "monthly_charges"}
    scalers = fit_scalers(subscribers.where("is_training"), list(columns.values()))
    return subscribers.select(
        KEY,
        "is_training",
        *[
            scalers[name].standardise(col(name)).alias(f"{prefix}_z")
            for prefix, name in columns.items()
        ],
        *[
            scalers[name].to_unit(col(name)).alias(f"{prefix}_unit")
            for prefix, name in columns.items()
        ],
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each subscriber's test set membership for the three split ratios used by the models."""
    test_flags = [
        is_held_out(KEY, percent / 100, SEED).alias(f"in_test_{percent}")
        for percent in (20, 30, 35)
    ]
    return load_table(spark, data_dir, "subscribers").select(KEY, *test_flags)
