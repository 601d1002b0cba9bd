"""Evaluation of a rule-based classifier that predicts a longer contract for longer tenure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from weirline.ml.metrics import class_report, confusion_counts
from weirline.sources.catalog import load_table


def predict_contracts(subscribers: DataFrame) -> DataFrame:
    """Return the actual ``contract`` and the prediction (``guess``), skipping rows missing a contract or tenure."""
    tenure = col("tenure")
    prediction = (
        when(tenure < 30, "Monthly").when(tenure < 50, "One year").otherwise("Two year")
    )
    return subscribers.dropna(subset=["contract", "tenure"]).select(
        "contract", prediction.alias("guess")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by actual and predicted contract type."""
    return confusion_counts(
        predict_contracts(load_table(spark, data_dir, "subscribers")),
        "contract",
        "guess",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's precision, recall and related metrics for each contract type."""
    return class_report(
        predict_contracts(load_table(spark, data_dir, "subscribers")),
        "contract",
        "guess",
    )
