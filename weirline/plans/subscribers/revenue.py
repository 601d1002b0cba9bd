"""Regression models for subscribers' monthly charges and revenue to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.functions.numbers import finite
from weirline.ml.features import Features
from weirline.ml.models import (
    REGRESSION_LIMITS,
    SEED,
    FittedModel,
    TreeLimits,
    least_squares,
    predict,
    regression_forest,
)
from weirline.ml.trials import EvaluationResult, evaluate_regressor
from weirline.operators.sampling import is_held_out
from weirline.plans.subscribers.features import KEY, build_labelled_examples
from weirline.sources.catalog import load_table

REVENUE_FEATURES = Features(
    numeric=["tenure", "monthly_charges"], categorical=["contract", "internet_service"]
)


def fit_charges_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of monthly charges on tenure, and return its predictions and test RMSE."""
    features = Features(["tenure"])
    examples_df = build_labelled_examples(
        load_table(spark, data_dir, "subscribers"),
        col("monthly_charges"),
        features,
        0.3,
    )
    scored_df = evaluate_regressor(examples_df, KEY, features, least_squares()).scored
    return scored_df.select(
        KEY,
        "tenure",
        col("label").alias("monthly_charges"),
        "is_test",
        "prediction",
        "test_rmse",
    )


def fit_revenue_forest(subscribers: DataFrame, limits: TreeLimits) -> EvaluationResult:
    """Fit and evaluate a random forest regressor on an 80/20 split of the subscribers with known revenue."""
    revenue = finite(col("total_charges"))
    is_test = revenue.isNotNull() & is_held_out(KEY, 0.2, SEED)
    examples_df = subscribers.select(
        KEY, *REVENUE_FEATURES.names, revenue.alias("label"), is_test.alias("is_test")
    )
    return evaluate_regressor(
        examples_df, KEY, REVENUE_FEATURES, regression_forest(limits)
    )


def predict_revenue_forest(
    spark: SparkSession, data_dir: str, limits: TreeLimits = REGRESSION_LIMITS
) -> DataFrame:
    """Predict revenue for every subscriber, including new subscribers with no revenue yet."""
    return fit_revenue_forest(
        load_table(spark, data_dir, "subscribers"), limits
    ).scored.select(
        KEY,
        col("label").alias("revenue"),
        col("label").isNull().alias("is_new"),
        "is_test",
        "prediction",
        "test_mae",
        "test_rmse",
    )


def train_revenue_model(
    spark: SparkSession,
    subscribers: str,
    model: str,
    limits: TreeLimits = REGRESSION_LIMITS,
) -> None:
    """Fit the revenue forest on a Parquet table, and save it with its preprocessing in a new folder."""
    fit_revenue_forest(spark.read.parquet(subscribers), limits).model.save(model)


def score_revenue(spark: SparkSession, subscribers: str, model: str) -> DataFrame:
    """Load a saved model and predict revenue for each subscriber in a Parquet table."""
    features_df = spark.read.parquet(subscribers).select(KEY, *REVENUE_FEATURES.names)
    return predict(FittedModel.load(spark, model), features_df).select(
        KEY, "prediction"
    )
