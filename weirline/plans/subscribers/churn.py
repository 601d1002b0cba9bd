"""Churn classifiers trained on account data and evaluated on a held-out test set."""

from dataclasses import astuple
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirline.ml.features import Features
from weirline.ml.full_tree import classify_by_full_tree
from weirline.ml.metrics import report_outcomes
from weirline.ml.models import CLASS_LIMITS, TreeLimits, forest, logistic, tree
from weirline.ml.trials import EvaluationResult, evaluate_classifiers
from weirline.operators.columns import union_labelled
from weirline.plans.subscribers.features import (
    KEY,
    churn_label,
    build_labelled_examples,
)
from weirline.session import run_concurrently
from weirline.sources.catalog import create_literal_df, load_table

CHARGES_FEATURES = Features(["monthly_charges"])
TENURE_FEATURES = Features(["tenure"])
TENURE_AND_CHARGES_FEATURES = Features(["tenure", "monthly_charges"])
ALL_NUMERIC_FEATURES = Features(
    ["age", "senior_citizen", "hours_per_week", "tenure", "monthly_charges"]
)
SCORE_COLUMNS = [KEY, "label", "is_test", "probability", "prediction", "test_accuracy"]
COMPARISON_SCHEMA = """
    model string, usable_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint,
    accuracy double, precision double, recall double, f1 double
"""


def score_churn(
    subscribers: DataFrame,
    name: str,
    estimator: Estimator,
    features: Features,
    test_share: float,
) -> DataFrame:
    """Train one classifier and score every labelled subscriber with the required features."""
    examples_df = build_labelled_examples(
        subscribers, churn_label(), features, test_share
    )
    return evaluate_classifiers(examples_df, KEY, features, {name: estimator})[
        name
    ].scored


def predict_churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn with logistic regression on monthly charges ('simple') and on charges and tenure ('multiple')."""
    subscribers = load_table(spark, data_dir, "subscribers")
    configs = {
        "simple": (CHARGES_FEATURES, 0.35),
        "multiple": (TENURE_AND_CHARGES_FEATURES, 0.2),
    }
    fit_tasks = [
        partial(score_churn, subscribers, name, logistic(), *config)
        for name, config in configs.items()
    ]
    scored_dfs = run_concurrently(spark, fit_tasks)
    return union_labelled(
        "model",
        {name: df.select(*SCORE_COLUMNS) for name, df in zip(configs, scored_dfs)},
    )


def predict_churn_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn from tenure with a fully grown decision tree."""
    examples_df = build_labelled_examples(
        load_table(spark, data_dir, "subscribers"), churn_label(), TENURE_FEATURES, 0.2
    )
    scored_df = classify_by_full_tree(examples_df, "tenure")
    accuracy = report_outcomes(scored_df.where("is_test"), "tree").accuracy
    return scored_df.select(
        KEY,
        "tenure",
        "label",
        "is_test",
        "prediction",
        lit(accuracy).alias("test_accuracy"),
    )


def predict_churn_forest(
    spark: SparkSession, data_dir: str, limits: TreeLimits = CLASS_LIMITS
) -> DataFrame:
    """Predict churn from tenure and monthly charges with a random forest."""
    scored_df = score_churn(
        load_table(spark, data_dir, "subscribers"),
        "forest",
        forest(limits),
        TENURE_AND_CHARGES_FEATURES,
        0.3,
    )
    return scored_df.select(*SCORE_COLUMNS)


def try_churn_models(
    subscribers: DataFrame, limits: TreeLimits
) -> tuple[DataFrame, dict[str, EvaluationResult]]:
    """Evaluate three classifiers on all numeric features, using the same train/test split.

    Returns the labelled examples and the evaluation result for each model.
    """
    examples_df = build_labelled_examples(
        subscribers, churn_label(), ALL_NUMERIC_FEATURES, 0.3
    )
    estimators = {
        "logistic": logistic(),
        "tree": tree(limits),
        "forest": forest(limits),
    }
    return examples_df, evaluate_classifiers(
        examples_df, KEY, ALL_NUMERIC_FEATURES, estimators
    )


def compare_numeric_models(
    spark: SparkSession, data_dir: str, limits: TreeLimits = CLASS_LIMITS
) -> DataFrame:
    """Return confusion counts and metrics for three classifiers, using all numeric features and the same split."""
    examples_df, results = try_churn_models(
        load_table(spark, data_dir, "subscribers"), limits
    )
    usable_rows = examples_df.count()
    confusion_by_model = {name: result.outcomes for name, result in results.items()}
    rows = [
        (
            name,
            usable_rows,
            *astuple(counts),
            counts.accuracy,
            counts.precision,
            counts.recall,
            counts.f1,
        )
        for name, counts in confusion_by_model.items()
    ]
    return create_literal_df(spark, rows, COMPARISON_SCHEMA)
