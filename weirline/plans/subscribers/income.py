"""Classifiers that predict income above 50K from subscribers' employment and demographic survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, lower, trim, upper

from weirline.functions.numbers import recode
from weirline.ml.features import Features
from weirline.ml.models import (
    CLASS_LIMITS,
    TreeLimits,
    feature_importances,
    fit_model,
    forest,
    logistic,
    tree,
)
from weirline.ml.trials import EvaluationResult, evaluate_classifiers
from weirline.operators.columns import union_labelled
from weirline.plans.subscribers.cleaning import SURVEY_COLUMNS, MISSING_VALUE_MARKER
from weirline.plans.subscribers.features import KEY, build_labelled_examples
from weirline.sources.catalog import create_literal_df, load_table

FEATURES = Features(
    numeric=["age", "hours_per_week"], categorical=["gender", *SURVEY_COLUMNS]
)
TEST_SHARE = 0.2
# Rare categories can cause perfect separation, so their coefficients need light regularisation to converge.
REG_PARAM = 0.01


def build_income_examples(subscribers: DataFrame) -> DataFrame:
    """Return subscribers with a reported income, labelled 1 if above 50K, with normalised categorical features."""
    normalised_columns = {
        name: coalesce(lower(trim(name)), lit(MISSING_VALUE_MARKER))
        for name in FEATURES.categorical
    }
    label = recode(upper(trim("annual_income")), {">50K": 1, "<=50K": 0})
    return build_labelled_examples(
        subscribers.withColumns(normalised_columns), label, FEATURES, TEST_SHARE
    )


def try_income_models(
    subscribers: DataFrame, limits: TreeLimits
) -> tuple[DataFrame, dict[str, EvaluationResult]]:
    """Evaluate three classifiers on the same train/test split, and return the labelled examples and results."""
    examples_df = build_income_examples(subscribers)
    estimators = {
        "logistic": logistic(REG_PARAM),
        "tree": tree(limits),
        "forest": forest(limits),
    }
    return examples_df, evaluate_classifiers(examples_df, KEY, FEATURES, estimators)


def compare_income_models(
    spark: SparkSession, data_dir: str, limits: TreeLimits = CLASS_LIMITS
) -> DataFrame:
    """Return per-subscriber predictions from the logistic, tree and forest models, trained on the same split."""
    _, results = try_income_models(load_table(spark, data_dir, "subscribers"), limits)
    columns = [KEY, "label", "is_test", "prediction", "test_accuracy"]
    return union_labelled(
        "model",
        {name: result.scored.select(*columns) for name, result in results.items()},
    )


def compute_income_feature_importance(
    spark: SparkSession, data_dir: str, limits: TreeLimits = CLASS_LIMITS
) -> DataFrame:
    """Rank the features by random forest feature importance."""
    examples_df = build_income_examples(load_table(spark, data_dir, "subscribers"))
    importances = feature_importances(
        fit_model(examples_df.where("NOT is_test"), KEY, FEATURES, forest(limits)),
        FEATURES,
    )
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    usable_rows = examples_df.count()
    rows = [
        (name, importances[name], position, usable_rows)
        for position, name in enumerate(ranked_features, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "feature string, importance double, position int, usable_rows bigint",
    )
