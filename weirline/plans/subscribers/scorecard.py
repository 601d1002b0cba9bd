"""Per-class evaluation metrics for the income and churn classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weirline.ml.models import CLASS_LIMITS, TreeLimits
from weirline.plans.subscribers.churn import try_churn_models
from weirline.plans.subscribers.income import try_income_models
from weirline.session import run_concurrently
from weirline.sources.catalog import create_literal_df, load_table

TASKS = {"income": try_income_models, "churn": try_churn_models}
CLASS_SCORES_SCHEMA = """
    task string, model string, label int, class_rows bigint, support bigint, predicted_rows bigint,
    correct_rows bigint, precision double, recall double, f1 double, accuracy double
"""


def compute_model_class_scores(
    spark: SparkSession, data_dir: str, limits: TreeLimits = CLASS_LIMITS
) -> DataFrame:
    """Compute precision, recall, F1 and support per task, model and class on each task's test set."""
    subscribers = load_table(spark, data_dir, "subscribers")
    evaluations = run_concurrently(
        spark,
        [
            partial(evaluate_models, subscribers, limits)
            for evaluate_models in TASKS.values()
        ],
    )
    rows = []
    for task, (examples_df, results) in zip(TASKS, evaluations):
        class_counts = dict(examples_df.groupBy("label").count().collect())
        for model, result in results.items():
            for label, metrics in result.outcomes.per_class.items():
                counts = (
                    class_counts.get(label, 0),
                    metrics.support,
                    metrics.tp + metrics.fp,
                    metrics.tp,
                )
                rows.append(
                    (
                        task,
                        model,
                        label,
                        *counts,
                        metrics.precision,
                        metrics.recall,
                        metrics.f1,
                        metrics.accuracy,
                    )
                )
    return create_literal_df(spark, rows, CLASS_SCORES_SCHEMA)
