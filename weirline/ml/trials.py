"""Hold-out evaluation: fit on the training set, evaluate on the test set, and score all rows.

The input must have a ``label`` column and an ``is_test`` column that flags the held-out rows.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from weirline.ml.features import Features
from weirline.ml.metrics import Outcomes, regression_errors, report_outcomes
from weirline.ml.models import FittedModel, classify, fit_model, fit_models, predict
from weirline.session import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A fitted model and its predictions for all rows, with the test metrics added to every row."""

    model: FittedModel
    scored: DataFrame
    outcomes: Outcomes | None = None


def evaluate_classifiers(
    df: DataFrame, key: str, features: Features, estimators: Mapping[str, Estimator]
) -> dict[str, EvaluationResult]:
    """Fit and evaluate classifiers on one split, adding ``probability``, ``prediction`` and ``test_accuracy``."""

    def evaluate(name: str, model: FittedModel) -> EvaluationResult:
        scored_df = classify(model, df)
        outcomes = report_outcomes(scored_df.where("is_test"), name)
        return EvaluationResult(
            model,
            scored_df.withColumn("test_accuracy", lit(outcomes.accuracy)),
            outcomes,
        )

    models = fit_models(df.where("NOT is_test"), key, features, estimators)
    return dict(
        zip(
            models,
            run_concurrently(
                df.sparkSession, [partial(evaluate, *item) for item in models.items()]
            ),
        )
    )


def evaluate_regressor(
    df: DataFrame, key: str, features: Features, estimator: Estimator
) -> EvaluationResult:
    """Fit and evaluate a regressor, adding ``prediction``, ``test_mae`` and ``test_rmse``.

    Unlabelled rows are scored but excluded from training and evaluation.
    """
    model = fit_model(
        df.where("NOT is_test AND label IS NOT NULL"), key, features, estimator
    )
    errors = regression_errors(
        predict(model, df.where("is_test")), "label", "prediction"
    ).first()
    log.info(
        "On %d test rows: MAE %s, MSE %s, RMSE %s",
        errors.row_count,
        errors.mae,
        errors.mse,
        errors.rmse,
    )
    metrics = {
        "test_mae": lit(errors.mae).cast("double"),
        "test_rmse": lit(errors.rmse).cast("double"),
    }
    return EvaluationResult(model, predict(model, df).withColumns(metrics))
