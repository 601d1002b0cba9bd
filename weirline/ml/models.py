"""Model training and scoring. The target column is always ``label``; classes are 0 and 1."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark import SparkContext
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.ml.features import (
    CODED,
    INDICATORS,
    Dictionary,
    Features,
    fit_preprocessing,
)
from weirline.ml.forests import Forest, Growth, fit_forest
from weirline.session import cached, run_concurrently
from weirline.sources.files import exists

SEED = 42
NUM_TREES = 100
# Maximum row count for training a forest with MLlib. Above it, MLlib is several times slower than ``fit_forest``.
SMALL_FOREST_ROWS = 50_000
_FEWEST_TASK_ROWS = 1_000
_MOST_TASK_ROWS = 500_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TreeLimits:
    """Tree hyperparameters: maximum ``depth`` (MLlib allows up to 30) and minimum training rows per leaf.

    Split candidates come from ``bins`` quantiles of each feature. Each level of depth costs one pass over the data.
    """

    depth: int
    leaf_rows: int
    bins: int = 64

    @property
    def settings(self) -> dict:
        tree_params = {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.leaf_rows,
            "maxBins": self.bins,
        }
        return {"featuresCol": CODED, "seed": SEED, **tree_params}


# The depths at which the error on held-out subscribers levelled off.
CLASS_LIMITS = TreeLimits(depth=11, leaf_rows=20)
REGRESSION_LIMITS = TreeLimits(depth=12, leaf_rows=2)


@dataclass(frozen=True)
class FittedModel:
    """A model bundled with its fitted preprocessing, so it can score raw rows without refitting.

    The model is ``forest`` if set, and otherwise the last stage of ``pipeline``.
    """

    dictionary: Dictionary | None
    pipeline: PipelineModel
    forest: Forest | None = None

    def transform(self, rows: DataFrame) -> DataFrame:
        rows = self.pipeline.transform(
            self.dictionary.encode(rows) if self.dictionary else rows
        )
        return self.forest.transform(rows) if self.forest else rows

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.pipeline.save(f"{folder}/pipeline")
        if self.dictionary:
            self.dictionary.entries.write.parquet(f"{folder}/dictionary")
        if self.forest:
            self.forest.save(SparkSession.active(), f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedModel":
        pipeline = PipelineModel.load(f"{folder}/pipeline")
        forest_model = (
            Forest.load(spark, f"{folder}/forest")
            if exists(spark, f"{folder}/forest")
            else None
        )
        if not exists(spark, f"{folder}/dictionary"):
            return cls(None, pipeline, forest_model)
        entries = spark.read.parquet(f"{folder}/dictionary")
        columns = sorted(
            name for (name,) in entries.select("column_name").distinct().collect()
        )
        return cls(Dictionary(columns, entries), pipeline, forest_model)


def least_squares() -> Estimator:
    """Create an ordinary least squares estimator with an intercept, solved exactly in one pass over the data."""
    return LinearRegression(featuresCol=INDICATORS, solver="normal", regParam=0.0)


def logistic(penalty: float = 0.0) -> Estimator:
    """Create a logistic regression estimator with an intercept and an optional L2 penalty."""
    return LogisticRegression(featuresCol=INDICATORS, regParam=penalty)


def tree(limits: TreeLimits = CLASS_LIMITS) -> Estimator:
    """Create a decision tree classifier."""
    return DecisionTreeClassifier(**limits.settings)


def forest(limits: TreeLimits = CLASS_LIMITS) -> Estimator:
    """Create a random forest classifier."""
    return RandomForestClassifier(numTrees=NUM_TREES, **limits.settings)


def regression_forest(limits: TreeLimits = REGRESSION_LIMITS) -> Estimator:
    """Create a random forest regressor that considers all features at every split."""
    return RandomForestRegressor(
        numTrees=NUM_TREES, featureSubsetStrategy="all", **limits.settings
    )


def without_summary(model: Model) -> Model:
    """Drop a model's training summary.

    The summary references the session, which would be serialised with every scoring task. Spark 4.1 cannot
    serialise a session in which any query has used an ``Observation``.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model


def _estimate_training_tasks(spark: SparkSession, rows: int) -> int:
    """Derive the task count from the row count, since MLlib reuses the input partitioning over many passes."""
    if rows == 0:
        raise ValueError("There are no rows to train on")
    usable_cores = min(
        spark.sparkContext.defaultParallelism, ceil(rows / _FEWEST_TASK_ROWS)
    )
    return max(usable_cores, ceil(rows / _MOST_TASK_ROWS))


def fit_models(
    train_df: DataFrame,
    key: str,
    features: Features,
    estimators: Mapping[str, Estimator],
) -> dict[str, FittedModel]:
    """Fit several estimators concurrently on the same preprocessed data.

    Rows are partitioned and sorted by their unique ``key``, so a recomputed partition draws the same bootstrap sample.
    """
    spark = train_df.sparkSession
    num_rows = train_df.count()
    selected_df = train_df.select(key, *features.names, "label")
    num_tasks = _estimate_training_tasks(spark, num_rows)
    dictionary = (
        Dictionary.fit(train_df, features.categorical) if features.categorical else None
    )
    stages = fit_preprocessing(train_df, features, dictionary)
    encoded_df = dictionary.encode(selected_df) if dictionary else selected_df
    sorted_df = encoded_df.repartition(num_tasks, key).sortWithinPartitions(key)

    def get_large_forest_params(estimator: Estimator) -> Growth | None:
        is_large = num_rows > SMALL_FOREST_ROWS and estimator.getFeaturesCol() == CODED
        return Growth.of(estimator, len(features.names)) if is_large else None

    inputs = [
        [key, *features.coded] if get_large_forest_params(e) else [e.getFeaturesCol()]
        for e in estimators.values()
    ]
    columns = {name for names in inputs for name in names}

    def fit(vectors: DataFrame, estimator: Estimator) -> FittedModel:
        if forest_params := get_large_forest_params(estimator):
            is_valid_label = (
                "label IN (0, 1)"
                if isinstance(estimator, Classifier)
                else "abs(label) < double('inf')"
            )
            if vectors.where(f"({is_valid_label}) IS NOT TRUE").count():
                raise ValueError("Labels must be finite numbers, and classes 0 or 1")
            forest_model = fit_forest(
                vectors, key, features.coded, forest_params, num_tasks
            )
            return FittedModel(dictionary, PipelineModel(stages), forest_model)
        if isinstance(estimator, Classifier) and estimator.getFeaturesCol() == CODED:
            # Tree classifiers need both classes declared, even if the training data contains only one.
            vectors = vectors.withMetadata("label", _BINARY_LABEL_METADATA)
        return FittedModel(
            dictionary,
            PipelineModel([*stages, without_summary(estimator.fit(vectors))]),
        )

    with cached(
        PipelineModel(stages)
        .transform(sorted_df)
        .select(col("label").cast("double"), *columns)
    ) as vectors:
        models = run_concurrently(
            spark,
            [partial(fit, vectors, estimator) for estimator in estimators.values()],
        )
    return dict(zip(estimators, models))


def fit_model(
    train_df: DataFrame, key: str, features: Features, estimator: Estimator
) -> FittedModel:
    """Fit a single estimator. See ``fit_models``."""
    return fit_models(train_df, key, features, {"only": estimator})["only"]


def predict(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column from a regression model."""
    return model.transform(rows).select(
        *rows.columns, col("prediction").alias("prediction", metadata={})
    )


def classify(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Add the ``probability`` of class 1 and a ``prediction`` that is 1 where the probability exceeds 0.5."""
    scored_df = model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def feature_importances(model: FittedModel, features: Features) -> dict[str, float]:
    """Return a tree model's normalised impurity-based feature importances, or uniform ones if it has no splits."""
    last_stage = model.pipeline.stages[-1]
    importances = (
        model.forest.importances
        if model.forest
        else last_stage.featureImportances.toArray().tolist()
    )
    return dict(
        zip(
            features.names,
            (
                importances
                if any(importances)
                else [1 / len(importances)] * len(importances)
            ),
        )
    )
