"""Evaluation metrics for classification and regression."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sqrt,
    try_divide,
    when,
)

from weirline.functions.numbers import sum_or_zero
from weirline.operators.columns import with_totals
from weirline.session import get_shuffle_partitions
from weirline.sources.scratch import materialise

log = logging.getLogger(__name__)


def _safe_divide(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


@dataclass(frozen=True)
class Outcomes:
    """Binary confusion matrix with 1 as the positive class. Metrics with a zero denominator are 0."""

    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def accuracy(self) -> float:
        return _safe_divide(self.tp + self.tn, self.tp + self.fp + self.fn + self.tn)

    @property
    def precision(self) -> float:
        return _safe_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> float:
        return _safe_divide(self.tp, self.support)

    @property
    def f1(self) -> float:
        return _safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)

    @property
    def support(self) -> int:
        return self.tp + self.fn

    @property
    def per_class(self) -> dict[int, "Outcomes"]:
        """The confusion matrix for each class, treating that class as positive."""
        return {0: Outcomes(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp), 1: self}

    def __str__(self) -> str:
        lines = [
            f"accuracy {self.accuracy:.3f}, confusion matrix [[{self.tn}, {self.fp}], [{self.fn}, {self.tp}]]"
        ]
        lines += [
            f"class {label}: precision {cm.precision:.3f}, recall {cm.recall:.3f}, F1 {cm.f1:.3f}, support {cm.support}"
            for label, cm in self.per_class.items()
        ]
        return "; ".join(lines)


def report_outcomes(scored_df: DataFrame, model_name: str) -> Outcomes:
    """Compute the confusion matrix from ``label`` and ``prediction``, and log it with per-class metrics."""
    cells = [(1, 1), (0, 1), (1, 0), (0, 0)]
    counts = [
        count_if((col("label") == label) & (col("prediction") == predicted))
        for label, predicted in cells
    ]
    outcomes = Outcomes(*scored_df.agg(*counts).first())
    log.info("%s: %s", model_name, outcomes)
    return outcomes


def regression_errors(
    scored_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, MSE and RMSE over the rows where both the label and the prediction are non-null."""
    error = col(prediction_col) - col(label_col)
    return (
        scored_df.where(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
        )
        .withColumn("rmse", sqrt("mse"))
    )


def _count_class_pairs(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return row counts per observed (actual, predicted) pair, and one row of correct and incorrect totals."""
    pairs = scored_df.groupBy(
        col(label_col).alias("actual_class"),
        col(prediction_col).alias("predicted_class"),
    )
    counts = materialise(pairs.agg(count("*").alias("row_count")))
    is_correct = col("actual_class") == col("predicted_class")
    totals = counts.agg(
        sum_or_zero(when(is_correct, col("row_count"))).alias("total_right"),
        sum_or_zero(when(~is_correct, col("row_count"))).alias("total_wrong"),
    )
    return counts, totals


def confusion_counts(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the full multiclass confusion matrix with one row per cell, including zero counts."""
    counts, totals = _count_class_pairs(scored_df, label_col, prediction_col)
    classes = (
        counts.select("actual_class")
        .union(counts.select("predicted_class"))
        .dropna()
        .distinct()
    )
    # Repartition so that each task generates the matrix rows for its own classes.
    partitioned_df = classes.repartition(
        get_shuffle_partitions(scored_df.sparkSession), "actual_class"
    )
    class_lists_df = with_totals(
        partitioned_df, classes.agg(collect_list("actual_class").alias("classes"))
    )
    cells = class_lists_df.select(
        "actual_class", explode("classes").alias("predicted_class")
    )
    return with_totals(
        cells.join(counts, cells.columns, "left").fillna({"row_count": 0}), totals
    )


def class_report(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute one-vs-rest metrics per class and the overall accuracy. Metrics with a zero denominator are null."""
    counts, totals = _count_class_pairs(scored_df, label_col, prediction_col)
    label = explode(array_distinct(array("actual_class", "predicted_class"))).alias(
        "class_label"
    )
    is_actual = col("class_label") == col("actual_class")
    is_predicted = col("class_label") == col("predicted_class")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("row_count")))

    per_class = (
        counts.select("*", label)
        .groupBy("class_label")
        .agg(
            count_rows_where(is_actual & is_predicted).alias("tp"),
            count_rows_where(~is_actual).alias("fp"),
            count_rows_where(~is_predicted).alias("fn"),
        )
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    total_count = col("total_right") + col("total_wrong")
    tn = total_count - tp - fp - fn
    return with_totals(per_class, totals).select(
        "class_label",
        (tp + fn).alias("support"),
        try_divide(tp, tp + fp).alias("precision"),
        try_divide(tp, tp + fn).alias("recall"),
        try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        try_divide(tn, tn + fp).alias("specificity"),
        try_divide(tn, tn + fn).alias("negative_predictive_value"),
        try_divide("total_right", total_count).alias("accuracy"),
    )
