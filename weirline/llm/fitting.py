"""Fit linear models on a bounded sample of labelled documents.

Sampling and feature extraction run on the executors. The fit is small enough to run on the driver, and the
model then scores every document on the executors.
"""

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from weirline.llm.arrays import Ragged
from weirline.llm.corpus import bounded_sample, select_document_texts, uniform_hash
from weirline.llm.features import HashedNgrams, SparseRows
from weirline.llm.tasks import Columns, map_texts, compute_metrics_column
from weirline.sources.scratch import materialise, scratch_scope

logger = logging.getLogger(__name__)

# Maps (per-row scores, extra parameters) to (loss, gradient w.r.t. scores, gradient w.r.t. extra parameters).
Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]

# Iteration limit for a fit that does not converge earlier.
MAX_ITERATIONS = 40
_CURVATURE_PAIRS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a training sample. Documents are never truncated."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over hashed n-gram features."""

    features: HashedNgrams
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.features(texts).dot(self.weights) + self.bias)

    def probability(self, text: Column) -> Column:
        """Predict a probability for each text. Null or empty texts have no features and get ``sigmoid(bias)``."""
        return compute_metrics_column(
            text, lambda texts: {"value": self.probabilities(texts)}, "value double"
        )["value"]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` as ``label``, dropping nulls and keeping the maximum label per document."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_texts(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of labelled documents: ``text``, ``label`` and the random sort key ``turn``.

    If the sample exceeds the byte limit, the longest texts are dropped so that they cannot dominate the budget.
    Raises ``ValueError`` if even the shortest text exceeds the limit.
    """
    sampled_labels = broadcast(bounded_sample(labels, "doc_id", bound.rows, seed))
    texts = (
        select_document_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    texts = materialise(
        texts.withColumns(
            {"turn": uniform_hash("doc_id", seed), "size": octet_length("text")}
        )
    )
    sizes = (
        texts.select("size", "turn")
        .toArrow()
        .sort_by([("size", "ascending"), ("turn", "ascending")])
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), bound.text_bytes, side="right"
    )
    if cutoff < len(sizes):
        if not cutoff:
            raise ValueError(
                f"None of the {len(sizes)} labelled texts drawn fits in {bound.text_bytes} bytes"
            )
        logger.warning(
            "The longest %d of %d texts are left out of the sample",
            len(sizes) - cutoff,
            len(sizes),
        )
        cutoff_size, cutoff_key = (column[cutoff].as_py() for column in sizes.columns)
        texts = texts.where(
            (col("size") < cutoff_size)
            | ((col("size") == cutoff_size) & (col("turn") < cutoff_key))
        )
    return texts.select("text", "label", "turn")


@scratch_scope()
def sample_features(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedNgrams,
    bound: SampleLimits,
    seed: int = 0,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and labels for the output of ``sample_texts``, ordered by ``turn``."""

    def featurise(block: pa.RecordBatch) -> Columns:
        matrix = features(block["text"])
        values = matrix.columns.with_values(matrix.values)
        return {
            "label": block["label"],
            "columns": matrix.columns.to_lists(),
            "values": values.to_lists(),
        }

    sample = sample_texts(docs, labels, bound, seed).orderBy("turn")
    table = map_texts(
        sample, featurise, "label int, columns array<int>, values array<float>"
    ).toArrow()
    columns, values = (
        Ragged.from_lists(table[name].combine_chunks())
        for name in ("columns", "values")
    )
    return SparseRows(columns, values.values), table["label"].to_numpy()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_CURVATURE_PAIRS)
    for _ in range(steps):
        direction = -_lbfgs_step(gradient, history)
        for step_size in 0.5 ** np.arange(20):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value < value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params = params + param_delta
        value = new_value
        gradient = new_gradient
        if improvement < 1e-6 * abs(value):
            break
    else:
        logger.info(
            "The fit ends after its %d steps, at a gradient of length %.2g",
            steps,
            np.linalg.norm(gradient),
        )
    return params


def _lbfgs_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step


def fit_linear(
    matrix: SparseRows,
    num_features: int,
    loss: Loss,
    initial_params: np.ndarray,
    penalty: float,
    steps: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and extra parameters that minimise ``loss + penalty * |weights| ** 2 / 2``.

    ``initial_params`` holds ``num_features`` weights followed by the extra parameters.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        value, score_grad, extra_grad = loss(matrix.dot(weights), params[num_features:])
        weight_grad = (
            matrix.transposed_dot(score_grad, num_features) + penalty * weights
        )
        return value + penalty * (weights @ weights) / 2, np.concatenate(
            [weight_grad, extra_grad]
        )

    params = minimise(objective, initial_params, steps if len(matrix) else 0)
    return params[:num_features].astype(np.float32), params[num_features:]


def fit_logistic(
    matrix: SparseRows,
    num_features: int,
    targets: np.ndarray,
    penalty: float,
    steps: int = MAX_ITERATIONS,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on targets in [0, 1] and return its weights and bias (zeros for empty input)."""

    def log_loss(
        scores: np.ndarray, bias: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        logits = scores + bias
        num_samples = max(len(targets), 1)
        errors = (sigmoid(logits) - targets) / num_samples
        return (
            (np.logaddexp(0, logits) - targets * logits).sum() / num_samples,
            errors,
            errors.sum(keepdims=True),
        )

    weights, (bias,) = fit_linear(
        matrix, num_features, log_loss, np.zeros(num_features + 1), penalty, steps
    )
    return weights, float(bias)
