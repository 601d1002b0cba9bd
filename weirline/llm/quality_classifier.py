"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text with no negatives.

An unlabelled document is positive with some class prior. The negative-class loss on unlabelled data, minus the prior
times the negative-class loss on trusted documents, is an unbiased estimate of the loss on true negatives. A flexible
model can drive this estimate below zero by overfitting, so it is constrained to be non-negative. See Kiryo,
Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).

The risk, its gradient and the prior are computed over all unlabelled documents in distributed passes. To limit the
number of passes, each update is solved on a small pilot sample, whose estimate is first corrected to match the value
and gradient from the last full pass, as in Shamir, Srebro and Zhang, "Communication-Efficient Distributed
Optimization using an Approximate Newton-type Method" (ICML 2014). An update is accepted only if it lowers the risk
on the full corpus.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from weirline.llm.corpus import deduplicate_texts_by_id
from weirline.llm.features import HashedNgrams, SparseRows
from weirline.llm.fitting import (
    MAX_ITERATIONS,
    LogisticModel,
    SampleLimits,
    fit_logistic,
    minimise,
    sample_features,
    sigmoid,
)
from weirline.llm.tasks import sum_over_texts

logger = logging.getLogger(__name__)

# Most unlabelled rows resemble the trusted ones, so a model separating the two needs strong regularisation.
_RANKING_PENALTY = 1e-2
# Each task returns one gradient, so partitions are coalesced to about this many documents each.
_DOCUMENTS_PER_TASK = 50_000

# A value and its gradient with respect to a point: the parameter vector of weights followed by the bias.
ValueAndGradient = tuple[float, np.ndarray]


def fit_positive_unlabelled(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    features: HashedNgrams = HashedNgrams(),
    bound: SampleLimits = SampleLimits(rows=2000, text_bytes=8 << 20),
    penalty: float = 2e-4,
    passes: int = 3,
) -> LogisticModel:
    """Fit a quality classifier with the ``doc_id`` values in ``trusted`` as positives and all ``docs`` as unlabelled.

    The positive and pilot samples are each limited by ``bound``, which one very long text cannot exhaust. Each of the
    ``passes`` reads every text in full and treats null as empty. Duplicate ids keep the greatest text, and null ids
    are dropped. ``prior`` is the fraction of positives and is estimated if omitted. Other columns are ignored. With
    no trusted documents, as with an empty table, the model scores every text 0.5.
    """
    positive, pilot = (
        sample_features(docs, _select_distinct_ids(df), features, bound, seed)[0]
        for seed, df in enumerate([trusted, docs])
    )
    if not len(positive):
        return LogisticModel(features, np.zeros(features.width, np.float32), 0.0)
    texts = deduplicate_texts_by_id(docs)
    num_partitions = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        texts.count() // _DOCUMENTS_PER_TASK,
    )
    ranking = Ranking.fit(positive, pilot, features.width)
    evaluate = partial(
        measure_corpus, texts.coalesce(num_partitions), features, ranking
    )

    risk = Risk(
        positive,
        len(pilot),
        estimate_prior(ranking.histogram(pilot)) if prior is None else prior,
        penalty,
    )
    point = minimise(
        lambda x: risk(x, mean_score(pilot, x)),
        ranking.start(pilot, risk.prior),
        MAX_ITERATIONS,
    )
    corpus_score, histogram = evaluate(point)
    risk = Risk(
        positive,
        histogram.sum(),
        estimate_prior(histogram) if prior is None else prior,
        penalty,
    )
    damping = penalty
    for _ in range(passes - 1):
        candidate = _corrected_step(risk, pilot, point, corpus_score, damping)
        candidate_score, _ = evaluate(candidate)
        if risk(candidate, candidate_score)[0] < risk(point, corpus_score)[0]:
            point, corpus_score = candidate, candidate_score
        else:
            damping *= 8
    logger.info(
        "Risk %.5f over %d documents, %.1f%% good",
        risk(point, corpus_score)[0],
        risk.documents,
        100 * risk.prior,
    )
    return LogisticModel(features, point[:-1].astype(np.float32), float(point[-1]))


def _select_distinct_ids(df: DataFrame) -> DataFrame:
    return (
        df.select(col("doc_id").cast("bigint"), lit(0).alias("label"))
        .dropna()
        .distinct()
    )


def mean_score(rows: SparseRows, point: np.ndarray) -> ValueAndGradient:
    """Return the mean positive-class probability, which equals the negative-class sigmoid loss, and its gradient."""
    scores = sigmoid(rows.dot(point[:-1]) + point[-1])
    margin_grads = scores * (1 - scores) / len(rows)
    return scores.mean(), np.append(
        rows.transposed_dot(margin_grads, len(point) - 1), margin_grads.sum()
    )


@dataclass(frozen=True)
class Risk:
    """Non-negative PU risk: sigmoid loss on positives, estimated loss on negatives clamped at zero, and an L2 penalty.

    The clamp is a softplus scaled to the estimate's sampling error, so the risk is differentiable
    everywhere and robust to a slightly misspecified prior.
    """

    positive: SparseRows
    documents: int
    prior: float
    penalty: float

    def __call__(
        self, point: np.ndarray, unlabelled: ValueAndGradient
    ) -> ValueAndGradient:
        """Return the risk and its gradient, given the unlabelled documents' ``mean_score`` at ``point``."""
        pos_score, pos_grad = (
            self.prior * term for term in mean_score(self.positive, point)
        )
        std_error = np.sqrt(self.prior**2 / len(self.positive) + 1 / self.documents)
        scaled_neg_risk = (unlabelled[0] - pos_score) / std_error
        weights = np.append(point[:-1], 0)
        value = (
            self.prior
            - pos_score
            + std_error * np.logaddexp(0, scaled_neg_risk)
            + self.penalty * (weights @ weights) / 2
        )
        return (
            value,
            sigmoid(scaled_neg_risk) * (unlabelled[1] - pos_grad)
            - pos_grad
            + self.penalty * weights,
        )


@dataclass(frozen=True)
class Ranking:
    """Two-fold cross-fitted logistic regression of trusted versus unlabelled rows, giving out-of-fold scores.

    A row's fold is derived from its text, so no row is scored by a model trained on it or on a duplicate of it.
    ``cuts`` holds the score thresholds, which are the sorted margins of the trusted rows.
    """

    halves: list[tuple[np.ndarray, float]]
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, positive: SparseRows, pilot: SparseRows, num_features: int
    ) -> "Ranking":
        rows = SparseRows.stacked([positive, pilot])
        is_trusted = np.arange(len(rows)) < len(positive)
        is_odd = rows.columns.lengths % 2 == 1
        models = [
            fit_logistic(
                rows.where(fold), num_features, is_trusted[fold], _RANKING_PENALTY
            )
            for fold in (is_odd, ~is_odd)
        ]
        return cls(models, np.sort(cls(models, np.empty(0)).margins(positive)))

    def margins(self, rows: SparseRows) -> np.ndarray:
        return np.choose(
            rows.columns.lengths % 2,
            [rows.dot(weights) + bias for weights, bias in self.halves],
        )

    def histogram(self, rows: SparseRows) -> np.ndarray:
        """Count rows per bin, where bin ``i`` holds the rows whose margin meets exactly ``i`` thresholds."""
        return np.bincount(
            np.searchsorted(self.cuts, self.margins(rows), side="right"),
            minlength=len(self.cuts) + 1,
        )

    def start(self, pilot: SparseRows, prior: float) -> np.ndarray:
        """Return an initial point whose positive rate is ``prior``. The risk is flat if every row scores positive."""
        weights = np.mean([weights for weights, _ in self.halves], axis=0, dtype=float)
        weights /= max(pilot.dot(weights).std(), 0.05)
        return np.append(weights, -np.quantile(pilot.dot(weights), 1 - prior))


def measure_corpus(
    texts: DataFrame, features: HashedNgrams, ranking: Ranking, point: np.ndarray
) -> tuple[ValueAndGradient, np.ndarray]:
    """Compute the ``mean_score`` of all texts at ``point`` and their ranking histogram in a single pass."""

    def compute_batch_totals(batch: pa.Array) -> np.ndarray:
        rows = features(batch)
        return np.concatenate(
            [len(rows) * np.append(*mean_score(rows, point)), ranking.histogram(rows)]
        )

    sums, histogram = np.split(
        sum_over_texts(texts, compute_batch_totals, len(point) + len(ranking.cuts) + 2),
        [len(point) + 1],
    )
    means = sums / histogram.sum()
    return (means[0], means[1:]), histogram


def _corrected_step(
    risk: Risk,
    pilot: SparseRows,
    start: np.ndarray,
    corpus_score: ValueAndGradient,
    damping: float,
) -> np.ndarray:
    """Minimise the damped risk, with the pilot's mean score linearly corrected to match the corpus at ``start``."""
    value_offset, grad_offset = (
        full - sampled for full, sampled in zip(corpus_score, mean_score(pilot, start))
    )

    def objective(point: np.ndarray) -> ValueAndGradient:
        (score, score_grad), delta = mean_score(pilot, point), point - start
        value, gradient = risk(
            point,
            (score + value_offset + grad_offset @ delta, score_grad + grad_offset),
        )
        return value + damping * (delta @ delta) / 2, gradient + damping * delta

    return minimise(objective, start, MAX_ITERATIONS // 2)


def estimate_prior(histogram: np.ndarray) -> float:
    """Estimate the class prior of unlabelled documents from their ``Ranking.histogram``, using best-bin estimation.

    Only positives score highly, so the prior is the fraction of unlabelled rows above a threshold divided by the
    fraction of trusted rows above it. The threshold with the lowest upper confidence bound is used. See Garg, Wu,
    Smola, Balakrishnan and Lipton, "Mixture Proportion Estimation and PU Learning: A Modern Approach" (NeurIPS 2021).
    """
    num_trusted = len(histogram) - 1
    num_docs = histogram.sum()
    tail_fractions = (
        1 - np.cumsum(histogram[:-1]) / num_docs,
        1 - np.arange(num_trusted) / num_trusted,
    )
    best_bin = np.argmin(
        (tail_fractions[0] + num_trusted**-0.5 + num_docs**-0.5) / tail_fractions[1]
    )
    return min(float(tail_fractions[0][best_bin] / tail_fractions[1][best_bin]), 1.0)
