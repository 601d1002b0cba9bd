"""Grade toxicity severity using cumulative-link ordinal regression on term features.

A text's score is the sum of its term weights. The probability of a grade above ``g`` is the sigmoid of
the score minus the ``g``-th ordered threshold, so all grades share the same weights. Term features are
binary and are not normalised by text length.

Terms that are rare in clean training texts are also scored by their stems. This catches inflections missing
from the labelled data without penalising harmless words that share a prefix with an abusive one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    log,
    sign,
    try_divide,
    when,
    zeroifnull,
)

from weirline.llm.arrays import Ragged
from weirline.llm.features import SparseRows
from weirline.llm.fitting import (
    Loss,
    SampleLimits,
    fit_linear,
    clean_labels,
    sample_texts,
    sigmoid,
)
from weirline.llm.tasks import Columns, map_texts, compute_metrics_column
from weirline.llm.words import find_runs, to_terminated_bytes
from weirline.sources.scratch import materialise, scratch_scope

SAMPLE_BOUND = SampleLimits(rows=16_000, text_bytes=64 << 20)
# Minimum number of distinct abusive terms for a flagged text to reach grades 2 and 3.
TERMS_BY_GRADE = (2, 4)
# Critical value of the likelihood-ratio test for association between a term and the labels: p < 0.001.
_CHI2_CRITICAL_VALUE = 10.83
# Inflections share a prefix, so stems are approximated by a word's first three to eight bytes.
STEM_BYTES = range(3, 9)
_STEM_MASKS = np.array([(1 << 8 * size) - 1 for size in STEM_BYTES], np.uint64).view(
    np.int64
)
_LAST_BYTE_MASKS = np.array(
    [0xFF << 8 * (size - 1) for size in STEM_BYTES], np.uint64
).view(np.int64)
_FEATURES_PER_TERM = 1 + len(STEM_BYTES)
# Stem features are ignored for terms that appear in at least this many clean training texts.
MIN_HARMLESS_COUNT = 3
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the hash and byte prefix of each distinct term, and the term indices for each text.

    Terms are lowercased words, split on whitespace and ASCII punctuation.
    """
    content = to_terminated_bytes(pc.utf8_lower(texts))
    words = find_runs(content, _IS_TERM_BYTE.take(content.values))
    term_indices, terms = pd.factorize(words.hashes().values.view(np.int64))
    prefixes = np.empty(len(terms), np.int64)
    prefixes[term_indices] = words.heads().view(np.int64)
    return terms, prefixes, words.starts.with_values(term_indices).tally()[0]


@dataclass(frozen=True)
class Vocabulary:
    """Selected term and stem ``features``, plus the ``harmless`` terms that are exempt from stem matching."""

    features: pd.Index
    harmless: pd.Index

    def columns(self, texts: pa.Array) -> Ragged:
        """Return each text's feature indices: each known term followed by its stems, with -1 for missing features."""
        terms, prefixes, doc_terms = _extract_terms(texts)
        prefixes = np.where(self.harmless.get_indexer(terms) < 0, prefixes, 0)[:, None]
        stems = np.where(prefixes & _LAST_BYTE_MASKS, prefixes & _STEM_MASKS, 0)
        columns = self.features.get_indexer(
            np.column_stack([terms, stems]).ravel()
        ).reshape(-1, _FEATURES_PER_TERM)
        known_terms = doc_terms.where((columns >= 0).any(axis=1)[doc_terms.values])
        return Ragged(
            columns[known_terms.values].astype(np.int32).ravel(),
            _FEATURES_PER_TERM * known_terms.offsets,
        )


def _count_features(columns: Ragged) -> SparseRows:
    """Build sparse features: 1 for each known term, and the number of matching terms for each known stem."""
    distinct, counts = columns.where(columns.values >= 0).tally()
    return SparseRows(distinct, counts.astype(np.float32))


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with a weight per ``vocabulary`` feature and thresholds between adjacent grades."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > g)`` for each text and each ``g`` from 0 upwards."""
        return sigmoid(
            _count_features(self.vocabulary.columns(texts)).dot(self.weights)[:, None]
            - self.thresholds
        )

    def severity(self, text: Column) -> Column:
        """Return a struct of ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

        A text is toxic if ``P(grade > 0)`` exceeds 0.5. Null or empty text is scored like any text with no
        known terms. Long texts are not truncated. The result is a single struct column, which avoids name
        collisions with existing columns.
        """

        def predict_severity(texts: pa.Array) -> Columns:
            exceedance_probs = self.exceedance(texts)
            return {
                "expected_severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1),
                "toxic_probability": exceedance_probs[:, 0],
                "toxic": exceedance_probs[:, 0] > 0.5,
            }

        schema = "expected_severity double, grade int, toxic_probability double, toxic boolean"
        return compute_metrics_column(text, predict_severity, schema)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out toxic rows, keeping all columns. Each row is scored on its own text, regardless of id."""
        return docs.where(~self.severity(col("text"))["toxic"])


@scratch_scope()
def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    terms_by_grade: Sequence[int] = TERMS_BY_GRADE,
    bound: SampleLimits = SAMPLE_BOUND,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a severity model to the grades in ``labels[label]`` (0 is clean), using a sample limited by ``bound``.

    Binary labels carry no severity information, so in that case flagged texts are graded by their number of
    distinct abusive terms, using the ``terms_by_grade`` cutoffs. A term is abusive if its weight, including
    stems, reaches a third of the toxicity threshold in an initial binary fit.

    Null and negative labels are ignored. With no flagged texts, the model never predicts toxic. Oversized
    texts are excluded from the sample rather than truncated.
    """
    sample = sample_texts(docs, clean_labels(labels, label).where("label >= 0"), bound)
    vocabulary = _fit_vocabulary(sample)

    def extract_features(block: pa.RecordBatch) -> Columns:
        return {
            "turn": block["turn"],
            "label": block["label"],
            "columns": vocabulary.columns(block["text"]).to_lists(),
        }

    table = (
        map_texts(
            sample, extract_features, "turn double, label int, columns array<int>"
        )
        .toArrow()
        .sort_by("turn")
    )
    columns = Ragged.from_lists(table["columns"].combine_chunks())
    grades = table["label"].to_numpy()
    features = _count_features(columns)
    n_features = len(vocabulary.features)
    weights, thresholds = fit_ordinal(features, n_features, grades, penalty)
    if grades.max(initial=0) == 1 and terms_by_grade:
        term_weights = (
            np.append(weights, 0)[columns.values]
            .reshape(-1, _FEATURES_PER_TERM)
            .sum(axis=1)
        )
        terms = Ragged(term_weights, columns.offsets // _FEATURES_PER_TERM)
        abusive_term_counts = terms.sums(term_weights >= thresholds[0] / 3)
        grades = grades * (
            1 + np.searchsorted(terms_by_grade, abusive_term_counts, side="right")
        )
        weights, thresholds = fit_ordinal(features, n_features, grades, penalty)
    return SeverityModel(vocabulary, weights, thresholds)


def _fit_vocabulary(sample: DataFrame) -> Vocabulary:
    """Select the terms and stems that are significantly more frequent in flagged texts than in the whole sample."""

    def count_doc_frequencies(block: pa.RecordBatch) -> Columns:
        terms, prefixes, doc_terms = _extract_terms(block["text"])
        is_flagged = block["label"].to_numpy()[doc_terms.rows] > 0
        flagged, clean = (
            np.bincount(doc_terms.values[mask], minlength=len(terms))
            for mask in (is_flagged, ~is_flagged)
        )
        return {"term": terms, "head": prefixes, "flagged": flagged, "clean": clean}

    sum_exprs = [F.sum(name).alias(name) for name in ("flagged", "clean")]
    partial_counts = map_texts(
        sample,
        count_doc_frequencies,
        "term bigint, head bigint, flagged bigint, clean bigint",
        4 << 20,
    )
    terms = materialise(partial_counts.groupBy("term", "head").agg(*sum_exprs))
    prefix = col("head")
    masks = zip(_STEM_MASKS.tolist(), _LAST_BYTE_MASKS.tolist())
    stems = [
        when(prefix.bitwiseAND(byte_mask) != 0, prefix.bitwiseAND(stem_mask))
        for stem_mask, byte_mask in masks
    ]
    stemmed = terms.withColumn("feature", explode(array(*stems))).dropna()
    is_harmless = col("clean") >= MIN_HARMLESS_COUNT
    counts = (
        stemmed.where(~is_harmless)
        .groupBy("feature")
        .agg(*sum_exprs)
        .union(terms.select("term", "flagged", "clean"))
    )

    flagged_rate = sample.agg(avg(sign("label"))).first()[0] or 0.0
    features = materialise(
        counts.where(_is_significant(flagged_rate)).select("feature")
    )
    harmless = stemmed.where(is_harmless).join(features, "feature").select("term")
    return Vocabulary(
        *(
            pd.Index(np.unique(df.toArrow()[0].to_numpy()))
            for df in (features, harmless)
        )
    )


def _is_significant(flagged_rate: float) -> Column:
    """Apply a G-test to a feature's ``flagged`` and ``clean`` counts to check if its rate exceeds ``flagged_rate``."""

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(2 * observed * log(try_divide(observed, expected)))

    flagged, clean = col("flagged"), col("clean")
    expected = (flagged + clean) * flagged_rate
    statistic = compute_g_term(flagged, expected) + compute_g_term(
        clean, flagged + clean - expected
    )
    return (flagged > expected) & (statistic >= _CHI2_CRITICAL_VALUE)


def fit_ordinal(
    features: SparseRows, n_features: int, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds by penalised maximum likelihood."""
    if not grades.any():
        return np.zeros(n_features, np.float32), np.array([np.inf])
    initial_params = np.zeros(n_features + grades.max())
    weights, threshold_params = fit_linear(
        features,
        n_features,
        cumulative_link_loss(grades),
        initial_params,
        penalty,
        steps=300,
    )
    return weights, _compute_thresholds(threshold_params)


def _compute_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build thresholds from a first threshold followed by increments. Softplus keeps the increments positive."""
    return np.cumsum(
        np.append(threshold_params[:1], np.logaddexp(0, threshold_params[1:]) + 1e-6)
    )


def cumulative_link_loss(grades: np.ndarray) -> Loss:
    """Return a loss function giving the ordered logit negative log-likelihood of ``grades`` and its gradients."""

    def loss(
        scores: np.ndarray, threshold_params: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        bounds = np.concatenate(
            [[-np.inf], _compute_thresholds(threshold_params), [np.inf]]
        )
        lower, upper = bounds[grades], bounds[grades + 1]
        # Compute sigmoid(upper - s) - sigmoid(lower - s) as a product of three factors to avoid underflow.
        gap = -np.expm1(lower - upper)
        nll = (
            np.logaddexp(0, scores - upper)
            + np.logaddexp(0, lower - scores)
            - np.log(gap)
        ).sum()
        grad_upper = -sigmoid(scores - upper) - (1 - gap) / gap
        grad_lower = sigmoid(lower - scores) + (1 - gap) / gap
        grad_bounds = np.bincount(grades + 1, grad_upper, len(bounds)) + np.bincount(
            grades, grad_lower, len(bounds)
        )
        grad_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, sigmoid(threshold_params[1:])
        )
        return nll, -grad_upper - grad_lower, grad_params

    return loss
