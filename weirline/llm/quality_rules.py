"""Quality filter: two hard limits, followed by a calibrated n-gram logistic regression with a fixed threshold."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weirline.llm.arrays import Ragged, mix64
from weirline.llm.features import HashedNgrams, SparseRows
from weirline.llm.fitting import (
    MAX_ITERATIONS,
    LogisticModel,
    SampleLimits,
    fit_logistic,
    clean_labels,
    sample_features,
)
from weirline.llm.tasks import Columns, compute_metrics_column
from weirline.llm.words import (
    is_word_byte,
    split_lines,
    hash_ngrams,
    find_runs,
    to_terminated_bytes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Every fourth sampled document is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, probability double"
)


def compute_text_metrics(texts: pa.Array) -> Columns:
    """Count each text's words, word code points, symbols, duplicate non-blank lines and words in repeated n-grams."""
    text_bytes = to_terminated_bytes(texts)
    in_word = is_word_byte(text_bytes.values)
    words = find_runs(text_bytes, in_word)
    lines = split_lines(text_bytes)
    has_word = np.diff(np.searchsorted(words.starts.values, lines.ends), prepend=0) > 0

    ngrams = hash_ngrams(words.hashes(), REPEAT_WINDOW)
    repeated = ngrams.with_values(np.arange(len(ngrams.values))).where(
        _flag_duplicates_within_row(ngrams, keep=False)
    )
    # Repeated n-grams can overlap, so count only the words not covered by the previous one in the same text.
    start_positions = repeated.values + REPEAT_WINDOW * repeated.rows.astype(np.int64)
    newly_covered = np.minimum(
        np.diff(start_positions, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return {
        "n_words": words.starts.lengths,
        "word_chars": text_bytes.sums(in_word & (text_bytes.values & 0xC0 != 0x80)),
        "n_symbols": text_bytes.sums(_IS_SYMBOL.take(text_bytes.values)),
        "n_dup_lines": lines.starts.sums(
            has_word & _flag_duplicates_within_row(lines.hashes(), keep="first")
        ),
        "n_repeat_words": repeated.sums(newly_covered),
    }


def _flag_duplicates_within_row(hashes: Ragged, keep: str | bool) -> np.ndarray:
    return pd.Index(hashes.values + mix64(hashes.rows.astype(np.uint64))).duplicated(
        keep
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    features: HashedNgrams = HashedNgrams(),
    bound: SampleLimits = SampleLimits(rows=4000, text_bytes=16 << 20),
    penalty: float = 1e-4,
    max_iter: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit the probability that ``labels.quality`` is 1 on a sample of labelled documents limited by ``bound``.

    Margins are calibrated with Platt scaling on held-out documents. Calibration is skipped if the held-out set
    is missing a class, and with no labels the model scores every text 0.5. Very long texts are excluded from
    the sample rather than truncated, and training runs for at most ``max_iter`` iterations.
    """
    rows, targets = sample_features(
        docs, clean_labels(labels, "quality"), features, bound
    )
    is_positive = targets == 1
    held_out = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
    weights, bias = fit_logistic(
        rows.where(~held_out), features.width, is_positive[~held_out], penalty, max_iter
    )
    slope, intercept = platt_scaling(
        rows.dot(weights)[held_out] + bias, is_positive[held_out]
    )
    return LogisticModel(
        features, np.float32(slope) * weights, slope * bias + intercept
    )


def platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds. Targets are smoothed to keep both finite."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    if not num_pos or not num_neg:
        return 1.0, 0.0
    margin_rows = SparseRows(
        Ragged(np.zeros(len(margins), np.int32), np.arange(len(margins) + 1)), margins
    )
    (slope,), intercept = fit_logistic(
        margin_rows,
        1,
        np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)),
        0.0,
    )
    return float(slope), intercept


@dataclass(frozen=True)
class QualityRules:
    """Filters texts by minimum word count, maximum percentage of repeated words and minimum model probability."""

    model: LogisticModel
    fewest_words: int = 20
    most_repeated_percent: int = 30
    least_probability: float = 0.5

    def verdict(self, text: Column) -> Column:
        """Return a struct of the ``compute_text_metrics`` counts, ``base_failed``, ``kept`` and ``probability``.

        Thresholds are inclusive. Null or empty text has no words and fails, and long text is never
        truncated. The result is a single column, so its fields cannot collide with the table's columns.
        """
        return compute_metrics_column(text, self._verdicts, _VERDICT_SCHEMA)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass, with all columns. Each row is evaluated on its own text, regardless of its id."""
        return docs.where(self.verdict(col("text"))["kept"])

    def _verdicts(self, texts: pa.Array) -> Columns:
        metrics = compute_text_metrics(texts)
        probability = self.model.probabilities(texts)
        num_words = metrics["n_words"]
        num_repeated = metrics["n_repeat_words"]
        base_failed = (num_words < self.fewest_words) | (
            100 * num_repeated > self.most_repeated_percent * num_words
        )
        passed = ~base_failed & (probability >= self.least_probability)
        return {
            **metrics,
            "base_failed": base_failed,
            "kept": passed,
            "probability": probability,
        }
