"""Tests for the quality rules and the positive-unlabelled classifier."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, octet_length, repeat, when

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    make_long_text,
    prose,
)
from tests.support import collect_sorted_rows, table
from weirline.llm.corpus import uniform_hash, deduplicate_texts_by_id
from weirline.llm.features import HashedNgrams
from weirline.llm.fitting import (
    SampleLimits,
    clean_labels,
    sample_features,
    sample_texts,
    sigmoid,
)
from weirline.llm.quality_classifier import (
    Ranking,
    Risk,
    estimate_prior,
    fit_positive_unlabelled,
    mean_score,
    measure_corpus,
)
from weirline.llm.quality_rules import (
    QualityRules,
    fit_quality_model,
    platt_scaling,
    compute_text_metrics,
)

CORPUS = make_labelled_corpus(1000)
TRAINING, HELD_OUT = CORPUS[:800], CORPUS[800:]
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [row[:2] for row in TRAINING]
        + [(None, "no id"), (2000, None), TRAINING[0][:2]],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return table(
        spark,
        [(i, quality) for i, _, quality in TRAINING]
        + [(None, 1), (2000, None), (1, 1)],
        LABELS_SCHEMA,
    )


def held_out_accuracy(model, threshold: float) -> float:
    _, texts, quality_labels = zip(*HELD_OUT)
    return np.mean(
        (model.probabilities(pa.array(texts)) >= threshold)
        == np.array(quality_labels, bool)
    )


def test_text_metrics_match_manual_counts():
    phrase = "a b c d e f g h"
    texts = [
        "",
        "né <b>\n \n \nné <b>\nné <b> \nné <b>",
        f"{phrase} i x {phrase} i",
        phrase,
        "z " * 9,
        "z " * 8,
    ]
    assert {
        name: counts.tolist()
        for name, counts in compute_text_metrics(pa.array(texts)).items()
    } == {
        "n_words": [0, 8, 19, 8, 9, 8],
        "word_chars": [0, 20, 19, 8, 9, 8],
        "n_symbols": [0, 8, 0, 0, 0, 0],
        "n_dup_lines": [0, 2, 0, 0, 0, 0],
        "n_repeat_words": [0, 0, 18, 0, 9, 0],
    }


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    assert platt_scaling(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_rules_keep_prose_and_drop_low_quality_text(spark, docs, labels):
    rules = QualityRules(fit_quality_model(docs, labels))
    assert held_out_accuracy(rules.model, 0.5) >= 0.99
    good_text = HELD_OUT[1][1]
    input_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, good_text),
            (20, good_text),
            (20, good_text),
            (21, make_long_text()),
        ],
    )
    filtered_df = rules.keep_good(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (None,),
        (20,),
        (20,),
        (21,),
    ]
    assert rules.keep_good(documents(spark, [])).isEmpty()


def test_rules_apply_only_inclusive_thresholds_without_labels(spark, docs):
    rules = QualityRules(fit_quality_model(docs, table(spark, [], LABELS_SCHEMA)))
    rng = random.Random(0)
    repeated_phrase = "a b c d e f g h i " * 2
    texts = [
        prose(rng, 19),
        prose(rng, 20),
        repeated_phrase + prose(rng, 41),
        repeated_phrase + prose(rng, 42),
    ]
    verdicts_df = documents(spark, enumerate(texts)).select(
        "doc_id", rules.verdict(col("text"))["kept"]
    )
    assert collect_sorted_rows(verdicts_df) == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_sample_respects_row_and_byte_limits(docs, labels):
    def count_sampled_rows(limits: SampleLimits) -> int:
        return len(
            sample_features(
                docs, clean_labels(labels, "quality"), HashedNgrams(), limits
            )[0]
        )

    assert count_sampled_rows(SampleLimits(rows=50, text_bytes=10**9)) == 50
    sizes_df = sample_texts(
        docs, clean_labels(labels, "quality"), SampleLimits(50, 5000)
    ).select(octet_length("text"))
    assert 4000 < sum(size for (size,) in collect_sorted_rows(sizes_df)) <= 5000
    with pytest.raises(ValueError, match="None of the 50"):
        count_sampled_rows(SampleLimits(rows=50, text_bytes=10))


def test_oversized_first_text_does_not_truncate_sample(spark, docs, labels):
    first_id = (
        labels.where("quality = 1").orderBy(uniform_hash("doc_id")).first().doc_id
    )
    skewed_df = docs.withColumn(
        "text",
        when(col("doc_id") == first_id, repeat("text", 3000)).otherwise(col("text")),
    )
    limits = SampleLimits(rows=1000, text_bytes=600_000)
    assert (
        held_out_accuracy(fit_quality_model(skewed_df, labels, bound=limits), 0.5)
        >= 0.99
    )
    positives_df = labels.where(
        f"quality = 1 AND (doc_id < 500 OR doc_id = {first_id})"
    )
    assert (
        held_out_accuracy(
            fit_positive_unlabelled(skewed_df, positives_df, bound=limits), 0.3
        )
        >= 0.97
    )


def test_prior_is_estimated_from_overlapping_scores():
    rng = np.random.default_rng(0)
    unlabelled_scores = np.concatenate(
        [rng.normal(2, 1, 7000), rng.normal(-2, 1, 3000)]
    )
    ranks = np.searchsorted(
        np.sort(rng.normal(2, 1, 10_000)), unlabelled_scores, side="right"
    )
    assert estimate_prior(np.bincount(ranks, minlength=10_001)) == pytest.approx(
        0.7, abs=0.03
    )


def test_risk_is_positive_when_overfit_and_gradient_matches_finite_difference():
    featurizer = HashedNgrams((1,), (), bits=12)
    rng = random.Random(0)
    positive, unlabelled = (
        featurizer(pa.array([f"{prefix}{rng.random()}" for _ in range(20)]))
        for prefix in "pu"
    )

    def compute_risk(params: np.ndarray):
        return Risk(positive, 20, 0.8, 0.0)(params, mean_score(unlabelled, params))

    overfit_params = np.full(featurizer.width + 1, -15.0)
    overfit_params[positive.columns.values] = 45
    assert compute_risk(overfit_params)[0] > 0
    params, direction = np.random.default_rng(0).normal(size=(2, featurizer.width + 1))
    assert (
        compute_risk(params + 1e-3 * direction)[0]
        - compute_risk(params - 1e-3 * direction)[0]
    ) / 2e-3 == pytest.approx(compute_risk(params)[1] @ direction, abs=1e-5)


def test_features_are_square_roots_of_relative_ngram_frequencies():
    text = "a cat, a cät, a cat"
    for featurizer, tokens, n in [
        (HashedNgrams((2,), ()), text.split(), 2),
        (HashedNgrams((), (3,)), text, 3),
    ]:
        ngram_counts = Counter(
            tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)
        )
        expected = sorted(
            (count / ngram_counts.total()) ** 0.5 for count in ngram_counts.values()
        )
        assert sorted(featurizer(pa.array([text])).values) == pytest.approx(expected)


def test_measure_corpus_matches_reference_implementation(docs):
    featurizer = HashedNgrams(bits=6)
    rows = featurizer(pa.array([text for _, text, _ in TRAINING]))
    ranking = Ranking.fit(
        rows.where(np.arange(800) < 50),
        rows.where(np.arange(800) >= 700),
        featurizer.width,
    )
    params = np.random.default_rng(0).normal(size=featurizer.width + 1)
    scores = []
    expected_gradient = np.zeros(len(params))
    for columns, values in zip(rows.columns, rows.columns.with_values(rows.values)):
        dense = np.append(np.bincount(columns, values, featurizer.width), 1)
        scores.append(1 / (1 + np.exp(-dense @ params)))
        expected_gradient += scores[-1] * (1 - scores[-1]) * dense / len(rows)
    (mean, gradient), histogram = measure_corpus(
        deduplicate_texts_by_id(docs.where("doc_id < 800")), featurizer, ranking, params
    )
    assert mean == pytest.approx(
        np.mean(scores), abs=1e-6
    ) and gradient == pytest.approx(expected_gradient, abs=1e-6)
    assert histogram.tolist() == ranking.histogram(rows).tolist()


def test_classifier_detects_low_quality_text_without_negative_labels(
    spark, docs, labels
):
    model = fit_positive_unlabelled(docs, labels.where("quality = 1 AND doc_id < 500"))
    assert held_out_accuracy(model, 0.3) >= 0.97
    edge_case_df = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, make_long_text()]]
    )
    scores = collect_sorted_rows(edge_case_df.select(model.probability(col("text"))))
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_classifier_fit_on_empty_corpus_predicts_one_half(spark):
    empty_df = documents(spark, [])
    model = fit_positive_unlabelled(empty_df, empty_df)
    assert model.probabilities(pa.array(["any text"])).tolist() == [0.5]
    assert collect_sorted_rows(empty_df.select(model.probability(col("text")))) == []
