"""Test the maximum-entropy language model: exact counts, normalised probabilities and held-out performance."""

import random
from collections import Counter
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    make_long_text,
    words_in,
)
from tests.support import collect_sorted_rows
from weirline.llm.arrays import Ragged, mix64
from weirline.llm.language_model import train_language_model
from weirline.llm.maxent import MaxEnt, ModelConfig


def make_bracketed_text(rng: random.Random) -> str:
    """Generate bracketed random words; each closing token is determined by the opening token two positions back."""
    return " ".join(
        f"open{kind} {rng.choice(WORDS)} close{kind}"
        for kind in rng.choices(range(6), k=20)
    )


def test_next_symbol_probabilities_sum_to_one_and_skip_features_are_learned():
    config = ModelConfig(branching=4, bits=12, contexts=((2,),))
    rng = np.random.default_rng(0)

    def make_examples(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Ragged(
            mix64(triples.ravel().astype(np.uint64) + 2),
            3 * np.arange(len(triples) + 1),
        )
        return config.features(words), triples.ravel()

    first, middle = rng.integers(18, size=(2, 30_000))
    unigram = MaxEnt.unigram(config, np.arange(1.0, 19), rng.permutation(18))
    model, _ = unigram.learned_from(*make_examples(np.c_[first, middle, first]), 0.5)
    probs = np.exp(
        model.log_probabilities(
            *make_examples(np.array([[5, 9, last] for last in range(18)]))
        )[2::3]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5) and probs[5] > 0.8


def test_model_distinguishes_thousands_of_words_with_shared_prefix(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            f"ka{pair_id} zo{pair_id}" for pair_id in rng.choices(range(3000), k=50)
        )
        for _ in range(4100)
    ]
    docs = documents(spark, enumerate(texts))
    totals = (
        train_language_model(docs.where("doc_id < 4000"))
        .score(docs.where("doc_id >= 4000"))
        .toPandas()
        .sum()
    )
    assert (
        totals.base_score / totals.n_tokens < -3.7
        and totals.score / totals.n_tokens > -2.3
    )


def test_scores_match_reference_regardless_of_training_partitioning(spark):
    rng = random.Random(2)
    rows = [(doc_id, make_bracketed_text(rng)) for doc_id in range(300)]
    train = partial(
        train_language_model,
        shape=ModelConfig(bits=10),
        tokens_per_replica=1500,
        common_tokens=100,
    )
    model = train(documents(spark, rows))
    repartitioned_model = train(documents(spark, rows[::-1]).repartition(7))
    assert model.maxent.weights.any() and np.array_equal(
        model.maxent.weights, repartitioned_model.maxent.weights
    )

    text = f"{make_bracketed_text(rng)} unheard-of"
    maxent = model.maxent
    tree = model.maxent.tree
    expected = 0
    counts = Counter(
        token
        for _, train_text in rows
        for token in [*words_in(train_text, lower=True), None]
    )
    tokens, _, symbols = model.lexicon.value.read(pa.array([text]))
    for word, node, features in zip(
        [*text.split(), None], symbols, maxent.shape.features(tokens).T, strict=True
    ):
        expected += log10((counts[word] + 0.5) / model.lexicon.value.masses[node])
        while (parent := tree.parents[node]) >= 0:
            exp_logits = np.exp(
                tree.logits[parent]
                + maxent.weights[features ^ maxent.class_keys[parent]].sum(axis=0)
            )
            expected += log10(exp_logits[tree.slots[node]] / exp_logits.sum())
            node = len(model.lexicon.value.masses) + parent
    assert model.score(documents(spark, [(1, text)])).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_counts_are_exact_and_model_beats_unigram_on_held_out_text(spark):
    rng = random.Random(0)
    train_texts = [*EDGE_CASE_TEXTS, *[make_bracketed_text(rng) for _ in range(1500)]]
    docs = documents(spark, [*enumerate(train_texts), (None, "no id"), (3, "one")])
    model = train_language_model(
        docs, shape=ModelConfig(branching=8), common_tokens=100
    )
    counts = Counter(
        token for text in train_texts for token in [*words_in(text, lower=True), None]
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    lexicon = model.lexicon.value
    n_unknown_symbols = len(lexicon.masses) - len(lexicon.common)
    assert lexicon.masses.sum() == counts.total() + 0.5 * (
        len(counts) + n_unknown_symbols
    )

    held_out = make_bracketed_text(rng)
    texts = [
        held_out,
        " ".join(rng.sample(held_out.split(), 60)),
        "never SEEN before",
        make_long_text(),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_sorted_rows(
        model.score(
            documents(spark, [*enumerate(texts), (0, held_out), (None, "no id")])
        )
    )
    for (_, n_tokens, n_known, base_score, score), text in zip(
        scored, texts, strict=True
    ):
        token_counts = [counts[token] for token in [*words_in(text, lower=True), None]]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        total_mass = counts.total() + 0.5 * (len(counts) + 1)
        assert base_score == pytest.approx(
            sum(log10((count + 0.5) / total_mass) for count in token_counts), rel=1e-9
        )
        assert -np.inf < score < 0
    (*_, unigram_score, ordered_score), (*_, shuffled_score) = scored[:2]
    assert shuffled_score < unigram_score < ordered_score - 30


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark):
    model = train_language_model(documents(spark, []))
    (row,) = collect_sorted_rows(model.score(documents(spark, [(1, "two words")])))
    assert row == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)
    assert collect_sorted_rows(model.score(documents(spark, []))) == []
