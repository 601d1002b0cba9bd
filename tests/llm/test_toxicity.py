"""Tests for toxicity severity grading. The abusive terms are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_long_text, prose
from tests.support import collect_sorted_rows, table
from weirline.llm.arrays import Ragged
from weirline.llm.corpus import uniform_hash
from weirline.llm.features import SparseRows
from weirline.llm.fitting import SampleLimits
from weirline.llm.toxicity import fit_ordinal, fit_severity_model

INSULTS = ["grobnik", "snarfle", "blörg", "wuzzock", "drimp"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_words(rng: random.Random, extra_words: list[str]) -> str:
    words = prose(rng, rng.randint(20, 80)).split() + extra_words
    return " ".join(rng.sample(words, len(words)))


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(30_000, 2))
    weights = [2.0, -1.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    rows = SparseRows(
        Ragged(np.tile([0, 1], len(values)), 2 * np.arange(len(values) + 1)),
        values.ravel(),
    )
    assert np.concatenate(fit_ordinal(rows, 2, grades, 0.01)) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_model_learns_ordinal_labels_directly(spark):
    rng = random.Random(0)
    texts = [
        make_text_with_words(rng, [INSULTS[i % 4]] if i % 4 else []) for i in range(500)
    ]
    labels = table(spark, [(i, i % 4) for i in range(400)], LABELS_SCHEMA)
    exceedance_probs = fit_severity_model(
        documents(spark, enumerate(texts)), labels
    ).exceedance(pa.array(texts[400:]))
    assert (np.diff(exceedance_probs) <= 0).all()
    assert exceedance_probs.sum(axis=1) == pytest.approx(
        [i % 4 for i in range(400, 500)], abs=0.2
    )


def test_derives_grades_from_binary_labels_and_detects_single_term_in_long_text(spark):
    rng = random.Random(1)
    insult_counts = [rng.randint(1, 5) if i % 4 == 0 else 0 for i in range(800)]
    docs = documents(
        spark,
        [
            (i, make_text_with_words(rng, rng.sample(INSULTS, count)))
            for i, count in enumerate(insult_counts)
        ],
    )
    binary_labels = [(i, int(count > 0)) for i, count in enumerate(insult_counts)]
    model = fit_severity_model(
        docs,
        table(
            spark,
            [*binary_labels, binary_labels[0], (None, 1), (3, None)],
            LABELS_SCHEMA,
        ),
    )

    toxic_texts = {
        100: f"{make_long_text()} Drimp!",
        101: "BLÖRG, (snarfle)",
        102: " ".join(INSULTS),
    }
    input_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *toxic_texts.items(),
            (None, "fine"),
            (None, "fine"),
        ],
    )
    grades_df = input_df.select(
        "doc_id", model.severity(col("text"))["grade"].alias("grade")
    ).where("grade > 0")
    assert collect_sorted_rows(grades_df) == [(100, 1), (101, 2), (102, 3)]
    filtered_df = model.drop_toxic(input_df)
    assert (
        filtered_df.columns == input_df.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) + 2
    )


def test_flags_unseen_inflections_but_not_benign_words_with_same_prefix(spark):
    rng = random.Random(2)
    benign_words = ["grob", "grobnikum", "blörgel"]
    inflections = [
        f"{stem}{suffix}{i}"
        for stem in ("grobnik", "blörg")
        for suffix in "aeiy"
        for i in range(10)
    ]
    clean_texts = [
        make_text_with_words(rng, benign_words if i % 2 else []) for i in range(320)
    ]
    texts = [*(make_text_with_words(rng, [word]) for word in inflections), *clean_texts]
    labels = table(
        spark,
        [(i, int(i < len(inflections))) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_severity_model(documents(spark, enumerate(texts)), labels)

    unseen_texts = [
        make_text_with_words(rng, words)
        for words in (["Grobnikoss"], ["blörgs"], benign_words, [])
    ]
    assert (model.exceedance(pa.array(unseen_texts))[:, 0] > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_oversized_first_text_does_not_truncate_sample(spark):
    rng = random.Random(3)
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA)
    texts = [
        make_text_with_words(rng, INSULTS[:1] if i % 4 == 0 else []) for i in range(200)
    ]
    texts[labels.orderBy(uniform_hash("doc_id")).first().doc_id] = make_long_text()
    model = fit_severity_model(
        documents(spark, enumerate(texts)), labels, bound=SampleLimits(200, 500_000)
    )
    assert (
        model.exceedance(pa.array([f"a {INSULTS[0]}", "fine"]))[:, 0] > 0.5
    ).tolist() == [True, False]


def test_model_fit_without_labels_drops_no_documents(spark):
    model = fit_severity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert model.drop_toxic(documents(spark, [(1, "grobnik")])).count() == 1
    assert model.drop_toxic(documents(spark, [])).isEmpty()
