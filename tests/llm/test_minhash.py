"""Test b-bit MinHash estimates against exact Jaccard similarity and its groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    words_in,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows, table
from weirline.llm import duckdb_sql, reports
from weirline.llm import minhash_groups as grouping
from weirline.llm.minhash import MinHash
from weirline.llm.minhash_groups import drop_minhash_duplicates, minhash_groups
from weirline.llm.shingles import shingle_sets


def brute_force_groups(
    texts: list[str | None], width: int = 4, percent: int = 80
) -> list[tuple]:
    sets = [
        (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
        for words in (words_in(text, lower=True) for text in texts)
    ]
    labels = list(range(len(sets)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if (
            labels[a] != labels[b]
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in enumerate(sets)
    ]


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_signature_pairs(
    minhash: MinHash, n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(start, start + n_shared + n_unique))
        for pair_id in range(n_pairs)
        for start in (0, n_unique)
    ]
    signatures = minhash.minima(shingle_sets(pa.array(texts), 1))
    return signatures[0::2], signatures[1::2]


@pytest.fixture
def confirmed_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified against their full shingle sets at each step."""
    counts = []
    original_joined = grouping._PairVerifier.joined

    def joined_spy(verifier, groups, candidates):
        counts.append(
            candidates.where(verifier.may_link())
            .select("a.doc_id", "b.doc_id")
            .distinct()
            .count()
        )
        return original_joined(verifier, groups, candidates)

    monkeypatch.setattr(grouping._PairVerifier, "joined", joined_spy)
    return counts


@pytest.mark.parametrize(
    ("bits", "common", "own"),
    [(1, 0, 50), (1, 80, 10), (2, 50, 25), (4, 20, 40), (16, 80, 10)],
)
def test_similarity_equals_collision_corrected_match_rate_and_is_unbiased(
    spark, bits, common, own
):
    minhash = MinHash(bits=bits)
    left, right = make_signature_pairs(minhash, 400, common, own)
    packed = zip(
        *[
            minhash.pack(signatures).view(np.int64).tolist()
            for signatures in (left, right)
        ]
    )
    pairs = table(spark, packed, "a array<bigint>, b array<bigint>")
    estimates = (
        pairs.select(minhash.similarity(col("a"), col("b"))).toArrow()[0].to_numpy()
    )
    match_rates = (left % 2**bits == right % 2**bits).mean(axis=1)
    assert estimates == pytest.approx((match_rates - 0.5**bits) / (1 - 0.5**bits))
    assert estimates.mean() == pytest.approx(common / (common + 2 * own), abs=0.012)


@pytest.mark.parametrize(("common", "own"), [(8, 1), (80, 10)])
def test_band_collisions_at_threshold_match_independent_permutations(common, own):
    minhash = MinHash()
    left, right = make_signature_pairs(minhash, 4000, common, own)
    shared_bands = (minhash.band_keys(left) == minhash.band_keys(right)).sum(axis=1)
    collision_prob = 0.8**minhash.rows
    assert shared_bands.min() > 0 and shared_bands.mean() == pytest.approx(
        minhash.bands * collision_prob, rel=0.02
    )
    assert shared_bands.var() == pytest.approx(
        minhash.bands * collision_prob * (1 - collision_prob), rel=0.1
    )
    estimates = ((left % 4 == right % 4).mean(axis=1) - 0.25) / 0.75
    assert (
        estimates.min()
        > minhash.least_estimate(0.8, grouping.FALSE_NEGATIVE_RISK)
        > 0.55
    )
    assert minhash.miss_probability(0.8) + grouping.FALSE_NEGATIVE_RISK < 2.3e-7


@pytest.mark.parametrize("is_large", [False, True])
def test_groups_match_brute_force(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("large_table_paths")
        monkeypatch.setattr(grouping, "TILE", 8)
        monkeypatch.setattr(grouping, "CROWDED_FROM", 16)
    rng = random.Random(4)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    original = prose(rng, 90)
    template = prose(rng, 100).split()
    threshold_words = prose(rng, 13).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "four words only HERE",
        *[
            " ".join(threshold_words),
            " ".join(threshold_words[:11]),
            " ".join(threshold_words[3:]),
        ],
        *chain,
        *[mutate_text(rng, original, rng.randint(0, 4)) for _ in range(80)],
        *[
            " ".join(
                rng.choice("ab") if i % 10 == 5 else w for i, w in enumerate(template)
            )
            for _ in range(60)
        ],
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        minhash_groups(documents(spark, enumerate(texts)), MinHash(width=4))
    ) == brute_force_groups(texts)


def test_frequent_duplicates_and_passages_need_few_comparisons_per_document(
    spark, confirmed_pairs
):
    rng = random.Random(5)
    original = prose(rng, 120)
    passage = prose(rng, 80)
    texts = [mutate_text(rng, original, rng.randint(1, 3)) for _ in range(500)] + [
        original
    ] * 300
    texts += [f"{passage} {prose(rng, 22)}" for _ in range(500)]
    assert collect_sorted_rows(
        minhash_groups(documents(spark, enumerate(texts)), MinHash(width=4))
    ) == brute_force_groups(texts)
    assert sum(confirmed_pairs) < 8 * len(texts)


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    text = make_long_text()
    rows = [
        (5, text),
        (2, f"{text} more"),
        (9, "a"),
        (9, "b"),
        (11, "B"),
        (None, "b"),
        (12, None),
        (13, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_minhash_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated.select("doc_id", F.right("text", lit(4)))
    ) == [
        (None, "b"),
        (2, "more"),
        (9, "b"),
        (12, None),
        (13, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(minhash_groups(documents(spark, []))) == []


def test_report_matches_duckdb_reference(spark, small_tables):
    expected = connect_duckdb(small_tables).sql(duckdb_sql.FOUR_WORD_DUPLICATE_GROUPS)
    assert_same_rows(reports.minhash_duplicate_groups(spark, small_tables), expected)
