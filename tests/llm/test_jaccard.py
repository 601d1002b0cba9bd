"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    words_in,
)
from tests.support import collect_sorted_rows, table
from weirline.llm import jaccard, shingles
from weirline.llm.arrays import Ragged, lengths_to_offsets
from weirline.llm.bitmaps import parity_bitmaps
from weirline.llm.components import connected_components
from weirline.llm.jaccard import (
    drop_near_duplicates,
    similarity_groups,
    similarity_join,
)
from weirline.llm.signatures import prefix_signatures


def reference_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def reference_shingle_sets(
    texts: dict[int, str | None], width: int = 5
) -> dict[int, set]:
    words_by_id = {doc_id: words_in(text, lower=True) for doc_id, text in texts.items()}
    return {
        doc_id: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }


def brute_force_edges(sets: dict[int, set], percent: int = 80) -> list[tuple[int, int]]:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    shingle_ids = {shingle: i for i, shingle in enumerate(set().union(*sets.values()))}
    encoded_sets = {
        doc_id: set(map(shingle_ids.get, shingle_set))
        for doc_id, shingle_set in sets.items()
    }
    overlaps = ((a, b, len(encoded_sets[a] & encoded_sets[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_groups(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = reference_shingle_sets(texts, width)
    groups = reference_components(sets, brute_force_edges(sets, percent))
    return sorted(
        (doc_id, len(sets[doc_id]), group) for doc_id, group in groups.items()
    )


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"changed{rng.random()}"
    return " ".join(words)


def make_templated_texts(count: int) -> dict[int, str]:
    """Generate 200-word texts that differ only at 20 positions, each with two possible words."""
    rng = random.Random(6)
    words = prose(rng, 200).split()
    return {
        doc_id: " ".join(
            word + rng.choice("12") if i % 10 == 5 else word
            for i, word in enumerate(words)
        )
        for doc_id in range(count)
    }


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs joined to their shingle sets in each verification call."""
    counts, original_verify = [], jaccard._verified

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize("percent", [30, 80, 100])
@pytest.mark.parametrize("class_limits", [(), (1, 1), (3, 9), (2, 5, 8)])
def test_similar_sets_share_signature_with_valid_overlap_bound(percent, class_limits):
    rng = random.Random(percent)
    for size in [1, 2, 5, 9, 16, 19, 33, 70, 140]:
        pool = [rng.getrandbits(64) for _ in range(size + 1 + size // 6)]
        sets = [
            set(rng.sample(pool, rng.randint(max(1, 4 * size // 5), len(pool))))
            for _ in range(12)
        ]
        doc_freqs = Counter(token for tokens in sets for token in tokens)
        signature_bounds = []
        for tokens in sets:
            shared = [token for token in tokens if doc_freqs[token] > 1]
            counts = np.array([doc_freqs[token] for token in shared])
            signatures = prefix_signatures(
                np.array(shared, np.uint64), counts, len(tokens), percent, class_limits
            )
            signature_bounds.append(dict(zip(*signatures)))
        for (a, bounds_a), (b, bounds_b) in combinations(
            zip(sets, signature_bounds), 2
        ):
            if 100 * len(a & b) >= percent * len(a | b):
                assert max(
                    min(bounds_a[key], bounds_b[key])
                    for key in bounds_a.keys() & bounds_b.keys()
                ) >= len(a & b)


def test_single_shared_token_is_a_signature_only_if_rare():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 199, np.uint64))
    left = tokens[:100]
    right = np.append(tokens[:1], tokens[100:])
    for doc_freq, should_match in [(2, True), (1000, False)]:
        a, b = (
            set(prefix_signatures(side, np.full(100, doc_freq), 100, 80)[0])
            for side in (left, right)
        )
        assert bool(a & b) == should_match


def test_connected_components_merges_chain_and_star_across_forests(spark):
    edges = (
        [(i, i + 1) for i in range(-50, 250)]
        + [(1000, i) for i in range(900, 999)]
        + [(7, 7), (5000, 4000)]
    )
    actual = connected_components(
        table(spark, edges, "a bigint, b bigint"), edges_per_forest=16
    )
    assert dict(collect_sorted_rows(actual)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 16)
    rng = random.Random(1)
    base = prose(rng, 120)
    passage = prose(rng, 90)
    words = prose(rng, 400).split()
    long_text = make_long_text()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "four WORDS\tonly here",
        *[long_text, f"{long_text} and a little more"],
        *[mutate_text(rng, base, rng.randint(1, 4)) for _ in range(400)],
        *[f"{prose(rng, rng.randint(3, 40))} {passage}" for _ in range(80)],
        *[" ".join(words[i : i + 60]) for i in range(0, 300, 5)],
        # Boundary cases: a Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
        *["a b c d e f g h", "a b c d e f g h i", "q r s t u v w", "q r s t u v w x"],
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 2000), len(texts)), texts))
    assert collect_sorted_rows(
        similarity_groups(documents(spark, texts_by_id.items()))
    ) == brute_force_groups(texts_by_id)


def test_edges_and_degrees_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 16)
    rng = random.Random(5)
    base = prose(rng, 120)
    words = prose(rng, 200).split()
    variants = [mutate_text(rng, base, rng.randint(1, 3)) for _ in range(90)]
    windows = [" ".join(words[i : i + 60]) for i in range(0, 100, 5)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *variants[:10],
        *[base] * 20,
        *windows,
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 2000), len(texts)), texts))
    sets = reference_shingle_sets(texts_by_id)
    canonical_ids = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    edges = brute_force_edges(sets)
    degrees = Counter(node for edge in edges for node in edge)

    join = similarity_join(
        documents(spark, [*texts_by_id.items(), *texts_by_id.items(), (None, base)])
    )
    assert collect_sorted_rows(join.links) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert collect_sorted_rows(join.link_counts()) == [
        (a, len(sets[a]), canonical_ids[a], degrees[a]) for a in sorted(sets)
    ]


def test_groups_match_brute_force_with_custom_settings_and_extra_pivots(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", 0)
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abcdefgh", k=rng.randint(1, 60)))
        for doc_id in range(250)
    }
    actual = similarity_groups(
        documents(spark, texts.items()), width=2, percent=50, class_limits=(20, 80)
    )
    assert collect_sorted_rows(actual) == brute_force_groups(texts, width=2, percent=50)


def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 6000, np.uint64)
    sets = [
        rng.choice(pool[: size + size // 5], size, replace=False)
        for size in [0, 1, 5, 40, 200, 5000] * 3
    ]
    bitmaps = parity_bitmaps(
        Ragged(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
    )
    for (a, bitmap_a), (b, bitmap_b) in combinations(zip(sets, bitmaps), 2):
        hamming = int.from_bytes((bitmap_a ^ bitmap_b).tobytes()).bit_count()
        sym_diff_size = len(np.setxor1d(a, b))
        assert min(sym_diff_size, 400) // 2 <= hamming <= sym_diff_size


@pytest.mark.parametrize("count", [300, 1200])
def test_templated_text_comparisons_scale_linearly_with_documents_and_edges(
    spark, compared, count
):
    texts = make_templated_texts(count)
    edges = brute_force_edges(reference_shingle_sets(texts))
    actual = similarity_groups(documents(spark, texts.items()))
    assert dict(collect_sorted_rows(actual.drop("n_shingles"))) == reference_components(
        texts, edges
    )
    assert sum(compared) < count + 2 * len(edges)


def test_merge_rounds_skip_connected_pairs_and_preserve_bridges(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(jaccard, "WAVE_GROWTH", 4)
    tokens = {
        doc_id: range(10) if doc_id < 100 else range(2, 12) for doc_id in range(200)
    }
    tokens |= {200: range(1, 11), 201: range(50, 60)}
    rows = [(doc_id, 10, list(doc_tokens)) for doc_id, doc_tokens in tokens.items()]
    sets = table(spark, rows, "doc_id bigint, size bigint, shingles array<bigint>")
    pairs = [
        *combinations(range(100), 2),
        *combinations(range(100, 200), 2),
        (7, 200),
        (150, 200),
        (3, 201),
    ]
    empty_groups = table(spark, [], "node bigint, component bigint")
    groups = jaccard._merge_groups_in_rounds(
        empty_groups, table(spark, pairs, "a bigint, b bigint"), sets, 80
    )
    assert collect_sorted_rows(groups) == [(doc_id, 0) for doc_id in range(201)]
    assert sum(compared) < len(pairs) / 5


def test_groups_match_brute_force_with_multi_hop_shuffle(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 250)
    monkeypatch.setattr(shingles, "FAN_OUT", 3)
    monkeypatch.setattr(shingles, "HOT_FROM", 30)
    rng = random.Random(7)
    base = prose(rng, 100)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[mutate_text(rng, base, rng.randint(0, 3)) for _ in range(60)],
            ]
        )
    )
    assert collect_sorted_rows(
        similarity_groups(documents(spark, texts.items()))
    ) == brute_force_groups(texts)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(spark, compared):
    rng = random.Random(3)
    base = prose(rng, 300)
    groups = similarity_groups(
        documents(
            spark, [(doc_id, mutate_text(rng, base, 2)) for doc_id in range(2000)]
        )
    )
    assert {group for _, _, group in collect_sorted_rows(groups)} == {0}
    assert sum(compared) < 10 * 2000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(4), 50)
    docs = documents(
        spark,
        [
            (5, text),
            (3, text),
            (3, text),
            (9, f"{text} more"),
            (7, None),
            (8, None),
            (None, text),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (None, text),
        (3, text),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_groups_or_edges(spark):
    assert collect_sorted_rows(similarity_groups(documents(spark, []))) == []
    join = similarity_join(documents(spark, []))
    assert (
        collect_sorted_rows(join.links) == collect_sorted_rows(join.link_counts()) == []
    )
