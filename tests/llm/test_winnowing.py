"""Tests for winnowing, checked against a reference implementation that uses an incremental rolling hash."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    words_in,
)
from tests.support import collect_sorted_rows, table
from weirline.llm.winnowing import (
    POSITION_BITS,
    WinnowingConfig,
    format_fingerprint,
    jaccard_similarity,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def reference_fingerprints(text: str | None, k: int, window: int) -> list[dict]:
    segmented_text = "".join(
        f" {char} " if "぀" <= char <= "鿿" else char for char in text or ""
    )
    tokens = [
        xxhash.xxh64_intdigest(word.encode(), seed=42)
        for word in words_in(segmented_text)
    ]
    if not tokens:
        return []
    tokens += [0] * (k - len(tokens))
    hashes, rolling_hash = [], 0
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[i - k], k) if i >= k else 0)
        )
        if i >= k - 1:
            hashes.append(
                (rolling_hash >> POSITION_BITS << POSITION_BITS)
                - (rolling_hash >> 63 << 64)
            )
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(selected_positions)]


@pytest.mark.parametrize("k, window", [(4, 5), (1, 1), (7, 3)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rng = random.Random(k)
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(),
        *[" ".join(rng.choices("ab", k=length)) for length in range(1, 40)],
    ]
    fingerprint_col = WinnowingConfig(k, window).fingerprint(col("text"))
    actual = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", fingerprint_col)
        .toArrow()
        .to_pandas()
        .to_numpy()
    )
    assert [list(actual[i]) for i in range(len(texts))] == [
        reference_fingerprints(text, k, window) for text in texts
    ]


def test_overlap_always_matches_at_guarantee_threshold_and_never_below_k(spark):
    rng, config = random.Random(0), WinnowingConfig()
    overlaps = [
        (length, prose(rng, length))
        for length in (config.k - 1, config.k + config.window - 1)
        for _ in range(200)
    ]
    pairs = [
        (
            n,
            *(
                f"{prose(rng, 20)} {sep} {overlap} {sep} {prose(rng, 9)}"
                for sep in "xy"
            ),
        )
        for n, overlap in overlaps
    ]
    similarity = jaccard_similarity(
        config.fingerprint(col("a")), config.fingerprint(col("b"))
    )
    result_df = table(spark, pairs, "length int, a string, b string").select(
        "length", similarity > 0
    )
    assert set(collect_sorted_rows(result_df)) == {(3, False), (8, True)}


def test_similarity_handles_equal_and_empty_texts_without_python_udfs(spark):
    pairs = [(1, "a b c d e f", "a b\nc d  e f"), (2, None, ""), (3, None, "a")]
    left, right = (WinnowingConfig().fingerprint(col(name)) for name in "ab")
    pairs_df = table(spark, pairs, "id int, a string, b string")
    result_df = pairs_df.select(
        "id",
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1.0, True),
        (2, 1.0, True),
        (3, 0.0, False),
    ]
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(pairs_df.limit(0).select(left)) == []
