"""Test fill-in-the-middle against a whole-text reference, along with the underlying chunker and chunk cache."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, left, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    tricky_texts,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
)
from weirline.llm import duckdb_sql, reports
from weirline.llm.arrays import Ragged
from weirline.llm.chunking import Chunker, ChunkCache, gear_hashes
from weirline.llm.infilling import (
    Sentinels,
    fill_in_middle,
    locate_cuts,
    restore,
    summarise_chunks,
)


def reference_split(text: str, draws) -> tuple[int, str, str, str]:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws)
    return (
        len(tokens),
        "".join(tokens[:low]),
        "".join(tokens[low:high]),
        "".join(tokens[high:]),
    )


def reference_fill_in_middle(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n, prefix, middle, suffix = reference_split(text, draws[:2])
    if doc_id is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if draws[3] % 100 < 20:
        return (
            doc_id,
            n,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        n,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def split_into_chunks(*texts: str) -> list[bytes]:
    content = Ragged.from_bytes(pa.array(texts))
    return (
        Ragged(
            content.values, np.append(Chunker()(content).values, len(content.values))
        )
        .to_bytes()
        .to_pylist()
    )


def test_gear_hashes_match_rolling_hash_recurrence():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    byte_hashes = [int(gear_hashes(data[i : i + 1])[0]) for i in range(len(data))]
    state = 0
    expected = []
    for value in byte_hashes:
        expected.append(state := (2 * state + value) % 2**16)
    assert gear_hashes(data).tolist() == expected


def test_chunk_boundaries_are_shift_resistant():
    rng = random.Random(1)
    passage = prose(rng, 3000)
    standalone = split_into_chunks(passage)
    embedded = split_into_chunks("other", prose(rng, 77) + passage + prose(rng, 50))
    assert len(standalone) > 50 and len(set(standalone) - set(embedded)) <= 2
    assert (
        b"".join(standalone) == passage.encode()
        and max(map(len, split_into_chunks("x" * 20_000))) <= Chunker.longest
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(tricky_texts, st.integers(0, 2**32), st.integers(0, 2**32)),
        min_size=1,
        max_size=6,
    ),
    st.builds(Chunker, st.integers(1, 6), st.integers(1, 40)),
)
def test_split_points_match_reference_for_any_chunk_boundaries(rows, chunker):
    texts = pa.array([row[0] for row in rows])
    draws = np.array([row[1:] for row in rows])
    expected = [reference_split(text, row_draws) for text, *row_draws in rows]
    cache = ChunkCache(summarise_chunks, 2000)
    for _ in range(2):
        actual = locate_cuts(texts, draws, chunker, cache)
        assert actual.T.tolist() == [
            [n, len(prefix), len(middle)] for n, prefix, middle, _ in expected
        ]


def test_cache_computes_repeated_chunk_once_and_stays_bounded():
    cache_misses = []

    def compute_lengths(chunks: Ragged) -> np.ndarray:
        cache_misses.extend(map(bytes, chunks))
        return chunks.lengths

    cache = ChunkCache(compute_lengths, capacity=5000)
    for i in range(1000):
        assert cache([b"shared", b"own %4d" % i, b"shared"]).tolist() == [6, 8, 6]
    assert cache_misses.count(b"shared") == 1 and len(cache.young) + len(cache.old) < 40


def test_fill_in_middle_matches_reference_and_round_trips(spark):
    rng = random.Random(2)
    sentinel_like_texts = ["".join(rng.choices("<>PSM", k=6)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 5,
        *sentinel_like_texts,
        "a <M> b",
        make_long_text(),
        *[prose(rng, 300)] * 30,
    ]
    rows = [
        *enumerate(texts, start=-3),
        *[(7, "another row of this id")] * 2,
        (None, "no id"),
    ]
    fim_df = fill_in_middle(
        documents(spark, rows).withColumns(
            {"form": lit(1), "n": lit(1), "cuts": lit(1)}
        )
    )
    assert collect_sorted_rows(fim_df) == sort_rows(
        reference_fill_in_middle(*row) for row in rows
    )
    restored_df = fim_df.select("doc_id", restore(col("text"), col("form")))
    assert collect_sorted_rows(restored_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs = documents(spark, [(i, "one two, three") for i in range(40)])
    sentinels = Sentinels("⟨pre⟩", "⟨suf⟩", "⟨mid⟩")
    fim_df = fill_in_middle(docs, percent=100, spm_percent=100, sentinels=sentinels)
    actual = fim_df.select(
        left("text", lit(5)), restore(col("text"), col("form"), sentinels)
    )
    assert set(collect_sorted_rows(actual)) == {("⟨suf⟩", "one two, three")}
    assert collect_sorted_rows(fill_in_middle(docs, seed=2)) != collect_sorted_rows(
        fill_in_middle(docs)
    )
    with pytest.raises(ValueError, match="overlap"):
        Sentinels("||", "<S>", "<M>")


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(fill_in_middle(documents(spark, []))) == []


def test_report_matches_duckdb_reference(spark, small_tables):
    expected = connect_duckdb(small_tables).sql(duckdb_sql.INFILLING_DIGESTS)
    assert_same_rows(reports.infilling_digests(spark, small_tables), expected)
