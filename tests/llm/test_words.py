"""Tests for word and n-gram arrays and the document DataFrame helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, tricky_texts, words_in
from tests.support import collect_sorted_rows
from weirline.llm.corpus import bounded_sample, deduplicate_texts_by_id
from weirline.llm.tasks import block_boundaries
from weirline.llm.words import hash_ngrams, split_words


@settings(deadline=None)
@given(
    st.lists(tricky_texts | st.text("ab \x00", max_size=60), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    doc_hashes = hash_ngrams(split_words(pa.array(["skipped", *texts])[1:]).hashes(), n)
    doc_ngrams = [
        list(zip(*[words[shift:] for shift in range(n)]))
        for words in map(words_in, texts)
    ]
    pairs = {
        pair
        for ngrams, hashes in zip(doc_ngrams, doc_hashes)
        for pair in zip(ngrams, hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_blocks_end_after_row_that_reaches_limit():
    assert list(block_boundaries(np.array([4, 4, 4, 50, 0, 1]), limit=10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(block_boundaries(np.array([], int))) == []


def test_deduplication_keeps_one_text_per_id(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")])
    assert collect_sorted_rows(deduplicate_texts_by_id(docs)) == [(1, "b"), (2, "")]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(5000, numPartitions=n), "id", 40)
        )
        for n in (1, 7)
    )
    assert first == second and len(first) == 40
