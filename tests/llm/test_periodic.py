"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import random
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    prose,
    words_in,
)
from tests.support import sort_rows, collect_sorted_rows
from weirline.llm.arrays import Ragged, mix64, lengths_to_offsets
from weirline.llm.periodic import periodic_runs, find_repetitive_spans, summarise_runs
from weirline.llm.squares import SuffixAutomaton, find_runs

# Concatenations of short patterns over three symbols, each repeated and truncated to an arbitrary length.
periodic_sequences = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=7), st.integers(1, 20)),
    max_size=6,
).map(
    lambda parts: [
        pattern[i % len(pattern)] for pattern, length in parts for i in range(length)
    ]
)


def brute_force_runs(words, min_length: int) -> list[tuple[int, int, int]]:
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(min_length, 2 * period):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words, 12)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped
    )
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )


def fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def test_find_runs_matches_brute_force_on_all_short_binary_sequences():
    for length in range(12):
        for symbols in product("ab", repeat=length):
            assert find_runs(symbols) == brute_force_runs(symbols, 2)


@settings(deadline=None, max_examples=400)
@given(st.lists(periodic_sequences, min_size=1, max_size=4), st.integers(2, 13))
def test_prefilter_does_not_drop_or_truncate_runs(rows, min_length):
    words = Ragged(
        mix64(np.array(sum(rows, []), np.uint64)),
        lengths_to_offsets(list(map(len, rows))),
    )
    actual = [[] for _ in rows]
    for row, offset, size in find_repetitive_spans(words, min_length):
        actual[row] += [
            (offset + start, *rest)
            for start, *rest in find_runs(rows[row][offset : offset + size], min_length)
        ]
    assert (
        actual
        == [find_runs(row, min_length) for row in rows]
        == [brute_force_runs(row, min_length) for row in rows]
    )


@pytest.mark.parametrize(
    "symbols", ["a" * 20_000, fibonacci_word(20_000)], ids=["constant", "fibonacci"]
)
def test_recoloured_segment_count_is_bounded_on_highly_repetitive_input(symbols):
    automaton = SuffixAutomaton(len(symbols))
    assert (
        sum(len(automaton.append(symbol)) for symbol in symbols)
        < len(symbols) * len(symbols).bit_length()
    )


@pytest.mark.parametrize("screen", [True, False])
def test_run_summaries_match_brute_force(spark, screen):
    rng = random.Random(3)
    line = prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 11,
        "x " * 12,
        "x " * 11 + "X",
        "a b " * 6 + "c " * 12,
        f"{line}\n{line}",
        f"{line} between {line}",
        f"start {('ha ' * 13 + 'ho ') * 3}\tend",
        " ".join(fibonacci_word(400)),
        *[
            prose(rng, rng.randint(0, 30))
            + f" {prose(rng, rng.randint(1, 9))}" * rng.randint(1, 5)
            for _ in range(60)
        ],
    ]
    rows = [*enumerate(texts), (3, "y " * 20), (3, "y " * 20), (None, "z " * 14)]
    docs = documents(spark, rows).withColumns(
        {"runs": lit(1), "collapsed": lit(1), "longest": lit(1)}
    )
    expected = sort_rows(
        brute_force_summary(doc_id, words_in(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(summarise_runs(periodic_runs(docs, screen=screen)))
        == expected
    )


def test_detects_run_at_end_of_very_long_text(spark):
    text = make_long_text()
    (result,) = periodic_runs(
        documents(spark, [(1, text + " tick tock" * 20_000)])
    ).collect()
    assert (result.n_words, [tuple(run) for run in result.runs]) == (
        190_000,
        [(150_000, 40_000, 2)],
    )
    assert result.collapsed == f"{text} tick tock"


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(summarise_runs(periodic_runs(documents(spark, [])))) == []
    )
