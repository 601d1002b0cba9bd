"""Detect periodic runs (tandem repeats) of words in texts and collapse each to a single period.

A run is a maximal span of words with smallest period ``q`` and a length of at least ``2q``. Runs are found by the
suffix automaton in ``squares``. A prefilter skips words that provably belong to no run: the two halves of a run
repeat each other, so each of its words is part of an n-gram, half the minimum run length long, that occurs twice
within the run.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    expr,
    format_string,
    sha2,
    struct,
    transform,
)

from weirline.llm.arrays import Ragged, lengths_to_offsets, ranges
from weirline.llm.corpus import select_document_texts
from weirline.llm.squares import find_runs
from weirline.llm.tasks import Columns, map_texts
from weirline.llm.words import hash_ngrams, split_words

MIN_RUN_LENGTH = 12
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

Run = tuple[int, int, int]


def periodic_runs(
    docs: DataFrame, *, shortest: int = MIN_RUN_LENGTH, screen: bool = True
) -> DataFrame:
    """Return each row's ``n_words``, its ``runs`` of at least ``shortest`` words, and its ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Runs have a ``start``, ``length`` and ``period``
    measured in words, are sorted by start and then period, and may overlap or nest. ``collapsed`` drops every word
    that falls after the first period of any run and joins the rest with spaces. ``screen=False`` disables the
    prefilter, so the automaton scans every word and finds the same runs at several times the cost.

    No shuffle is needed. Each input row yields one output row, even with a null or duplicate id, and an empty table
    yields none. Null or empty text has no words or runs, long text is never truncated, and other columns are dropped.
    """
    if shortest < 2:
        raise ValueError("A run has at least two words")

    def find_batch_runs(batch: pa.RecordBatch) -> Columns:
        doc_words = [
            text.split() for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        full_spans = ((row, 0, len(words)) for row, words in enumerate(doc_words))
        runs: list[list[Run]] = [[] for _ in doc_words]
        for row, offset, size in (
            find_repetitive_spans(split_words(batch["text"]).hashes(), shortest)
            if screen
            else full_spans
        ):
            span_runs = find_runs(doc_words[row][offset : offset + size], shortest)
            runs[row] += [
                (offset + start, length, period) for start, length, period in span_runs
            ]
        collapsed = list(map(_collapse_runs, doc_words, runs))
        return {
            "doc_id": batch["doc_id"],
            "n_words": list(map(len, doc_words)),
            "runs": runs,
            "collapsed": collapsed,
        }

    return map_texts(select_document_texts(docs), find_batch_runs, _SCHEMA)


def find_repetitive_spans(
    words: Ragged, shortest: int
) -> Iterator[tuple[int, int, int]]:
    """Return ordered ``(row, start, length)`` candidate spans, such that every run lies entirely within one.

    A span is covered by n-grams that repeat within it. Splitting a text into spans can separate an n-gram from its
    duplicate, so the filter is reapplied until it removes few words. Words are hashes here, and a collision can
    only cause false positives.
    """
    ngram_size = -(-shortest // 2)
    rows = np.arange(len(words))
    starts = np.zeros(len(words), np.int64)
    while True:
        ngrams = hash_ngrams(words, ngram_size)
        repeated = np.flatnonzero(
            pd.Index(ngrams.values + ngrams.rows.astype(np.uint64)).duplicated(
                keep=False
            )
        )
        span_ids = ngrams.rows[repeated]
        positions = repeated - ngrams.offsets[span_ids]
        is_start = (np.diff(span_ids, prepend=-1) > 0) | (
            np.diff(positions, prepend=0) > ngram_size
        )
        lengths = positions[np.roll(is_start, -1)] + ngram_size - positions[is_start]
        span_ids, positions, lengths = (
            arr[lengths >= shortest]
            for arr in (span_ids[is_start], positions[is_start], lengths)
        )
        rows = rows[span_ids]
        starts = starts[span_ids] + positions
        if lengths.sum() >= 0.9 * len(words.values):
            return zip(rows.tolist(), starts.tolist(), lengths.tolist())
        words = Ragged(
            words.values[ranges(words.offsets[span_ids] + positions, lengths)],
            lengths_to_offsets(lengths),
        )


def _collapse_runs(words: list[bytes], runs: list[Run]) -> bytes:
    if not runs:
        return b" ".join(words)
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b" ".join(compress(words, keep_mask.tolist()))


def longest_run(runs: Column) -> Column:
    """Return the longest run, or null if there are none. Ties go to the earliest start, then the shortest period."""
    ranked = transform(
        runs,
        lambda run: struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    return array_min(ranked)["run"]


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise ``periodic_runs`` output: run count, longest run, and digests of the runs and the collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return runs_df.withColumn("longest", longest_run(col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
