"""Document scoring with a maximum-entropy language model trained on the full corpus.

Tokens are ASCII-lowercased words, plus one end token per document. Context features hash the full bytes of every
token. As prediction targets, the 2 ** 18 most frequent tokens each get their own symbol. Rarer tokens are hashed
into shared symbols and split that symbol's probability in proportion to their smoothed counts. Unseen words count
as one extra word in each shared symbol, so the next-token probabilities sum to one.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
    zeroifnull,
)

from weirline.llm.arrays import Ragged
from weirline.llm.corpus import deduplicate_texts_by_id
from weirline.llm.maxent import MaxEnt, ModelConfig
from weirline.llm.tasks import Columns, map_partitions, map_texts, iter_text_blocks
from weirline.llm.words import split_words
from weirline.sources.scratch import materialise

SMOOTHING = 0.5
# Maximum number of frequent tokens whose counts are broadcast to every task (9 MB in total).
COMMON_TOKENS = 1 << 18
# Target number of rare tokens per shared symbol, exceeded once the cap on shared symbols is reached.
TOKENS_PER_SHARED_SYMBOL = 16
SHARED_SYMBOLS = 1 << 16
# Tokens each model replica trains on per averaging round. This bounds the work repeated when a task is lost.
TOKENS_PER_REPLICA = 2_000_000
END = 0
_ROWS_PER_SHARD = 1024
# Weight deltas are quantised to multiples of this before averaging, so the summation order cannot affect the result.
_WEIGHT_UNIT = 1 / 256
_COUNTING_BLOCK_BYTES = 4 << 20


def token_hashes(texts: pa.Array) -> Ragged:
    """Return the token hashes of each text."""
    return _append_end_tokens(split_words(pc.ascii_lower(texts)).hashes())


def _append_end_tokens(words: Ragged) -> Ragged:
    values = np.insert(words.values.view(np.int64), words.offsets[1:], END)
    return Ragged(values, words.offsets + np.arange(len(words) + 1))


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of ``common`` tokens and their ``counts``.

    ``masses`` holds the smoothed count of each symbol: common tokens first, then shared symbols.
    ``spellings`` holds alphabetical sort keys. Words with similar spellings tend to be used similarly, so they are
    assigned to the same class when their frequencies are comparable.
    """

    common: pd.Index
    counts: np.ndarray
    masses: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, vocab_size: int, common_tokens: int) -> "Lexicon":
        """Build a lexicon from the counts of ``vocab_size`` distinct tokens."""
        tokens, top_counts, spellings = (
            column.to_numpy()
            for column in _get_top_tokens(counts_df, common_tokens).columns
        )
        n_buckets = min(
            1 + (vocab_size - len(tokens)) // TOKENS_PER_SHARED_SYMBOL, SHARED_SYMBOLS
        )
        totals = (
            counts_df.groupBy(pmod("token", lit(n_buckets)))
            .agg(F.sum(col("count") + SMOOTHING))
            .toArrow()
        )
        bucket_masses = np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), n_buckets
        )
        rare_masses = bucket_masses - np.bincount(
            tokens % n_buckets, top_counts + SMOOTHING, n_buckets
        )
        masses = np.concatenate([top_counts, rare_masses]) + SMOOTHING
        return cls(
            pd.Index(tokens), top_counts, masses, np.pad(spellings, (0, n_buckets))
        )

    def read(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the token hashes of the texts, their indices in ``common`` (-1 if absent), and their symbol ids."""
        tokens = token_hashes(texts)
        n_common = len(self.common)
        indices = self.common.get_indexer(tokens.values)
        return (
            tokens,
            indices,
            np.where(
                indices >= 0,
                indices,
                n_common + tokens.values % (len(self.masses) - n_common),
            ),
        )


def _get_top_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent tokens in order, prefiltering with a log2 histogram to shrink the top-k task's input."""
    histogram = sorted(
        counts_df.groupBy(floor(log2("count"))).agg(count("*")).collect(), reverse=True
    )
    running_totals = accumulate(n_tokens for _, n_tokens in histogram)
    min_exponent = next(
        (
            exponent
            for (exponent, _), total in zip(histogram, running_totals)
            if total >= limit
        ),
        0,
    )
    return (
        counts_df.where(col("count") >= 2**min_exponent)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the materialised ``counts`` of all its distinct training tokens."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    maxent: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and the log10 probability (``score``) of each document.

        ``base_score`` is the log10 probability under the smoothed unigram model. A null text or one with no words
        contains only the end token. Rows are deduplicated by ``doc_id``, keeping the text that sorts last, and rows
        with a null id are dropped. Texts are never truncated, empty input returns no rows, and other columns are
        dropped. Common tokens are looked up in the broadcast lexicon, so only rare tokens are joined to their counts.
        """
        lexicon_bc = self.lexicon
        maxent_bc = docs.sparkSession.sparkContext.broadcast(self.maxent)

        def score_block(block: pa.RecordBatch) -> Columns:
            tokens, indices, symbols = lexicon_bc.value.read(block["text"])
            log_probs = maxent_bc.value.log_probabilities(
                maxent_bc.value.shape.features(tokens), symbols
            )
            log_probs -= np.log(lexicon_bc.value.masses[symbols])
            common_ids = tokens.with_values(indices).where(indices >= 0)
            return {
                "doc_id": block["doc_id"],
                "n_tokens": tokens.lengths,
                "per_mass": tokens.sums(log_probs) / np.log(10),
                "n_common": common_ids.lengths,
                "common_mass": common_ids.sums(
                    np.log10(lexicon_bc.value.counts[common_ids.values] + SMOOTHING)
                ),
                "rare": tokens.where(indices < 0).to_lists(),
            }

        schema = "doc_id long, n_tokens long, per_mass double, n_common long, common_mass double, rare array<long>"
        scored_df = materialise(
            map_texts(deduplicate_texts_by_id(docs), score_block, schema)
        )
        rare_stats_df = (
            scored_df.select("doc_id", explode("rare").alias("token"))
            .join(self.counts, "token")
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_rare"),
                F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_mass"),
            )
        )
        n_tokens = col("n_tokens")
        n_known = col("n_common") + zeroifnull("n_rare")
        log_mass_sum = (
            col("common_mass")
            + zeroifnull("rare_mass")
            + (n_tokens - n_known) * log10(SMOOTHING)
        )
        log_normaliser = log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return scored_df.join(rare_stats_df, "doc_id", "left").select(
            "doc_id",
            n_tokens,
            n_known.alias("n_known"),
            (log_mass_sum - n_tokens * log_normaliser).alias("base_score"),
            (log_mass_sum + col("per_mass")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    shape: ModelConfig = ModelConfig(),
    rate: float = 1.0,
    tokens_per_replica: int = TOKENS_PER_REPLICA,
    common_tokens: int = COMMON_TOKENS,
) -> LanguageModel:
    """Count all tokens in the corpus and train for one epoch with parameter averaging.

    Documents are hash-partitioned by id across replicas of about ``tokens_per_replica`` tokens. In each round, every
    replica runs gradient descent on its own copy of the model, and the weight deltas are averaged. Each eightfold
    increase in replicas adds one round. The result does not depend on row order, input partitioning or the cluster.

    Input rows are handled as in ``LanguageModel.score``. Empty input yields an untrained model that treats every
    token as the same unknown word.
    """

    def count_block(block: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(block["text"]))
        codes, unique_tokens = pd.factorize(_append_end_tokens(words.hashes()).values)
        spellings = np.empty_like(unique_tokens)
        spellings[codes] = _append_end_tokens(
            words.starts.with_values(words.heads().byteswap() >> np.uint64(32))
        ).values
        return {
            "token": unique_tokens,
            "count": np.bincount(codes),
            "spelling": spellings,
        }

    sc = docs.sparkSession.sparkContext
    texts_df = deduplicate_texts_by_id(docs)
    partial_df = map_texts(
        texts_df,
        count_block,
        "token bigint, count bigint, spelling bigint",
        _COUNTING_BLOCK_BYTES,
    )
    counts_df = partial_df.groupBy("token").agg(
        F.sum("count").alias("count"), F.min("spelling").alias("spelling")
    )
    counts_df = materialise(counts_df)
    total_tokens, vocab_size = counts_df.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    lexicon = Lexicon.of(counts_df, vocab_size, common_tokens)
    lexicon_bc = sc.broadcast(lexicon)
    maxent = MaxEnt.unigram(shape, lexicon.masses, lexicon.spellings)

    required_replicas = max(ceil(total_tokens / tokens_per_replica), 1)
    n_rounds = max(ceil(log(required_replicas, 8)), 1)
    n_replicas = ceil(required_replicas / n_rounds)
    bucket = pmod(xxhash64("doc_id"), lit(n_rounds * n_replicas)).cast("int")
    for round_idx in range(n_rounds):
        round_df = texts_df.where(floor(bucket / n_replicas) == round_idx).withColumn(
            "replica", bucket % n_replicas
        )
        partitioned_df = round_df.repartitionById(
            n_replicas, "replica"
        ).sortWithinPartitions("doc_id")
        weight_delta = _compute_average_update(
            partitioned_df, lexicon_bc, maxent, rate / (round_idx + 1)
        )
        maxent = replace(maxent, weights=maxent.weights + weight_delta)
    return LanguageModel(counts_df, total_tokens, vocab_size, lexicon_bc, maxent)


def _compute_average_update(
    df: DataFrame, lexicon_bc: Broadcast, maxent: MaxEnt, rate: float
) -> np.ndarray:
    """Train one replica per partition and average the deltas, weighted by each replica's per-row update counts.

    Weight rows are averaged in shards on the executors, so the driver collects only one model-sized result.
    """
    model_bc, (n_rows, width) = (
        df.sparkSession.sparkContext.broadcast(maxent),
        maxent.weights.shape,
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            lexicon_bc.value.read(block["text"]) for block in iter_text_blocks(batches)
        )
        examples = [
            np.vstack([model_bc.value.shape.features(tokens), symbols], dtype=np.int32)
            for tokens, _, symbols in encoded
        ]
        if not examples:
            return
        examples = np.hstack(examples)
        replica, update_counts = model_bc.value.learned_from(
            examples[:-1], examples[-1], rate
        )
        quantised = np.column_stack(
            [
                np.rint((replica.weights - model_bc.value.weights) / _WEIGHT_UNIT),
                update_counts,
            ]
        )
        quantised, starts = quantised.clip(-(2**15), 2**15 - 1).astype(
            np.int16
        ), range(0, n_rows, _ROWS_PER_SHARD)
        yield {
            "first_row": starts,
            "cells": [
                quantised[start : start + _ROWS_PER_SHARD].tobytes() for start in starts
            ],
        }

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first_row, cells in zip(
                batch["first_row"].to_pylist(),
                Ragged.from_bytes(batch["cells"], np.int16),
            ):
                weighted = cells.reshape(-1, width + 1).astype(np.int64)
                weighted[:, :width] *= weighted[:, width:]
                shard_sums[first_row] = shard_sums.get(first_row, 0) + weighted
        means = (
            _WEIGHT_UNIT * sums[:, :width] / np.maximum(sums[:, width:], 1)
            for sums in shard_sums.values()
        )
        yield {
            "first_row": list(shard_sums),
            "cells": [mean.astype(np.float32).tobytes() for mean in means],
        }

    schema = "first_row int, cells binary"
    shards = map_partitions(
        map_partitions(df, train, schema).repartition("first_row"), average, schema
    ).toArrow()
    model_bc.destroy()
    if not len(shards):
        return np.zeros_like(maxent.weights)
    return np.frombuffer(
        b"".join(shards.sort_by("first_row")["cells"].to_pylist()), np.float32
    ).reshape(n_rows, width)
