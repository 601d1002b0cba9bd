"""Bin packing of documents into training sequences with the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. The pieces then have at most ``capacity`` distinct
lengths, so the packing plan is computed from a length histogram whose size does not grow with the corpus.
Each piece is assigned a slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirline.llm.arrays import Ragged, lengths_to_offsets, ranges
from weirline.llm.corpus import select_document_texts
from weirline.llm.tasks import Columns, map_texts
from weirline.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_BLOCK_BYTES,
    encode_documents,
)
from weirline.session import get_shuffle_partitions
from weirline.sources.scratch import materialise

SEQUENCE_LENGTH = 2048
_PIECES_PER_SALT = 64


class PackingPattern(NamedTuple):
    """The number of pieces of each length in a sequence, and the number of sequences that use this pattern."""

    pieces: Counter[int]
    repeats: int


def solve_subset_sum(length_counts: Mapping[int, int], target: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum that does not exceed ``target``.

    Bit ``s`` of ``reachable`` is set if the batches processed so far can sum to ``s``. Copies of each length
    are split into batches of 1, 2, 4 and so on, and backtracking selects a batch only if the sum is unreachable
    without it. Lengths that come earlier in ``length_counts`` are therefore preferred.
    """
    reachable, target_mask = 1, (2 << target) - 1
    batches = []
    for length, count in length_counts.items():
        remaining = min(count, target // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            batches.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & target_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> target:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, prev_reachable in reversed(batches):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that cover all pieces. Each includes the longest remaining piece and minimises slack."""
    counts = dict(sorted(histogram.items(), reverse=True))
    while counts:
        longest = next(iter(counts))
        pieces = Counter([longest]) + solve_subset_sum(
            counts | {longest: counts[longest] - 1}, capacity - longest
        )
        repeats = min(counts[length] // copies for length, copies in pieces.items())
        for length, copies in pieces.items():
            counts[length] -= repeats * copies
            if not counts[length]:
                del counts[length]
        yield PackingPattern(pieces, repeats)


def _build_slot_table(patterns: Iterator[PackingPattern]) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequences and offsets, with a row per pattern and length."""
    ranks, n_sequences, slots = Counter(), 0, []
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in pieces.items():
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * repeats,
                    copies,
                    n_sequences,
                    offset,
                )
            )
            ranks[length] += copies * repeats
            offset += copies * length
        n_sequences += repeats
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed little-endian
    uint32). A null or empty text produces only the end id. Every row is treated as a separate document, even if its
    ``doc_id`` is null or duplicated. Long texts are never truncated, empty input returns no rows, and other
    columns are dropped.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()

    def split_block(block: pa.RecordBatch) -> Columns:
        token_ids = encode_documents(block["text"], tokenizer_bytes, end_id)
        piece_counts = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        starts = ranges(0, piece_counts) * capacity
        lengths = np.minimum(token_ids.lengths[doc_indices] - starts, capacity)
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_ids.lengths[doc_indices],
            "ids": Ragged(token_ids.values, lengths_to_offsets(lengths)).to_bytes(),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(
        select_document_texts(docs), split_block, schema, TOKENIZER_BLOCK_BYTES
    )


def place_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. The input needs ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Empty input returns no rows.
    Frequent lengths are salted before ranking to avoid partition skew.
    Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is overwritten.
    """
    spark = pieces_df.sparkSession
    input_df = materialise(pieces_df.drop("sequence_id", "offset"))
    histogram = dict(
        input_df.groupBy("length").agg(F.count("*")).limit(capacity + 1).collect()
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots_df = spark.createDataFrame(
        _build_slot_table(minimum_slack_patterns(histogram, capacity))
    )

    max_salts = 4 * get_shuffle_partitions(spark)
    salt_counts = [
        min(1 + histogram.get(length, 0) // _PIECES_PER_SALT, max_salts)
        for length in range(capacity + 1)
    ]
    n_salts = from_json(lit(str(salt_counts)), "array<int>")[col("length").cast("int")]
    salt = pmod(xxhash64("doc_id", "start"), n_salts)
    salted_df = input_df.select(
        struct("*").alias("piece"), "length", salt.alias("salt")
    )
    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    base_ranks_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", base_rank.alias("base"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece")
    )
    ranked_df = salted_df.join(base_ranks_df, ["length", "salt"]).withColumn(
        "rank", col("base") + local_rank - 1
    )

    # Safe to broadcast: a pattern exhausts a length or leaves fewer copies than it uses, so ``capacity`` bounds the slots.
    slotted_df = ranked_df.join(broadcast(slots_df), "length").where(
        "first_rank <= rank AND rank < end_rank"
    )
    return slotted_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    placed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens`` (before padding), ``doc_ids``, their ``offsets``, and ``ids``.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(
            concatenated_ids,
            (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
            padding,
        ).alias("ids"),
    )
