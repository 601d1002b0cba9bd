"""Build each document's set of word shingles, and find the shingles shared between documents.

A shingle is a 64-bit hash of consecutive lowercased words. Most shingles in a corpus occur in only one
document. They count towards its set size but can never match, so they are dropped as soon as they
have been counted.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from weirline.llm.arrays import Ragged, mix64, lengths_to_offsets, ranges
from weirline.llm.bitmaps import parity_bitmaps
from weirline.llm.parcels import PARCEL_SCHEMA, Contents, Partitioner
from weirline.llm.tasks import Columns, map_partitions, map_texts
from weirline.llm.words import hash_ngrams, split_words
from weirline.session import get_shuffle_partitions

SHINGLES_PER_BUCKET = 1 << 20
# One shuffle hop addresses enough buckets for about 30 GB of text, and two hops for about 100 TB.
FAN_OUT = 1 << 12
# A shingle is a hot key if it occurs at least this often and makes up at least 1 / ``MAX_HOT_SHINGLES`` of all
# occurrences. This caps the number of hot keys, so their broadcast counts take at most 16 MB.
HOT_FROM = 256
MAX_HOT_SHINGLES = 1 << 20
_BLOCK_BYTES = 2 << 20
_SHARED_SETS_SCHEMA = """
    doc_id bigint, size bigint, shared bigint, bitmap array<bigint>, shingles array<bigint>, holders array<bigint>
"""


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted distinct shingles. Non-blank texts under ``width`` words are padded to one shingle."""
    words = split_words(pc.ascii_lower(texts)).hashes()
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], words.lengths)] = words.values
    return hash_ngrams(Ragged(padded, offsets), width).tally()[0]


def summarise_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``size`` and 128-bit ``digest`` of each document's shingle set. An empty set has a null digest."""

    def summarise_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], width)
        digests = [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets]
        return {"doc_id": batch["doc_id"], "size": sets.lengths, "digest": digests}

    return map_texts(
        texts, summarise_batch, "doc_id bigint, size bigint, digest binary"
    )


def _distinct_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, Ragged]:
    """Deduplicate the shingle sets in a batch, keeping the smallest ``doc_id`` for each."""
    ids = batch["doc_id"].to_numpy()
    sets = shingle_sets(batch["text"], width)
    digests = [xxhash.xxh3_128_digest(row) for row in sets]
    distinct_rows = np.fromiter(
        {digests[row]: row for row in np.argsort(ids)[::-1].tolist()}.values(), np.int64
    )
    return ids[distinct_rows], sets.take(distinct_rows)


def _count_hot_shingles(texts: DataFrame, width: int, total_shingles: int) -> pd.Series:
    """Return the count of each hot shingle, summed over the batches in which it occurs more than once."""

    def count_batch_repeats(batch: pa.RecordBatch) -> Columns:
        shingles, counts = np.unique(
            shingle_sets(batch["text"], width).values.view(np.int64), return_counts=True
        )
        return {"shingle": shingles[counts > 1], "holders": counts[counts > 1]}

    batch_counts = map_texts(
        texts, count_batch_repeats, "shingle bigint, holders bigint", _BLOCK_BYTES
    )
    totals = batch_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    hot_counts = totals.where(
        col("holders") >= max(HOT_FROM, total_shingles / MAX_HOT_SHINGLES)
    ).toArrow()
    return pd.Series(
        hot_counts["holders"].to_numpy(),
        hot_counts["shingle"].to_numpy().view(np.uint64),
    )


def shared_shingles(
    texts: DataFrame, sizes: DataFrame, width: int, total_shingles: int, percent: int
) -> DataFrame:
    """Return the shared ``shingles`` of each document in ``sizes``, with their document frequencies (``holders``).

    ``shared`` is the number of shingles that also occur in another document, and ``bitmap`` is their parity bitmap.
    Documents that share less than ``percent`` of their ``size`` are filtered out.

    Shingles are packed and shuffled to bounded-size buckets for counting, and the shared ones are then shuffled
    to their document's bucket. Hot shingles are counted up front and salted across all buckets. Identical sets in
    a batch count once, under their smallest id, so a count is at least 2 and consistent across documents, but
    may underestimate the true document frequency.
    """
    spark = texts.sparkSession
    buckets = max(
        get_shuffle_partitions(spark), -(-total_shingles // SHINGLES_PER_BUCKET)
    )
    hot_counts = spark.sparkContext.broadcast(
        _count_hot_shingles(texts, width, total_shingles)
    )

    def assign_salted_buckets(contents: Contents) -> np.ndarray:
        keys = contents[0].copy()
        doc_ids = contents[1].view(np.uint64)
        is_hot = hot_counts.value.index.get_indexer(keys) >= 0
        keys[is_hot] = mix64(keys[is_hot] + doc_ids[is_hot])
        return (keys % np.uint64(buckets)).view(np.int64)

    shingle_partitioner = Partitioner(
        buckets, FAN_OUT, details=1, address=assign_salted_buckets
    )
    doc_partitioner = Partitioner(
        buckets,
        FAN_OUT,
        details=2,
        address=lambda contents: _hash_to_buckets(contents[1], buckets),
    )

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        ids, sets = _distinct_sets(batch, width)
        return shingle_partitioner.packed(
            [sets.values, ids[sets.rows]],
            shingle_partitioner.origin(TaskContext.get().partitionId()),
        )

    def count_shingles(packed_rows: pa.Table) -> pa.Table:
        shingles, doc_ids = shingle_partitioner.unpacked(packed_rows)
        codes, distinct = pd.factorize(shingles)
        counts = np.bincount(codes)
        hot_indices = hot_counts.value.index.get_indexer(distinct)
        counts[hot_indices >= 0] = hot_counts.value.to_numpy()[
            hot_indices[hot_indices >= 0]
        ]
        shared_indices = np.flatnonzero(counts[codes] > 1)
        contents = [
            shingles[shared_indices],
            doc_ids[shared_indices],
            counts[codes[shared_indices]],
        ]
        return pa.table(
            doc_partitioner.packed(contents, packed_rows["bucket"][0].as_py()),
            packed_rows.schema,
        )

    def add_doc_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ids, set_sizes in (batch.columns for batch in batches):
            yield {
                "bucket": _hash_to_buckets(ids.to_numpy(), buckets),
                "doc_id": ids,
                "size": set_sizes,
            }

    counts_df = shingle_partitioner.delivered(
        map_texts(texts, pack_batch, PARCEL_SCHEMA, _BLOCK_BYTES)
    ).applyInArrow(count_shingles, PARCEL_SCHEMA)
    bucketed_sizes = map_partitions(
        sizes.select("doc_id", "size"),
        add_doc_buckets,
        "bucket bigint, doc_id bigint, size bigint",
    )
    return (
        doc_partitioner.delivered(counts_df)
        .cogroup(doc_partitioner.by_bucket(bucketed_sizes))
        .applyInArrow(
            lambda packed_rows, documents: _assemble_shared_sets(
                doc_partitioner.unpacked(packed_rows), documents, percent
            ),
            _SHARED_SETS_SCHEMA,
        )
    )


def _hash_to_buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(ids.view(np.uint64)) % np.uint64(buckets)).view(np.int64)


def _assemble_shared_sets(
    contents: Contents, documents: pa.Table, percent: int
) -> pa.Table:
    shingles, shingle_doc_ids, doc_freqs = contents
    order = np.argsort(shingle_doc_ids)
    ids = documents["doc_id"].to_numpy()
    starts, ends = (
        np.searchsorted(shingle_doc_ids, ids, side, order) for side in ("left", "right")
    )
    candidate_rows = np.flatnonzero(
        100 * (ends - starts) >= percent * documents["size"].to_numpy()
    )
    lengths = (ends - starts)[candidate_rows]
    indices = order[ranges(starts[candidate_rows], lengths)]
    sets = Ragged(shingles[indices], lengths_to_offsets(lengths))
    return pa.table(
        {
            "doc_id": ids[candidate_rows],
            "size": documents["size"].take(candidate_rows),
            "shared": lengths,
            "bitmap": parity_bitmaps(sets).to_lists(),
            "shingles": sets.to_lists(),
            "holders": sets.with_values(doc_freqs[indices]).to_lists(),
        }
    )
