"""Store token ids in binary shards, compressing each document separately with a shared Zstandard dictionary.

Per-document compression allows random access, and the dictionary compensates for the limited
context in short documents. A store has the following directory layout::

    dictionary-<sha256>.zdict   dictionary trained on packed ids; empty if there were too few samples
    shards/*.tokens             frames, then the offset index, then the footer
    manifest/                   Parquet: each shard's file, id range, counts and first token position

A frame holds one document's ids as little-endian 16-bit integers, or 32-bit for a large vocabulary.
"""

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length
from tokenizers import Tokenizer

from weirline.llm import blobs
from weirline.llm.arrays import Ragged, lengths_to_offsets
from weirline.llm.corpus import bounded_sample, deduplicate_texts_by_id
from weirline.llm.tasks import (
    Columns,
    block_boundaries,
    map_partitions,
    map_texts,
    iter_text_blocks,
)
from weirline.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TOKENIZER_BLOCK_BYTES,
    encode_documents,
)
from weirline.operators.ordered import running_sum, with_running
from weirline.sources.files import exists, qualify_path
from weirline.sources.scratch import materialise

MAGIC = b"WLTOKZ01"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)
# Footer fields: dictionary SHA-256, document count, bytes per token id, magic bytes.
FOOTER_FORMAT = "<32sQQ8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
# The dictionary is trained on short documents, with at most this many tokens.
SHORT_DOCUMENT_TOKENS = 2048
# Maximum size of a text sampled for dictionary training. This bounds the sample in bytes as well as rows.
SAMPLED_TEXT_BYTES = 8 * SHORT_DOCUMENT_TOKENS
_MIN_SAMPLES = 16
_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"


def _dictionary_filename(digest: bytes) -> str:
    return f"dictionary-{digest.hex()}.zdict"


def _to_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary capped at ``max_bytes`` and 10% of the sample bytes. Insufficient data gives an empty one."""
    max_bytes = min(max_bytes, sum(map(len, samples)) // 10)
    if len(samples) < _MIN_SAMPLES or max_bytes < 1024:
        return b""
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=6, split_point=1.0, level=level
    ).as_bytes()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_bytes: int = 112 << 10,
    dictionary_sample: int = 3000,
    level: int = 3,
) -> None:
    """Encode documents with a ``tokenizers`` file and write them to a new store, sorted by ``doc_id``.

    The dictionary is trained on at most ``dictionary_sample`` short documents. Every document ends with
    ``end_id``, so null or empty text encodes to that id alone. Rows are deduplicated by ``doc_id``, keeping
    the maximum text value, and rows with a null id are dropped. Empty input produces a store with no shards.
    Each document is written as one frame regardless of length. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a token store")
    definition = Path(tokenizer_path).read_bytes()
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_buffer(definition).get_vocab().values())
        < 1 << 16
        else 4
    )

    def encode_block(block: pa.RecordBatch) -> Ragged:
        ids = encode_documents(block["text"], definition, end_id)
        return ids.with_values(ids.values.astype(f"<u{id_bytes}"))

    def encode_short_documents(block: pa.RecordBatch) -> Columns:
        ids = encode_block(block)
        return {
            "ids": ids.take(
                np.flatnonzero(ids.lengths <= SHORT_DOCUMENT_TOKENS)
            ).to_bytes()
        }

    texts = deduplicate_texts_by_id(docs)
    sampled_texts = bounded_sample(
        texts.where(octet_length("text") <= SAMPLED_TEXT_BYTES),
        "doc_id",
        dictionary_sample,
    )
    samples = map_texts(sampled_texts, encode_short_documents, "ids binary")
    dictionary = train_dictionary(
        samples.toArrow()["ids"].to_pylist(), dictionary_bytes, level
    )
    digest = hashlib.sha256(dictionary).digest()
    with blobs.create(folder, _dictionary_filename(digest)) as output:
        output.write(dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        compressor = zstandard.ZstdCompressor(
            level, _to_zstd_dictionary(dictionary), write_checksum=True
        )
        filename = blobs.unique_file_name(
            f"shards/{first_block['doc_id'][0].as_py():020d}", ".tokens"
        )
        entries = []
        with blobs.create(folder, filename) as output:
            for block in chain([first_block], blocks):
                ids = encode_block(block)
                frames = [compressor.compress(row) for row in ids]
                sizes = np.fromiter(map(len, frames), np.int64)
                fields = [
                    block["doc_id"].to_numpy(),
                    output.tell() + lengths_to_offsets(sizes)[:-1],
                    sizes,
                    ids.lengths,
                ]
                entries.append(np.rec.fromarrays(fields, INDEX_ENTRY))
                output.write(b"".join(frames))
            index = np.concatenate(entries)
            output.write(
                index.tobytes()
                + struct.pack(FOOTER_FORMAT, digest, len(index), id_bytes, MAGIC)
            )
            file_size = output.tell()
        yield {
            "file": [filename],
            "first_doc_id": [index["doc_id"][0]],
            "last_doc_id": [index["doc_id"][-1]],
            "n_docs": [len(index)],
            "n_tokens": [index["n_tokens"].sum(dtype=np.int64)],
            "n_bytes": [file_size],
        }

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = materialise(map_partitions(sorted_texts, write_shard, _SHARD_SCHEMA))
    manifest = with_running(
        shards, [], [col("first_doc_id")], {"start": running_sum(col("n_tokens"))}
    )
    manifest.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )


@lru_cache(maxsize=4)
def _load_dictionary(folder: str, digest: bytes) -> bytes:
    with blobs.open_file(folder, _dictionary_filename(digest)) as file:
        content = file.read()
    if hashlib.sha256(content).digest() != digest:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its shards were written with"
        )
    return content


class Shard:
    """Reader for one shard of the store in ``folder``. Loads the index eagerly and frames on demand."""

    def __init__(self, folder: str, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER_BYTES
        digest, n_docs, self._id_bytes, magic = struct.unpack(
            FOOTER_FORMAT, file.read_at(FOOTER_BYTES, footer_offset)
        )
        if magic != MAGIC:
            raise ValueError(f"A file in {folder} is not a whole token shard")
        index_bytes = n_docs * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), INDEX_ENTRY
        )
        self._decompressor = zstandard.ZstdDecompressor(
            _to_zstd_dictionary(_load_dictionary(folder, digest))
        )

    def documents(self, start: int, end: int) -> Ragged:
        """Return the token ids of the documents in ``index[start:end]`` using a single read."""
        entries = self.index[start:end]
        offsets = lengths_to_offsets(entries["n_bytes"])
        frames = Ragged(
            np.frombuffer(
                self._file.read_at(offsets[-1], entries["offset"][0]), np.uint8
            ),
            offsets,
        )
        ids = np.frombuffer(
            b"".join(map(self._decompressor.decompress, frames)), f"<u{self._id_bytes}"
        )
        return Ragged(
            ids.astype(TOKEN_ID_DTYPE), lengths_to_offsets(entries["n_tokens"])
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store's manifest, which has one row per shard."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids packed as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with blobs.open_file(folder, manifest_row["file"]) as file:
                shard = Shard(folder, file)
                token_offsets = manifest_row["start"] + lengths_to_offsets(
                    shard.index["n_tokens"]
                )
                for start, end in block_boundaries(shard.index["n_tokens"]):
                    ids = shard.documents(start, end)
                    yield {
                        "doc_id": shard.index["doc_id"][start:end],
                        "start": token_offsets[start:end],
                        "n_tokens": ids.lengths,
                        "ids": ids.to_bytes(),
                    }

    shards = blobs.spread(read_manifest(spark, folder).select("file", "start"))
    return map_partitions(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def fetch_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """Return a document's token ids, decompressing only its frame, or None if it is not found."""
    folder = qualify_path(spark, folder)
    matching_shards = read_manifest(spark, folder).where(
        lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
    )
    if (manifest_row := matching_shards.first()) is None:
        return None
    with blobs.open_file(folder, manifest_row.file) as file:
        shard = Shard(folder, file)
        position = int(np.searchsorted(shard.index["doc_id"], doc_id))
        return (
            shard.documents(position, position + 1).values
            if shard.index["doc_id"][position] == doc_id
            else None
        )
