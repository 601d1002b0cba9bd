"""Jobs that read a Parquet table of documents or pages and return or write an operator's full output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline.llm.bpe import encode_texts
from weirline.llm.infilling import fill_in_middle
from weirline.llm.jaccard import drop_near_duplicates, similarity_join
from weirline.llm.minhash import MinHash
from weirline.llm.minhash_groups import drop_minhash_duplicates
from weirline.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    split_documents,
    place_pieces,
)
from weirline.llm.periodic import MIN_RUN_LENGTH, periodic_runs
from weirline.llm.token_store import write_token_store
from weirline.llm.warc import write_archive
from weirline.llm.winnowing import WinnowingConfig


def deduplicate(
    spark: SparkSession, documents: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates by exact Jaccard similarity, keeping the first document in each group."""
    return drop_near_duplicates(
        spark.read.parquet(documents), width=width, percent=percent
    )


def deduplicate_by_minhash(
    spark: SparkSession, documents: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Remove near-duplicates using MinHash, keeping the first document in each group."""
    return drop_minhash_duplicates(
        spark.read.parquet(documents), MinHash(width), percent=percent
    )


def collapse_loops(
    spark: SparkSession, documents: str, shortest: int = MIN_RUN_LENGTH
) -> DataFrame:
    """Return each row's periodic runs and its text with every run collapsed to a single period."""
    return periodic_runs(spark.read.parquet(documents), shortest=shortest)


def rearrange_for_infilling(
    spark: SparkSession,
    documents: str,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
) -> DataFrame:
    """Move a random middle span to the end of each selected text for fill-in-the-middle training."""
    return fill_in_middle(
        spark.read.parquet(documents),
        seed=seed,
        percent=percent,
        spm_percent=spm_percent,
    )


def link_similar(
    spark: SparkSession, documents: str, output: str, width: int = 5, percent: int = 80
) -> None:
    """Write the ``links`` between distinct texts and the ``members`` with their link counts to a new directory."""
    result = similarity_join(
        spark.read.parquet(documents), width=width, percent=percent
    )
    result.links.write.parquet(f"{output}/links")
    result.link_counts().write.parquet(f"{output}/members")


def fingerprint(
    spark: SparkSession,
    documents: str,
    k: int = WinnowingConfig.k,
    window: int = WinnowingConfig.window,
) -> DataFrame:
    """Return each row's winnowing fingerprints (position and hash). Null and duplicate ids are preserved."""
    fingerprints = WinnowingConfig(k, window).fingerprint(col("text"))
    return spark.read.parquet(documents).select("doc_id", fingerprints.alias("marks"))


def encode(spark: SparkSession, documents: str, ranks: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids using a rank file."""
    return encode_texts(spark.read.parquet(documents), ranks)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into padded training sequences with document start offsets."""
    segments = split_documents(
        spark.read.parquet(documents), tokenizer, end_id, capacity
    )
    return assemble_sequences(place_pieces(segments, capacity), pad_id, capacity)


def store_tokens(
    spark: SparkSession, documents: str, store: str, tokenizer: str, end_id: int
) -> None:
    """Write the token ids of all documents to a new token store."""
    write_token_store(spark.read.parquet(documents), store, tokenizer, end_id)


def archive_pages(spark: SparkSession, pages: str, archive: str) -> None:
    """Write all pages to a new WARC archive."""
    write_archive(spark.read.parquet(pages), archive)
