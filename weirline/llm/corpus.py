"""Helpers for document DataFrames: text cleaning, deduplication by key, folds and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

NUM_FOLDS = 5


def sanitise_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitised, non-null ``text``."""
    return docs_df.select(
        col("doc_id").cast("bigint"), sanitise_text(col("text")).alias("text")
    )


def deduplicate_by_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order`` values for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are already unique.
    """
    keyed_df = df.where(col(key).isNotNull())
    if (
        keyed_df.groupBy(key)
        .agg(count("*").alias("copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(max_by(struct("*"), struct(*order)).alias("greatest"))
        .select("greatest.*")
    )


def deduplicate_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest text for each ``doc_id``, dropping rows with a null id."""
    return deduplicate_by_key(select_document_texts(docs_df), "doc_id", "text")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``NUM_FOLDS`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def uniform_hash(key: str, seed: int = 0) -> Column:
    """Hash each key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``uniform_hash``, or all rows if there are fewer.

    Rows are prefiltered so that the final task receives about twice ``size`` rows in total, rather than
    ``size`` rows from every partition.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(uniform_hash(key, seed) < fraction)
        .orderBy(uniform_hash(key, seed))
        .limit(size)
    )
