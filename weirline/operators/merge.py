"""Key-based merges, written as transforms that take a target and a source and return the new target.

As in SQL, a key containing a null never matches, unless a function documents otherwise.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    raise_error,
    struct,
    xxhash64,
)

from weirline.session import get_shuffle_partitions


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def require_non_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Enforce a NOT NULL constraint on the key columns, failing the job on a violation."""
    return rows.withColumns(
        {name: coalesce(name, raise_error(f"A row has no {name}")) for name in keys}
    )


class DuplicateKeyError(ValueError):
    """Raised when a key that should be unique has duplicates."""


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if there are duplicate keys."""
    key_counts = (
        rows.where(all_not_null(keys)).groupBy(*keys).agg(count("*").alias("_copies"))
    )
    if duplicate := key_counts.where("_copies > 1").first():
        raise DuplicateKeyError(
            f"{duplicate[-1]} rows have the key {dict(zip(keys, duplicate))}"
        )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls sort lowest, and null keys are grouped together.

    This uses an aggregation, so each task shuffles one candidate per key however frequent the key is.
    """
    return _deduplicate_by_key(rows, keys, order, max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order``."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_columns), struct(*order)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*").select(*rows.columns)


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target.select(*keys), list(keys), "left_anti").select(
        *source.columns
    )


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key is in the source, then insert all source rows.

    Duplicate source keys are preserved. Use ``keep_latest`` to get one row per key.
    """
    return find_new_rows(source.select(*keys).distinct(), target, keys).unionByName(
        source
    )


def keep_latest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], *, order: Sequence[str]
) -> DataFrame:
    """Upsert whole rows, keeping the latest per key by ``order``.

    Target rows are included in the comparison, so replaying old input or regrouping batches gives the same result.
    """
    return latest_per_key(target.unionByName(source), keys, order)


def update_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the source's columns: update matched rows and insert unmatched ones.

    Target-only columns keep their values and are null on inserted rows. Keys must be unique on
    both sides.
    """
    target_only_columns = [
        name for name in target.columns if name not in source.columns
    ]
    upserts_df = source.join(
        target.select(*keys, *target_only_columns), list(keys), "left"
    )
    return find_new_rows(source, target, keys).unionByName(upserts_df)


def patch_fields(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    versions: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Merge partial updates, field by field.

    ``versions`` maps each version column to the fields it tracks. The row with the highest version for
    a key sets those fields, even to null. A row with a null version leaves them unchanged.
    The merge is idempotent and independent of update order.
    """
    latest_versions = [F.max(version).alias(version) for version in versions]
    latest_values = [
        max_by(name, version).alias(name)
        for version, names in versions.items()
        for name in names
    ]
    return (
        target.unionByName(source).groupBy(*keys).agg(*latest_versions, *latest_values)
    )


def with_surrogate_key(
    rows: DataFrame, id_column: str, keys: Sequence[str], above: int
) -> DataFrame:
    """Fill nulls in ``id_column`` with unique surrogate keys greater than ``above``, preserving existing IDs.

    Rows are hashed into buckets by their unique ``keys``, and IDs within a bucket increase by the number of
    buckets. Tasks therefore need no coordination, retries produce the same IDs, and few IDs are skipped.
    """
    num_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(col(id_column).isNotNull(), *keys)
    )
    new_id = (row_number.cast("bigint") - 1) * num_buckets + bucket + above + 1
    return rows.withColumn(id_column, coalesce(id_column, new_id))
