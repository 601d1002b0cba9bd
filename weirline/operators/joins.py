"""Skew-resistant joins between a large DataFrame and a keyed table. Hot keys never go to a single task.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. It does
not split when the table was just aggregated on the join key, or in a full outer join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from weirline.session import get_shuffle_partitions
from weirline.sources.scratch import materialise

_SAMPLE_FRACTION = 0.02
_BYTES_PER_FIELD = 12


def _variable_length_bytes(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return zeroifnull(octet_length(column))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return zeroifnull(octet_length(to_json(column)))
    return lit(0)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is far too high for a few rows filtered or aggregated from a large table, so rows
    that fail by the estimate are measured.
    """
    if _get_broadcast_threshold(df) < 0:
        return False
    if _estimate_fits_broadcast(df):
        return True
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    return (
        df.agg(F.sum(sum(map(_variable_length_bytes, df.schema), fixed_bytes))).first()[
            0
        ]
        or 0
    ) <= _get_broadcast_threshold(df)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``key``, which may be skewed in ``df``.

    The lookup table is broadcast if it fits; otherwise this falls back to ``salted_join``. If its size has to
    be measured, it is materialised first to avoid recomputation. Select the columns you need beforehand.
    """
    table = table.where(col(key).isNotNull())
    if _get_broadcast_threshold(table) >= 0 and not _estimate_fits_broadcast(table):
        table = materialise(table)
    if fits_broadcast(table):
        return df.join(
            broadcast(_align_join_key(df, table, key)), col(key) == col("_key"), how
        ).drop("_key")
    return salted_join(df, table, key, how, sampled=sampled)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but skip materialising and measuring a table known to grow with the data.

    Lookup rows for hot keys are replicated across several salts, and each row of ``df`` is assigned one salt.
    Hot keys are detected from ``sampled`` if given, which is useful when ``df`` is expensive to compute.
    """
    table = _align_join_key(df, table, key)
    keys_match = col(key) == col("_key")
    hot_key_hashes = _find_hot_key_hashes(df if sampled is None else sampled, key)
    if not hot_key_hashes:
        return df.join(table, keys_match, how).drop("_key")

    num_salts = 2 * get_shuffle_partitions(df.sparkSession)
    df_salts, table_salts = (
        when(xxhash64(name).isin(hot_key_hashes), num_salts).otherwise(1)
        for name in (key, "_key")
    )
    salted_df = df.withColumn("_salt", pmod(_stable_hash(df), df_salts))
    replicated_df = table.withColumn(
        "_copy", explode(sequence(lit(0), table_salts - 1))
    )
    return salted_df.join(
        replicated_df, keys_match & (col("_salt") == col("_copy")), how
    ).drop("_key", "_salt", "_copy")


def _align_join_key(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    return (
        table.where(col(key).isNotNull())
        .withColumn("_key", col(key).cast(df.schema[key].dataType))
        .drop(key)
    )


def _stable_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries and differs for identical rows in different partitions.

    Floating-point columns are excluded because a recomputed sum may differ in its last digit.
    """
    exact_types = (StringType, IntegralType, DateType, TimestampNTZType)
    hash_columns = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, exact_types)
    ]
    return F.hash(spark_partition_id(), *hash_columns)


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys that exceed one shuffle partition's share of a sample.

    There are always fewer such keys than shuffle partitions.
    """
    key_counts = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(key).alias("hash"))
        .count()
    )
    skew_threshold = key_counts.agg(
        F.sum("count") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    return [
        row.hash for row in key_counts.where(col("count") > skew_threshold).collect()
    ]


def full_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one full outer join as a left ``lookup_join`` plus the unmatched rows of ``right``.

    The two sides must not share column names. ``keys_from`` is a cheaper DataFrame with the same keys as ``left``.
    """
    keys_df = (left if keys_from is None else keys_from).select(left_key)
    unmatched_df = right.join(
        keys_df.distinct(), col(left_key) == col(right_key), "left_anti"
    )
    joined_df = lookup_join(
        left,
        right.withColumn(left_key, col(right_key)),
        left_key,
        "left",
        sampled=keys_df,
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
