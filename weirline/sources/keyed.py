"""Tables bucketed by key, so that the cost of looking up or merging a few keys is independent of table size.

Rows are hash-bucketed and sorted by key, and written with Parquet Bloom filters. A lookup reads only the buckets
for its keys, and within them only the row groups and pages that may contain a match.

The bucket count grows with the row count using linear hashing (Litwin, VLDB 1980). With ``2 ** level + k`` buckets,
the first ``k`` have been split on one more bit of the hash. Adding a bucket therefore rewrites just one existing bucket.
"""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, pmod, when, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from weirline.operators.joins import lookup_join
from weirline.operators.merge import find_new_rows, replace_by_key
from weirline.session import cached
from weirline.sources.catalog import Schema, as_struct
from weirline.sources.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_scope,
)
from weirline.sources.tables import MergeFunction, ParquetTable

KEY_BUCKET = "key_bucket"
FEWEST_BUCKETS, ROWS_PER_BUCKET = 8, 500_000
# Maximum number of keys pushed down as an IN filter. Larger lookups are pruned by bucket and key range.
FEW_KEYS = 256
# A bucket is compacted once it contains files from more than this many appends.
MOST_APPENDS = 16

# A DataFrame with the key columns, or a sequence of key values (tuples for composite keys).
Keys = DataFrame | Sequence[Any]


class KeyedTable(ParquetTable):
    """A table bucketed by ``keys``, which are integer, string, date or timestamp columns. Keys need not be unique.

    Buckets average at most ``rows_per_bucket`` rows, or twice that for those not yet split. A new table starts with
    ``fewest_buckets`` buckets, a setting that must not change once it has data. Buckets that may exceed
    ``ROWS_PER_BUCKET`` are written in sub-partitions of that size, so that no single task sorts a whole bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        rows_per_bucket: int = ROWS_PER_BUCKET,
        fewest_buckets: int = FEWEST_BUCKETS,
    ):
        bucketed_schema = StructType(
            [*as_struct(schema), StructField(KEY_BUCKET, IntegerType())]
        )
        num_salts = -(-rows_per_bucket // ROWS_PER_BUCKET)
        salt = pmod(F.hash(*keys), lit(num_salts)) if num_salts > 1 else None
        super().__init__(
            spark, path, bucketed_schema, partition_by=KEY_BUCKET, lane=salt
        )
        self.keys = list(keys)
        self.rows_per_bucket = rows_per_bucket
        self.fewest_buckets = fewest_buckets
        self._last_write: dict[str, Any] = {}

    @property
    def columns(self) -> list[str]:
        return self.schema.names[:-1]

    @property
    def buckets(self) -> int:
        return self.recall("buckets", self.fewest_buckets)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        return super().read(partitions).drop(KEY_BUCKET)

    def key_table(self, lookup_keys: Keys) -> DataFrame:
        """Return the distinct keys cast to this table's types. Keys containing a null never match and are dropped."""
        if not isinstance(lookup_keys, DataFrame):
            key_tuples = [
                key if isinstance(key, tuple) else (key,) for key in lookup_keys
            ]
            lookup_keys = self.spark.createDataFrame(
                key_tuples, StructType([self.schema[name] for name in self.keys])
            )
        return lookup_keys.select(*self._typed_keys()).dropna().distinct()

    def find(self, lookup_keys: Keys) -> DataFrame:
        """Return the rows matching ``lookup_keys``, which may contain any number of keys."""
        first_key = self.keys[0]
        num_buckets = self.buckets
        if num_buckets == 1:
            return filter_by_keys(self.read(), self.key_table(lookup_keys))
        keys_df, metrics = materialise_with_metrics(
            self.key_table(lookup_keys),
            count=F.count("*"),
            buckets=collect_set(self._bucket(num_buckets)),
            ends=array(
                _hex_encode_key(F.min(first_key)), _hex_encode_key(F.max(first_key))
            ),
        )
        df = self.read(metrics["buckets"])
        if metrics["count"] > FEW_KEYS:
            lower_bound, upper_bound = (
                self._literal(first_key, bound) for bound in metrics["ends"]
            )
            df = df.where(
                f"`{first_key}` >= {lower_bound} AND `{first_key}` <= {upper_bound}"
            )
        else:
            for name, values in zip(
                self.keys,
                zip(
                    *keys_df.select(
                        *map(_hex_encode_key, map(col, self.keys))
                    ).collect()
                ),
            ):
                df = df.where(
                    f"`{name}` IN ({', '.join(self._literal(name, value) for value in set(values))})"
                )
            if len(self.keys) == 1:
                return df
        return (
            lookup_join(df, keys_df, first_key, "left_semi")
            if len(self.keys) == 1
            else filter_by_keys(df, keys_df)
        )

    @scratch_scope()
    def append(
        self, rows: DataFrame, estimated_count: int | None = None, **metadata: Any
    ) -> None:
        """Append rows, then save ``metadata``. Existing data is read only if buckets are split or compacted.

        Pass ``estimated_count`` to avoid counting the rows up front.
        """
        if estimated_count is None:
            rows, metrics = materialise_with_metrics(rows, count=F.count("*"))
            estimated_count = metrics["count"]
        super().append(self._make_room(rows, estimated_count))
        self.remember(
            row_count=self.recall("row_count", 0) + self._last_write["rows"], **metadata
        )
        if buckets_to_compact := self._crowded(self._last_write["buckets"]):
            self.replace_partitions(self.read(buckets_to_compact), buckets_to_compact)

    def append_once(
        self,
        rows: DataFrame,
        column: str,
        number: int,
        estimated_count: int | None = None,
    ) -> None:
        """Append rows with an increasing batch ``number`` in ``column``. Retrying after a failure is idempotent."""
        last_batch, is_complete = self.recall("last_append", (0, True))
        rows = rows.withColumn(column, lit(number)).select(*self.columns)

        def replace_partial_batch(
            existing_df: DataFrame, new_df: DataFrame, _: Sequence[str]
        ) -> DataFrame:
            return existing_df.where(col(column) != number).unionByName(new_df)

        if number > last_batch:
            self.remember(last_append=(number, False))
            self.append(rows, estimated_count, last_append=(number, True))
        elif number == last_batch and not is_complete:
            self.merge(
                rows, self.keys, replace_partial_batch, last_append=(number, True)
            )

    @scratch_scope()
    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in the table, scanning only the buckets for those keys."""
        self._require_own(keys)
        self.append(find_new_rows(self.find(rows), rows, keys))

    @scratch_scope()
    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        combine: MergeFunction = replace_by_key,
        **metadata: Any,
    ) -> None:
        """Write ``combine(existing rows, source, keys)``, rewriting only the buckets for the source keys."""
        self._require_own(keys)
        with cached(source):
            num_buckets = self.buckets
            counts_by_bucket = dict(
                source.groupBy(self._bucket(num_buckets)).count().collect()
            )
            source = self._make_room(source, sum(counts_by_bucket.values()))
            if self.buckets > num_buckets:
                num_buckets = self.buckets
                counts_by_bucket = dict(
                    source.groupBy(self._bucket(num_buckets)).count().collect()
                )
            existing_df = self.read(counts_by_bucket)
            unaffected_count = (
                self.recall("row_count", 0) - existing_df.count()
                if 0 < len(counts_by_bucket) < num_buckets
                else 0
            )
            self.replace_partitions(
                combine(existing_df, source, keys), counts_by_bucket, **metadata
            )
        # The row count only determines when the next split happens, so failing before it is saved is harmless.
        if counts_by_bucket:
            self.remember(row_count=max(unaffected_count, 0) + self._last_write["rows"])

    def _require_own(self, keys: Sequence[str]) -> None:
        if not set(self.keys) <= set(keys):
            raise ValueError(
                f"{self.path} is laid out by {self.keys}, so rows cannot be matched by {keys}"
            )

    def _make_room(self, rows: DataFrame, count: int) -> DataFrame:
        """Split enough buckets to fit ``count`` more rows. Return ``rows``, materialised if data is rewritten."""
        num_buckets = self.buckets
        num_required = -(-(self.recall("row_count", 0) + count) // self.rows_per_bucket)
        if num_required <= num_buckets:
            return rows
        if self.exists():
            # Materialise first, since the input may read from buckets that are about to be rewritten.
            rows = materialise(rows)
            new_buckets = range(num_buckets, num_required)
            modulus = 1 << num_buckets.bit_length()
            buckets_to_split = {
                bucket % (modulus if bucket % modulus < num_buckets else modulus // 2)
                for bucket in new_buckets
            }
            rebucketed_df = self.read(buckets_to_split).withColumn(
                KEY_BUCKET, self._bucket(num_required)
            )
            self.replace_partitions(
                rebucketed_df, {*buckets_to_split, *new_buckets}, buckets=num_required
            )
        else:
            self.remember(buckets=num_required)
        return rows

    def _crowded(self, buckets: Collection[int]) -> list[int]:
        """Return the given buckets that need compaction, counting appends by the write ID in Spark's file names."""
        matches = (
            re.search(r"=(\d+)/part-\d+-([^/]{36})[^/]*$", file)
            for file in self.read(buckets).inputFiles()
        )
        writes_per_bucket = Counter(
            int(bucket) for bucket, _ in {match.groups() for match in matches if match}
        )
        return [
            bucket
            for bucket, count in writes_per_bucket.items()
            if count > MOST_APPENDS
        ]

    def _bucket(self, buckets: int) -> Column:
        modulus = 1 << buckets.bit_length()
        bucket_id = pmod(xxhash64(*self._typed_keys()), lit(modulus)).cast("int")
        return when(bucket_id < buckets, bucket_id).otherwise(bucket_id - modulus // 2)

    def _typed_keys(self) -> list[Column]:
        return [col(name).cast(self.schema[name].dataType) for name in self.keys]

    def _literal(self, name: str, hex_value: str) -> str:
        return f"CAST(CAST(X'{hex_value}' AS STRING) AS {self.schema[name].dataType.simpleString()})"

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if KEY_BUCKET not in rows.columns:
            rows = rows.withColumn(KEY_BUCKET, self._bucket(self.buckets))
        return super()._laid_out(rows).sortWithinPartitions(KEY_BUCKET, *self.keys)

    def _write(self, rows: DataFrame, folder: str, **options: Any) -> None:
        # Parquet builds ten candidate Bloom filters and keeps the smallest adequate one, so small files stay small.
        options["parquet.bloom.filter.adaptive.enabled"] = True
        for name in self.keys:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.candidates.number#{name}"] = 10
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count("*").alias("rows"),
            collect_set(KEY_BUCKET).alias("buckets"),
        )
        super()._write(observed_df, folder, **options)
        self._last_write = observation.get


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``, preserving the original columns and their order."""
    return rows.join(keys, keys.columns, "left_semi").select(rows["*"])


def _hex_encode_key(value: Column) -> Column:
    """Hex-encode a key's string form so that quoting, calendar and time zone conversions cannot alter it."""
    return F.hex(value.cast("string"))
