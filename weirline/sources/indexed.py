"""Date-partitioned tables whose rows can move between partitions, with a secondary index from key to date.

When a row's date changes, a merge must delete it from its old partition. The index identifies that partition, so
the merge reads only the affected ones. The index is append-only, with one entry per new key or date change, and
the entry from the latest merge takes precedence.

Index entries are written after their merge. The merge records its partitions as ``unindexed`` in the same commit
as its rows. After a failure in between, lookups scan those partitions directly and the next merge indexes them first.
"""

import posixpath
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    max_by,
)
from pyspark.sql.types import LongType, StructField, StructType

from weirline.operators.merge import replace_by_key
from weirline.session import cached
from weirline.sources.catalog import Schema
from weirline.sources.keyed import KeyedTable, Keys, filter_by_keys
from weirline.sources.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_scope,
)
from weirline.sources.tables import (
    MergeFunction,
    ParquetTable,
    serialise_partition_values,
)

# Index entries are append-only and just a few bytes each.
ENTRIES_PER_BUCKET = 10_000_000
_MERGE_NO = "_merge_no"


class IndexedTable(ParquetTable):
    """A table with one row per key, partitioned by the date column ``partition_by``. The index is built if missing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        *,
        partition_by: str,
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        self.keys = list(keys)
        self._place = [*keys, partition_by]
        parent, name = posixpath.split(self.path)
        index_schema = StructType(
            [
                *(self.schema[name] for name in self._place),
                StructField(_MERGE_NO, LongType()),
            ]
        )
        index_path = posixpath.join(parent, f"_{name}.index", "dates")
        self.index = KeyedTable(
            spark, index_path, index_schema, keys, ENTRIES_PER_BUCKET, fewest_buckets=1
        )

    def find(self, lookup_keys: Keys) -> DataFrame:
        """Return the rows matching ``lookup_keys``, using the index to prune partitions."""
        keys_df = materialise(self.index.key_table(lookup_keys))
        unindexed = self._unindexed()
        dates = (
            None
            if unindexed is None
            else {
                *serialise_partition_values(self.partitions_of(self._places(keys_df))),
                *unindexed,
            }
        )
        return filter_by_keys(self.read(dates), keys_df)

    def append(self, df: DataFrame) -> None:
        """Add rows with new keys, using an upsert so that the index is updated."""
        self.upsert(df, self.keys)

    @scratch_scope()
    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        combine: MergeFunction = replace_by_key,
        **metadata: Any,
    ) -> None:
        """Write ``combine(existing rows, source, keys)``, reading only the source keys' old and new partitions."""
        if set(keys) != set(self.keys):
            raise ValueError(
                f"{self.path} is indexed by {self.keys}, so rows cannot be matched by {keys}"
            )
        if not metadata and not self.exists():
            self.remember(unindexed=None)
            super().append(combine(self.read(), source, keys))
            self._catch_up()
            return
        self._catch_up()
        with cached(source):
            indexed_df = self._places(source).withColumn("_is_stored", lit(True))
            combined_df = indexed_df.union(source.select(*self._place, lit(False)))
            entries_df, metrics = materialise_with_metrics(
                combined_df.groupBy(*self._place).agg(
                    (~bool_or("_is_stored")).alias("_is_new")
                ),
                new=count_if("_is_new"),
                dates=collect_set(array(col(self.partition_by).cast("string"))),
            )
            dates = [day for (day,) in metrics["dates"]]
            merged_df = combine(self.read(dates), source, keys)
            self.replace_partitions(
                merged_df,
                dates,
                merges=self.recall("merges", 0) + 1,
                unindexed=dates,
                **metadata,
            )
        # The merge may keep an existing row over the source row, so index only the (key, date) pairs actually written.
        current_df = self.read(dates).select(*self._place)
        candidates_df = entries_df.where("_is_new")
        join_conditions = [current_df[key] == candidates_df[key] for key in self.keys]
        join_conditions.append(
            current_df[self.partition_by].eqNullSafe(candidates_df[self.partition_by])
        )
        self._enter(
            current_df.join(candidates_df, join_conditions, "left_semi"), metrics["new"]
        )

    def _places(self, keys_df: DataFrame) -> DataFrame:
        latest_partition = max_by(self.partition_by, _MERGE_NO).alias(self.partition_by)
        return self.index.find(keys_df).groupBy(*self.keys).agg(latest_partition)

    def _unindexed(self) -> list[str | None] | None:
        """Return the partitions whose keys may be missing from the index, or ``None`` for all partitions."""
        return self.recall("unindexed") if self.exists() else []

    def _catch_up(self) -> None:
        if (dates := self._unindexed()) != []:
            entries_df = self.read(dates).select(*self._place)
            self._enter(entries_df, entries_df.count())

    def _enter(self, entries_df: DataFrame, estimated_count: int) -> None:
        if estimated_count:
            self.index.append(
                entries_df.withColumn(_MERGE_NO, lit(self.recall("merges", 0))),
                estimated_count,
            )
        self.remember(unindexed=[])
