"""Parquet tables that support appends and merges by key.

A merge never overwrites the files it is reading. It writes the new partitions to a staging directory next to
the table, writes a commit record, and only then swaps them in by renaming. If it fails before the commit, the table
is unchanged. If it fails after, ``read`` returns the staged rows and the next write completes the swap.

This module never deletes stored data. Replaced partitions move to ``_<table>.replaced``, which is never read:
retain them for as long as you need to be able to roll back a load. A table supports one writer at a time.
"""

import posixpath
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from weirline.operators.merge import (
    keep_latest,
    find_new_rows,
    replace_by_key,
    require_unique,
)
from weirline.session import cached
from weirline.sources.catalog import Schema, as_struct, create_empty_df
from weirline.sources.files import exists, list_names, locate, move
from weirline.sources.notes import DurableJsonStore
from weirline.sources.scratch import ScratchFolder, materialise

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Up to this many partitions are read directly by path, to avoid listing the whole table.
_PARTITION_FOLDER_THRESHOLD = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The metadata key that describes the table's last swap. All other keys are caller-defined properties.
_SWAP = "_swap"


def isin_null_safe(value: Column, choices: Collection[Any]) -> Column:
    """Check whether a date or integer is in ``choices``, treating null as a value. The result is never null.

    The choices are passed as strings because early dates do not convert correctly from Python to literals. Spark
    casts them to the column's type, so the filter is still pushed down to the Parquet scan.
    """
    is_match = value.isNotNull() & value.isin(
        [str(choice) for choice in choices if choice is not None]
    )
    return is_match | value.isNull() if None in choices else is_match


class ParquetTable:
    """A Parquet directory with a declared schema, optionally partitioned by one date or integer column.

    Merges assume that a key always belongs to the same partition. For keys that can move, see ``IndexedTable``.

    Each task sorts everything it writes. Use the ``lane`` expression to split large partitions across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        partition_by: str | None = None,
        lane: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema)
        self.partition_by = partition_by
        self._lanes = {} if lane is None else {"_lane": lane}
        parent, name = posixpath.split(self.path)
        self._staging = posixpath.join(parent, f"_{name}.staging")
        self._note = DurableJsonStore(spark, f"{self._staging}/note")
        self._replaced = posixpath.join(parent, f"_{name}.replaced")

    @property
    def columns(self) -> list[str]:
        """The column names used for reads and writes."""
        return self.schema.names

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_files() or self._pending() is not None

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. The result is empty if the table was never written."""
        df = self._stored(partitions)
        pending_swap = self._pending()
        if pending_swap and (unswapped_partitions := self._not_swapped(pending_swap)):
            staged_df = self._scan(f"{self._staging}/{pending_swap['rows']}")
            if self.partition_by is None:
                return staged_df
            df = df.where(~self._lies_in(unswapped_partitions.values())).union(
                staged_df
            )
        return df if partitions is None else df.where(self._lies_in(partitions))

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        if self._pending():
            # The input may depend on staged files that are about to be moved.
            rows = materialise(rows)
            self._finish_stopped_swap()
        self._write(self._laid_out(rows), self.path)

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not in the table yet, without rewriting existing data."""
        self.append(find_new_rows(self.read(), rows, keys))

    def upsert(
        self, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        """Upsert by key, keeping the source row or, given ``order``, the greatest of the existing and new rows.

        Without ``order`` there is no tiebreaker between source rows, so duplicate source keys raise an error.
        """
        if order:
            self.merge(source, keys, partial(keep_latest, order=order))
            return
        with cached(source):
            require_unique(source, keys)
            self.merge(source, keys)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        combine: MergeFunction = replace_by_key,
        **properties: Any,
    ) -> None:
        """Write ``combine(existing rows, source, keys)``, rewriting only the affected partitions.

        ``properties`` are committed atomically with the new rows and can then be read with ``recall``.
        """
        if not properties and not self.exists():
            self.append(combine(self.read(), source, keys))
            return
        with cached(source):
            if self.partition_by is None:
                self._replace(combine(self.read(), source, keys), (), properties)
            else:
                affected_partitions = self.partitions_of(source)
                self.replace_partitions(
                    combine(self.read(affected_partitions), source, keys),
                    affected_partitions,
                    **properties,
                )

    def last_partition(self) -> str | None:
        """Return the latest partition date from the directory listing, without reading any rows."""
        self._finish_stopped_swap()
        values = [name.partition("=")[2] for name in list_names(self.spark, self.path)]
        return max((value for value in values if value[:1].isdigit()), default=None)

    def recall(self, name: str, default: Any = None) -> Any:
        """Return a table property, or ``default`` if it is not set."""
        return self._note.read().get(name, default)

    def remember(self, **properties: Any) -> None:
        """Store small table properties, such as a count or the last processed batch."""
        self._finish_stopped_swap()
        self._note.update(properties)

    def partitions_of(self, rows: DataFrame) -> set[Any]:
        """Return the distinct partition values in ``rows``."""
        return {
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        }

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Any], **properties: Any
    ) -> None:
        """Overwrite the given partitions with ``rows`` and store ``properties`` in the same commit.

        The rows may be read from this table. A property given as an aggregate column is computed over them during
        the write, and is left unchanged if ``partitions`` is empty.
        """
        if partitions:
            self._replace(rows, partitions, properties)
        elif literals := {
            name: value
            for name, value in properties.items()
            if not isinstance(value, Column)
        }:
            self.remember(**literals)

    def _replace(
        self, rows: DataFrame, partitions: Collection[Any], properties: dict[str, Any]
    ) -> None:
        staging_dir = ScratchFolder(self.spark, self._staging, "rows")
        rows = self._laid_out(rows)
        observation = Observation()
        metrics = [
            value.alias(name)
            for name, value in properties.items()
            if isinstance(value, Column)
        ]
        self._write(
            rows.observe(observation, *metrics) if metrics else rows, staging_dir.path
        )
        properties = properties | observation.get if metrics else properties
        pending_swap = {
            "rows": staging_dir.name,
            "partitions": serialise_partition_values(partitions),
        }
        # A partition with no remaining rows must also be replaced, by an empty directory.
        for folder in self._folders(pending_swap):
            fs, path = locate(self.spark, staging_dir.path + folder)
            fs.mkdirs(path)
        self._finish_stopped_swap()
        self._note.update({**properties, _SWAP: pending_swap})
        self._swap_in(pending_swap)
        staging_dir.remove()

    def _lies_in(self, partitions: Collection[Any]) -> Column:
        """Like ``isin_null_safe`` on the partition column, but as one SQL expression to scale to many values."""
        name = f"`{self.partition_by}`"
        values = ", ".join(f"'{value}'" for value in partitions if value is not None)
        predicate = (
            f"{name} IS NOT NULL AND {name} IN ({values})" if values else "false"
        )
        return expr(
            f"{predicate} OR {name} IS NULL" if None in partitions else predicate
        )

    def _folder(self, value: Any) -> str:
        return f"/{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _folders(self, pending_swap: dict[str, Any]) -> dict[str, str | None]:
        """Map each relative partition path in a swap to its value. The path is empty for an unpartitioned table."""
        if self.partition_by is None and pending_swap["rows"]:
            return {"": None}
        return {self._folder(value): value for value in pending_swap["partitions"]}

    def _not_swapped(self, pending_swap: dict[str, Any]) -> dict[str, str | None]:
        staged_path = f"{self._staging}/{pending_swap['rows']}"
        return {
            name: value
            for name, value in self._folders(pending_swap).items()
            if exists(self.spark, staged_path + name)
        }

    def _finish_stopped_swap(self) -> None:
        if pending_swap := self._pending():
            self._swap_in(pending_swap)
            self._note.update({_SWAP: None})

    def _swap_in(self, pending_swap: dict[str, Any]) -> None:
        for folder in self._not_swapped(pending_swap):
            if exists(self.spark, self.path + folder):
                move(
                    self.spark,
                    self.path + folder,
                    f"{self._replaced}/{pending_swap['rows']}{folder}",
                )
            move(
                self.spark,
                f"{self._staging}/{pending_swap['rows']}{folder}",
                self.path + folder,
            )

    def _pending(self) -> dict[str, Any] | None:
        """Return the last swap if it is incomplete. A swap's final step is to remove its staging directory."""
        swap = self.recall(_SWAP)
        return (
            swap
            if swap and exists(self.spark, f"{self._staging}/{swap['rows']}")
            else None
        )

    def _has_files(self) -> bool:
        return any(
            not name.startswith((".", "_"))
            for name in list_names(self.spark, self.path)
        )

    def _stored(self, partitions: Collection[Any] | None) -> DataFrame:
        if partitions is None or len(partitions) > _PARTITION_FOLDER_THRESHOLD:
            folders = [""] if self._has_files() else []
        else:
            folders = [
                folder
                for folder in map(self._folder, partitions)
                if exists(self.spark, self.path + folder)
            ]
        return (
            self._scan(self.path, folders)
            if folders
            else create_empty_df(self.spark, self.schema)
        )

    def _scan(self, root: str, folders: Sequence[str] = ("",)) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*[root + folder for folder in folders]).selectExpr(
            *self._typed_columns()
        )

    def _write(self, rows: DataFrame, folder: str, **options: Any) -> None:
        rows.write.options(**options).parquet(
            folder, mode="append", partitionBy=self.partition_by
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
        partition_cols = [self.partition_by] if self.partition_by else []
        typed_df = rows.selectExpr(*self._typed_columns()).withColumns(self._lanes)
        return typed_df.hint("rebalance", *partition_cols, *self._lanes).drop(
            *self._lanes
        )

    def _typed_columns(self) -> list[str]:
        return [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        ]


def serialise_partition_values(partitions: Collection[Any]) -> list[str | None]:
    """Serialise partition values so they can be stored as a table property and passed back to ``read``."""
    return [None if value is None else str(value) for value in partitions]
