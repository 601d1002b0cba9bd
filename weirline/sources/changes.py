"""Change data feeds: the inserts and updates from each merge into a keyed table, for downstream consumers.

Changes are written first, under the next merge number. The table then commits that number atomically with the
new rows, and readers only see changes up to the committed number. A failed merge therefore exposes nothing and a
retry overwrites its partial output, while replaying a committed merge detects no changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, struct, when

from weirline.operators.merge import all_not_null, replace_by_key
from weirline.sources.keyed import KeyedTable
from weirline.sources.scratch import materialise, scratch_scope
from weirline.sources.tables import MergeFunction, ParquetTable

INSERT, UPDATE = "insert", "update"


class ChangeFeed:
    """The change data feed of a table, stored alongside it in ``<table>_changes``.

    Each row has the key, ``change_type``, ``changed_columns`` (the ``compared`` columns that differ, or null for
    an insert), ``load_no`` and ``merge_no``. For each column in ``shown``, it also has the new value
    and the old value as ``previous_<name>``. Comparisons are null-safe.
    """

    def __init__(
        self, table: KeyedTable, compared: Sequence[str], shown: Sequence[str] = ()
    ):
        self.table = table
        self.compared = list(compared)
        self.shown = list(shown)
        column_types = {
            field.name: field.dataType.simpleString() for field in table.schema
        }
        columns = [f"{name} {column_types[name]}" for name in table.keys]
        columns += ["change_type string", "changed_columns array<string>"]
        columns += [
            f"{prefix}{name} {column_types[name]}"
            for name in shown
            for prefix in ("", "previous_")
        ]
        schema = ", ".join([*columns, "load_no int", "merge_no int"])
        self._stored = ParquetTable(
            table.spark, f"{table.path}_changes", schema, partition_by="merge_no"
        )

    @property
    def position(self) -> int:
        """The last committed merge number. Consumers store it as the offset for their next read."""
        return self.table.recall("feed_position", 0)

    def read(self, after: int = 0) -> DataFrame:
        """Read the changes committed after the given position."""
        return self._stored.read(range(after + 1, self.position + 1))

    @scratch_scope()
    def merge(
        self,
        source: DataFrame,
        load_no: int,
        combine: MergeFunction = replace_by_key,
        *,
        unchanged_too: bool = False,
        keys_from: DataFrame | None = None,
        is_whole: bool = False,
    ) -> None:
        """Merge a source with one row per key, and publish the resulting changes.

        Unless ``unchanged_too`` is set, rows that change no compared column are skipped to avoid rewriting their
        buckets. Rows with a null key column are merged but not published to the feed.

        Looking up existing rows recomputes the source, unless ``keys_from`` provides a cheaper DataFrame with
        at least its keys. Set ``is_whole`` to skip the lookup when the source covers nearly all existing keys.
        """
        keys = self.table.keys
        next_position = self.position + 1
        if is_whole or not self.table.exists():
            existing = self.table.read()
        else:
            existing = self.table.find(source if keys_from is None else keys_from)
        preimage = existing.select(
            *keys,
            struct(*dict.fromkeys([*self.compared, *self.shown])).alias("_before"),
        )
        is_new = col("_before").isNull()
        has_key = all_not_null(keys)
        changed_column_exprs = [
            when(~col(name).eqNullSafe(col("_before")[name]), name)
            for name in self.compared
        ]
        diff = source.join(preimage, keys, "left").select(
            *source.columns,
            when(is_new, INSERT).otherwise(UPDATE).alias("change_type"),
            when(~is_new, array_compact(array(*changed_column_exprs))).alias(
                "changed_columns"
            ),
            *[col("_before")[name].alias(f"previous_{name}") for name in self.shown],
        )
        is_change = col("changed_columns").isNull() | (size("changed_columns") > 0)
        diff = materialise(diff if unchanged_too else diff.where(is_change))
        audit_columns = {"load_no": lit(load_no), "merge_no": lit(next_position)}
        self._stored.replace_partitions(
            diff.where(has_key & is_change).withColumns(audit_columns), [next_position]
        )
        self.table.merge(
            diff.select(*source.columns), keys, combine, feed_position=next_position
        )
