"""Keyed merge-on-read tables: updates are appended on write and resolved on read."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from weirline.sources.catalog import Schema, as_struct, create_empty_df
from weirline.sources.files import list_names, move
from weirline.sources.scratch import ScratchFolder

# The number of directories merged into one at each compaction level.
FAN_IN = 16


class UpdateTable:
    """Parquet directories ``updates-<first>-<last>``, each holding the resolved updates for that range of appends.

    ``resolve`` reduces updates to a minimal equivalent set. It must be insensitive to order and duplicates,
    so that an append can be replayed. An append reads no existing data unless it triggers a compaction,
    and a row is rewritten once for every sixteenfold growth of the table. A directory whose range is
    covered by another is no longer read and may be expired. A table supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema)
        self.resolve = resolve

    def updates(self) -> DataFrame:
        """Return the stored updates, possibly several per key. Filters are pushed down to the scan."""
        return self._scan(self._live_spans())

    def read(self) -> DataFrame:
        """Return the current table state with all updates applied."""
        return self.resolve(self.updates())

    def append(self, updates_df: DataFrame) -> None:
        """Append updates atomically."""
        spans = self._live_spans()
        append_count = (spans[-1].stop if spans else 0) + 1
        self._write(updates_df, range(append_count - 1, append_count))
        block_size = 1
        while append_count % (block_size * FAN_IN) == 0:
            block_size *= FAN_IN
        if block_size > 1:
            compaction_span = range(append_count - block_size, append_count)
            self._write(
                self._scan(
                    [
                        span
                        for span in self._live_spans()
                        if span.start in compaction_span
                    ]
                ),
                compaction_span,
            )

    def _live_spans(self) -> list[range]:
        matches = (
            re.fullmatch(r"updates-(\d+)-(\d+)", name)
            for name in list_names(self.spark, self.path)
        )
        spans = [range(int(match[1]), int(match[2]) + 1) for match in matches if match]
        live_spans = []
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            if not live_spans or span.stop > live_spans[-1].stop:
                live_spans.append(span)
        return live_spans

    def _folder(self, span: range) -> str:
        return f"{self.path}/updates-{span[0]}-{span[-1]}"

    def _scan(self, spans: Sequence[range]) -> DataFrame:
        if not spans:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, spans))

    def _write(self, updates_df: DataFrame, span: range) -> None:
        staging_dir = ScratchFolder(self.spark, self.path, "_unfinished")
        self.resolve(updates_df).select(*self.schema.names).write.parquet(
            staging_dir.path
        )
        move(self.spark, staging_dir.path, self._folder(span))
