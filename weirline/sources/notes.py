"""Crash-safe storage for small JSON state, updated in a single write."""

import json
from typing import Any

from pyspark.sql import SparkSession

from weirline.sources.files import exists, read_text_file, write_note


class DurableJsonStore:
    """A JSON object written alternately to two files, so an interrupted write leaves the previous copy intact.

    The valid copy with the higher version is the current one. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, stem: str):
        self.spark = spark
        self._copies = [f"{stem}-even.json", f"{stem}-odd.json"]

    def read(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if nothing has been written."""
        return self._latest()[1]

    def update(self, members: dict[str, Any]) -> None:
        """Atomically set the given members, leaving all others unchanged."""
        version, state = self._latest()
        write_note(
            self.spark,
            self._copies[(version + 1) % 2],
            json.dumps([version + 1, state | members]),
        )

    def _latest(self) -> tuple[int, dict[str, Any]]:
        return max(map(self._copy, self._copies), key=lambda copy: copy[0])

    def _copy(self, location: str) -> tuple[int, dict[str, Any]]:
        text = (
            read_text_file(self.spark, location) if exists(self.spark, location) else ""
        )
        try:
            version, state = json.loads(text)
        except json.JSONDecodeError:
            return 0, {}
        return version, state
