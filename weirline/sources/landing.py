"""Landing folders whose incoming files are archived after processing."""

import json
import logging
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import SparkSession

from weirline.sources.files import (
    ListedFile,
    exists,
    list_files,
    move_files,
    qualify_path,
    read_text_file,
    write_note,
)

log = logging.getLogger(__name__)


class LandingFolder:
    """Lists and archives the files under ``folder``, optionally restricted to the subfolder ``part``.

    Archiving is not atomic, so a manifest of the files is written first. If a run fails partway through,
    the next one finishes archiving the remaining files instead of treating them as a new delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: str,
        *,
        part: str = "",
        suffix: str | tuple[str, ...] = ".csv",
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.archive_folder = qualify_path(spark, archive)
        self.prefix = f"{part}/" if part else ""
        self.suffix = suffix
        if f"{self.archive_folder}/{self.prefix}".startswith(
            f"{self.folder}/{self.prefix}"
        ):
            raise ValueError(
                f"The archive {archive} lies inside {folder}, so its files would be read again"
            )

    @property
    def _note(self) -> str:
        return f"{self.archive_folder}/{self.prefix}_archiving.json"

    def waiting_files(self) -> list[ListedFile]:
        """Finish any interrupted archiving and return the unprocessed files, sorted by name."""
        files = list_files(self.spark, self.folder, self.suffix, self.prefix)
        manifest = (
            read_text_file(self.spark, self._note)
            if exists(self.spark, self._note)
            else ""
        )
        processed = {ListedFile(*fields) for fields in json.loads(manifest or "[]")}
        if processed:
            self.archive([file for file in files if file in processed])
        return [file for file in files if file not in processed]

    def archive(self, files: Sequence[ListedFile]) -> None:
        """Move processed files to the archive, preserving their relative paths."""
        write_note(
            self.spark, self._note, json.dumps([astuple(file) for file in files])
        )
        move_files(self.spark, files, self.archive_folder)
        write_note(self.spark, self._note, "[]")
        log.info("Archived %d files in %s", len(files), self.archive_folder)
