"""Binary file I/O for Spark tasks, on any file system that Arrow supports.

A task may run twice or fail partway through. Each attempt therefore writes to a new random file name,
and a file only becomes part of a dataset once it is listed in a manifest committed by Spark.
"""

import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from weirline.session import get_shuffle_partitions


def _resolve(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if urlparse(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            os.path.join(folder.removeprefix("file:"), name)
        )
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return filesystem, posixpath.join(path, name)


def unique_file_name(stem: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid4().hex}{suffix}"


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, path = _resolve(folder, name)
    parent, basename = posixpath.split(path)
    temp_path = f"{parent}/.{basename}.part"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    filesystem.move(temp_path, path)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(folder, name)
    return filesystem.open_input_file(path)


def spread(files_df: DataFrame) -> DataFrame:
    """Repartition a file list evenly. Spark would otherwise process such a small table in a single task."""
    return files_df.repartition(get_shuffle_partitions(files_df.sparkSession))
