"""List and move files on any file system that Spark can access.

These helpers only handle file names, sizes, header lines and small metadata files. Rows are read by Spark tasks.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    unix_millis,
    url_decode,
)

# Maximum number of concurrent file system calls.
PARALLEL_CALLS = 16


@dataclass(frozen=True, order=True)
class ListedFile:
    """Metadata for a listed file. Files sort by ``name``, the path relative to ``folder``."""

    name: str
    folder: str
    size: int
    modified_ms: int

    @property
    def path(self) -> str:
        return posixpath.join(self.folder, self.name)


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


@lru_cache(maxsize=256)
def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = locate(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = locate(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children in arbitrary order, or nothing if it doesn't exist."""
    fs, path = locate(spark, folder)
    if fs.exists(path):
        yield from (status.getPath().getName() for status in fs.listStatus(path))


def list_files(
    spark: SparkSession,
    location: str,
    suffix: str | tuple[str, ...] = "",
    subfolder: str = "",
) -> list[ListedFile]:
    """Recursively list the files under ``location`` or its ``subfolder``, sorted by name.

    ``location`` may also be a single file. Spark performs the listing, distributing it across tasks when there
    are many folders, and skips names that start with a dot or an underscore.
    """
    fs, root = locate(spark, posixpath.join(location, subfolder))
    if not fs.exists(root):
        return []
    is_file = not subfolder and not fs.getFileStatus(root).isDirectory()
    folder = qualify_path(spark, root.getParent().toString() if is_file else location)
    files_df = spark.read.load(
        _escape_glob(root.toString()), "binaryFile", recursiveFileLookup=True
    )
    file_stats = files_df.select(
        "_metadata.file_path", "length", unix_millis("modificationTime")
    ).collect()
    prefix_length = len(re.sub(r"\A[^/]*(//[^/]*)?", "", folder).rstrip("/")) + 1

    def relativise(uri: str) -> str:
        return unquote(urlsplit(uri).path)[prefix_length:]

    # Empty files appear in inputFiles() but produce no rows.
    files = dict.fromkeys(map(relativise, files_df.inputFiles()), (0, 0)) | {
        relativise(uri): stats for uri, *stats in file_stats
    }
    return sorted(
        ListedFile(name, folder, *stats)
        for name, stats in files.items()
        if name.endswith(suffix)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def get_reader_paths(files: Iterable[ListedFile]) -> list[str]:
    """Return the file paths, escaped so that a Spark reader doesn't interpret them as glob patterns."""
    return [_escape_glob(file.path) for file in files]


def relative_file_name(uri: Column, folder: str) -> Column:
    """Convert a ``_metadata.file_path`` URI to a path relative to ``folder``, matching ``ListedFile.name``."""

    def strip_scheme(location: Column) -> Column:
        return regexp_replace(location, r"\A[A-Za-z][\w+.-]*:(//[^/]*)?", "")

    path = strip_scheme(url_decode(replace(uri, lit("+"), lit("%2B"))))
    return substr(path, length(strip_scheme(lit(folder.rstrip("/")))) + 2)


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not already exist."""
    (fs, source), (_, target) = locate(spark, location), locate(spark, destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {location} to {destination}")


def move_files(spark: SparkSession, files: Iterable[ListedFile], folder: str) -> None:
    """Move files into ``folder`` in parallel, preserving relative paths. Name collisions get a numeric suffix."""
    targets = {posixpath.join(folder, file.name): file for file in files}

    def move_to(target: str) -> None:
        stem, extension = posixpath.splitext(target)
        fallbacks = (
            name
            for number in count(1)
            if (name := f"{stem}~{number}{extension}") not in targets
        )
        move(
            spark,
            targets[target].path,
            next(
                name for name in chain([target], fallbacks) if not exists(spark, name)
            ),
        )

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        list(pool.map(move_to, targets))


def read_first_line(spark: SparkSession, location: str) -> str:
    """Read the first line of a UTF-8 file, stripping any byte order mark."""
    (fs, path), java_io = locate(spark, location), spark._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small config or marker file as text."""
    fs, path = locate(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, text: str) -> None:
    """Write a small config or marker file, overwriting any existing one."""
    fs, path = locate(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
