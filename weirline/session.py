"""Spark session setup, and helpers for jobs that run multiple actions."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import lru_cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streams and repeated loads exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs pass explicit file paths, and by default Spark would launch one listing task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Recording a Python call site for every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "weirline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, which ``settings`` may override."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once, so it does not need to be installed on them."""
    with _distribution_lock:
        _add_library_archive(spark.sparkContext)


@lru_cache(maxsize=1)
def _add_library_archive(context: SparkContext) -> None:
    package_path = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_path.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_path.name}-sources.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module_path in sorted(package_path.rglob("*.py")):
                archive.writestr(
                    str(module_path.relative_to(package_path.parent)),
                    module_path.read_bytes(),
                )
        context.addPyFile(str(archive_path))


@contextmanager
def overriding(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
