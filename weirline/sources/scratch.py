"""Scratch folders that are shared by all executors and survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from weirline.sources.files import locate


class ScratchFolder:
    """A randomly named folder owned by the current run. These are the only folders that are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, path = locate(self.spark, self.path)
        fs.delete(path, True)


_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_scope")


@cache
def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="weirline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/weirline"
    if sc.master.startswith("local"):
        return _get_local_root()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A location that nothing has used yet, below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset. It then gets a temporary folder.
    """
    folder = ScratchFolder(spark, _get_shared_root(spark), prefix)
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders allocated in a ``with`` block or decorated function when it exits.

    Folders allocated outside a scope are kept, since a returned DataFrame may still read from them.
    """
    folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch folder and read it back.

    Use this for results that are expensive to compute and read more than once. Unlike a cache, the copy
    survives executor loss, and it gives downstream plans size statistics and column pruning.
    """
    return _materialise_to_folder(
        allocate_scratch_folder(rows.sparkSession, "rows"), rows
    )


def materialise_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame and collect small aggregate ``metrics`` in the same job."""
    observation = Observation()
    return (
        materialise(
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            )
        ),
        observation.get,
    )


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch folders."""
    folder = allocate_scratch_folder(spark, "rows")
    with scratch_scope():
        return _materialise_to_folder(folder, compute())


def _materialise_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
