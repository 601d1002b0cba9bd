"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.rough import write_dirty_copy
from weirline.operators import ordered
from weirline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local session. It uses a time zone with DST to catch time-zone-dependent results."""
    return build_session(
        "weirline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture
def large_table_paths(spark, monkeypatch):
    """Force the large-table code paths (salted joins and sliced windows) on small tables."""
    monkeypatch.setattr(ordered, "ONE_TASK_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "rough"])
def tables(request) -> str:
    """Parametrise over the smallest dataset and its dirty copy, using the large-table code paths for the copy."""
    if request.param == "rough":
        request.getfixturevalue("large_table_paths")
    return request.getfixturevalue(f"{request.param}_tables")
