"""Shared test fixtures: a local Spark session and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from assaylake.session import CHECKPOINT_DIR, configure, session_builder
from assaylake.sources.lake import Lake, Run
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")

# Disable the optimizing JIT compiler, since short jobs finish before it pays off.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("assaylake-tests")
        # Retry failed tasks, as on a cluster.
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "scratch"))
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> Path:
    """Return the path to the sample dataset with about 26,000 transactions."""
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(samples) -> Path:
    """Return the path to the sample dataset with about 260,000 transactions."""
    return samples / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Return the path to a small edge-case dataset with many ties, nulls, padded values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: table[:0] for name, table in generate_edge_case_tables().items()},
    )


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "the lake"


@pytest.fixture
def lake(spark, root) -> Lake:
    return Lake(spark, str(root))


@pytest.fixture
def run() -> Run:
    return Run.start("test")
