"""Spark session configuration and helpers for scratch storage, materialization, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Source timestamps are in UTC but carry no time zone.
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys (omnibus accounts, placeholder ids) rely on AQE splitting the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, skew join optimization would skip the last join before a cache.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Without this, a duplicate JSON key in one notification record would make the whole message unparseable.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if the session has not already set them.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Use a shuffled hash join when every build-side partition is small at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Caches last for only a few writes, so dictionary encoding is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    # Recording a call site for every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles several hundred generated classes, which the next refresh can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the startup settings. The caller configures the master and resources."""
    return SparkSession.Builder().appName(app_name).config(map=STARTUP_SETTINGS)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset preferred settings to a running session."""
    defaults = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (REQUIRED_SETTINGS | defaults).items():
        spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors.

    If that setting is missing, a local session falls back to a temporary directory. On a cluster it is required.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="assaylake-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    app_id = spark.sparkContext.applicationId
    return f"{base_dir.rstrip('/')}/assaylake-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss and still allows column pruning on later reads. The
    output directory is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, mode="errorifexists")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed.

    Warm the cache with a single action first: actions that start concurrently would each compute the rows.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def started(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently and yield their futures. Waits for all of them on exit."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that short ones do not leave the cluster idle."""
    with started(spark, list(actions)) as futures:
        return [future.result() for future in futures]
