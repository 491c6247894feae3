"""Data lake storage: Snappy-compressed Parquet datasets addressed by their path relative to the lake root."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake.session import configure, new_scratch_path

# Object keys are limited to 1,024 bytes. The landing prefix is longer than the bronze one, so any uploaded name fits.
_MAX_OBJECT_NAME_BYTES = 1024


@dataclass(frozen=True)
class Run:
    """A single execution of a job. All data it appends is tagged with its id and start time."""

    job_name: str
    id: str
    started_at: datetime

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w.+-]*", self.id):
            raise ValueError(
                f"A run id names a folder, so it may hold only letters, digits and _.+-: {self.id!r}"
            )

    @classmethod
    def start(cls, job_name: str, run_id: str | None = None) -> Run:
        """Start a run at the current time. Passing an existing ``run_id`` reruns it instead of adding a new run."""
        now = datetime.now(timezone.utc)
        return cls(job_name, run_id or now.strftime("RUN-%Y%m%d-%H%M%S-%f"), now)


class Lake:
    """A data lake on any file system that Spark can access. Dataset names are paths such as ``silver/customer``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = (
            self._files.makeQualified(self._hadoop_path(root)).toString().rstrip("/")
        )
        # File systems limit the length of each path component; object stores limit only the full key.
        self.longest_name_bytes = (
            255 if self.root.startswith(("file:", "hdfs:")) else _MAX_OBJECT_NAME_BYTES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Lake]:
        """Yield a new scratch lake for a job's intermediate tables, and delete it on exit."""
        workspace = cls(spark, new_scratch_path(spark, "workspace"))
        try:
            yield workspace
        finally:
            workspace._files.delete(workspace._hadoop_path(workspace.root), True)

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path(relative_path)))

    def is_written(self, dataset: str) -> bool:
        """Return whether a dataset has output files. An interrupted write leaves a directory without any."""
        return self.exists(f"{dataset}/_SUCCESS") or bool(
            self.glob(f"{dataset}/[!_.]*")
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted root-relative paths that match a Hadoop glob. Intended for directories and markers."""
        matches = self._files.globStatus(self._hadoop_path(self.path(pattern))) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.root}/")
            for match in matches
        )

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the entries directly under ``folder`` whose base names match a Hadoop glob, including hidden ones."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._files.listStatus(
            self._hadoop_path(self.path(folder)), glob_filter
        )
        return [f"{folder}/{entry.getPath().getName()}" for entry in entries]

    def folders(self, parent: str) -> list[str]:
        """Return the sorted names of the non-hidden directories directly under ``parent``."""
        entries = (
            self._files.listStatus(self._hadoop_path(self.path(parent)))
            if self.exists(parent)
            else []
        )
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._hadoop_path(self.path(relative_path)))

    def read(self, dataset: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a dataset, failing if it does not exist. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(dataset))

    def replace(
        self, dataset: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire dataset, even if ``df`` is empty, and read it back."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(dataset), "overwrite", list(partition_by) or None, "snappy"
        )
        return self.read(dataset, df.schema)

    def replace_partitions(
        self, dataset: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite or add the partitions present in ``df``, leaving all other partitions untouched."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(dataset), "overwrite", list(partition_by), "snappy")

    def replace_months(
        self, dataset: str, df: DataFrame, emptied: Sequence[date] = ()
    ) -> None:
        """Overwrite the ``month`` partitions present in ``df`` and truncate those listed in ``emptied``.

        Large partitions are rebalanced across multiple tasks and files.
        """
        self.replace_partitions(dataset, df.hint("rebalance", "month"), ["month"])
        for month in emptied:
            self.replace(
                f"{dataset}/month={month.isoformat()}", df.drop("month").limit(0)
            )

    def append(self, dataset: str, df: DataFrame) -> None:
        df.write.parquet(self.path(dataset), "append", compression="snappy")

    def append_for_run(self, dataset: str, df: DataFrame, run: Run) -> DataFrame:
        """Write a run's rows to its own ``run_id`` partition, so that reruns are idempotent."""
        return self.replace(f"{dataset}/run_id={run.id}", df)

    def append_new(self, dataset: str, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the dataset."""
        if self.exists(dataset):
            df = df.join(self.read(dataset, df.schema), list(key), "left_anti").select(
                df.columns
            )
        self.append(dataset, df)
