"""Datasets that loads and streams write incrementally in numbered batches.

A batch is a Parquet directory that becomes visible only once its commit marker exists. An interrupted write leaves
the previous state readable, replays are idempotent, and a batch does not need to rewrite the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT_MARKER = f"{_COMMIT_MARKER}_SNAPSHOT"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


class BatchLog:
    """An append-only dataset: the union of its committed batches, starting from the latest snapshot."""

    def __init__(self, lake: Lake, dataset: str, schema: str) -> None:
        self.lake = lake
        self.dataset = dataset
        self.schema = schema

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the ids of the batches that make up the dataset prior to batch ``before``, in ascending order."""
        batch_ids = (
            int(folder.removeprefix("batch="))
            for folder in self.lake.folders(self.dataset)
        )
        committed = []
        # Iterate newest first to avoid checking directories older than the latest snapshot.
        for batch_id in sorted(
            (candidate for candidate in batch_ids if candidate < before), reverse=True
        ):
            if self.lake.exists(f"{self.dataset}/batch={batch_id}/{_SNAPSHOT_MARKER}"):
                return [batch_id, *reversed(committed)]
            if self.lake.exists(f"{self.dataset}/batch={batch_id}/{_COMMIT_MARKER}"):
                committed.append(batch_id)
        return committed[::-1]

    def has(self, batch_id: int) -> bool:
        return bool(
            self.lake.glob(f"{self.dataset}/batch={batch_id}/{_COMMIT_MARKER}*")
        )

    def commit(self, batch_id: int, df: DataFrame, snapshot: bool = False) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows.

        A ``snapshot`` supersedes all earlier batches, which are no longer read.
        """
        batch_dir = f"{self.dataset}/batch={batch_id}"
        if self.has(batch_id):
            return self.lake.read(batch_dir, self.schema)
        stored_df = self.lake.replace(batch_dir, df.to(StructType.fromDDL(self.schema)))
        self.lake.mark(
            f"{batch_dir}/{_SNAPSHOT_MARKER if snapshot else _COMMIT_MARKER}"
        )
        return stored_df

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the committed batches with ids below ``before``, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        root = self.lake.path(self.dataset)
        batch_dirs = [f"{root}/batch={batch_id}" for batch_id in self.batches(before)]
        if not batch_dirs:
            return create_local_dataframe(self.lake.spark, [], schema)
        return (
            self.lake.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*batch_dirs)
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Each batch stores its upserts and deletes; the latest wins.

    After ``most_batches`` batches, the next write compacts the table into a snapshot, bounding read amplification.
    """

    def __init__(
        self,
        lake: Lake,
        dataset: str,
        schema: str,
        key: Sequence[str],
        most_batches: int = 20,
    ) -> None:
        self.key = list(key)
        self.most_batches = most_batches
        self._changes = BatchLog(lake, dataset, f"{schema}, deleted boolean")

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def check_order(self, batch_id: int) -> None:
        """Reject a new batch id below the latest one, since existing rows would take precedence over its updates."""
        latest_id = max(self._changes.batches(), default=batch_id)
        if batch_id < latest_id and not self.has(batch_id):
            raise ValueError(
                f"{self._changes.dataset} has batch {latest_id}, so a new batch needs a number above that."
            )

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert rows by key, and delete those for which ``deleted`` is true."""
        self.check_order(batch_id)
        changes = df.withColumn("deleted", lit(False) if deleted is None else deleted)
        if len(self._changes.batches(batch_id)) < self.most_batches:
            self._changes.commit(batch_id, changes)
        else:
            history = union_by_name(
                [
                    self._changes.read(batch_id),
                    changes.withColumn("batch", lit(batch_id)),
                ]
            )
            snapshot_df = self._newest(history, self.most_batches + 1)
            self._changes.commit(
                batch_id, snapshot_df.withColumn("deleted", lit(False)), snapshot=True
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._newest(self._changes.read(), len(self._changes.batches()))

    def matching(
        self, lookup_keys: DataFrame, before: int, recent: Column | None = None
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` in the table state prior to batch ``before``.

        ``lookup_keys`` holds some or all of the key columns. Only matching rows are deduplicated. ``recent`` is an
        extra predicate that lets the scan skip old files; an update or delete must never turn it from true to false.
        """
        stored_df = self._changes.read(before).where(
            lit(True) if recent is None else recent
        )
        changes = lookup_join(
            stored_df, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )
        return self._newest(changes, len(self._changes.batches(before)))

    def _newest(self, changes: DataFrame, batch_count: int) -> DataFrame:
        if batch_count > 1:
            # A key has at most one row per batch, so the window partitions stay small.
            rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            changes = changes.withColumn("age", rank).where("age = 1").drop("age")
        return changes.where(~col("deleted")).drop("deleted", "batch")


class Bookmarks:
    """Stores one timestamp per batch, encoded in the name of an empty marker file so that writes are atomic."""

    def __init__(self, lake: Lake, folder: str) -> None:
        self.lake = lake
        self.folder = folder

    def record(self, batch_id: int, timestamp: datetime) -> None:
        self.lake.mark(
            f"{self.folder}/{batch_id}_{(timestamp - _EPOCH) // MICROSECOND}"
        )

    def read(self) -> dict[int, datetime]:
        name_parts = (
            marker.rpartition("/")[2].split("_")
            for marker in self.lake.glob(f"{self.folder}/[0-9]*")
        )
        return {
            int(batch_id): _EPOCH + int(microseconds) * MICROSECOND
            for batch_id, microseconds in name_parts
        }
