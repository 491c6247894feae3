"""Current-state tables that keep the latest version of each id instead of rejecting all versions as duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim

from assaylake.entities import Entity
from assaylake.operators.gold import clean_rows
from assaylake.operators.joins import union_by_name
from assaylake.operators.validation import (
    filter_valid_rows,
    cast_to_schema,
    filter_invalid_rows,
)
from assaylake.operators.versions import get_latest_versions
from assaylake.plans.quarantine import quarantine_once
from assaylake.session import run_in_parallel
from assaylake.sources.batches import KeyedTable
from assaylake.sources.lake import Lake, Run


class CurrentTable:
    """The ``current/<entity>`` table, holding the latest valid version and version count of each trimmed id.

    Rows are stored as delivered and cleaned on read, because the original values break ties between versions.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        schema = f"id string, {entity.schema}, landed_at timestamp, versions bigint"
        self.table = KeyedTable(lake, f"current/{entity.name}", schema, key=["id"])

    def _id(self) -> Column:
        (key_column,) = self.entity.key
        return trim(key_column).alias("id")

    def latest(self, valid_df: DataFrame, weight: Column | None = None) -> DataFrame:
        """Deduplicate valid rows to the latest version per id, in the table's schema. Also supports streaming input."""
        return get_latest_versions(
            valid_df, self.entity, by=[self._id()], weight=weight
        ).select(self._id(), "*")

    def merge(self, batch_id: int, raw_df: DataFrame) -> None:
        """Upsert raw rows: insert new ids, update existing ones and quarantine invalid rows.

        Merging the same batch again is a no-op. A new batch with an id below the latest one is rejected.
        """
        self.table.check_order(batch_id)
        typed_df = cast_to_schema(raw_df, self.entity)
        run = Run.start("upsert", f"UPSERT-{batch_id:06d}")
        incoming_df = filter_valid_rows(typed_df, self.entity).withColumn(
            "versions", lit(1)
        )
        existing_df = self.table.matching(raw_df.select(self._id()), before=batch_id)
        writes = [
            partial(
                self.table.upsert,
                batch_id,
                self.latest(
                    union_by_name([existing_df, incoming_df]), weight=col("versions")
                ),
            ),
            partial(
                quarantine_once,
                self.lake,
                run,
                self.entity,
                filter_invalid_rows(typed_df, self.entity),
            ),
        ]
        run_in_parallel(self.lake.spark, writes)

    def read(self) -> DataFrame:
        return clean_rows(self.table.read(), self.entity).select(
            *self.entity.columns, "versions"
        )
