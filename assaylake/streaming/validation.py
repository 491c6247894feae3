"""Row-level validation for streams. Duplicate keys are not checked here because that requires the full table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, to_date
from pyspark.sql.streaming import DataStreamWriter

from assaylake.entities import TRANSACTION, Entity
from assaylake.loads.upsert import CurrentTable
from assaylake.operators.validation import (
    BUSINESS_RULE,
    NULL,
    first_failure_reason,
    filter_valid_rows,
    cast_to_schema,
)
from assaylake.sources.batches import KeyedTable
from assaylake.sources.lake import Lake
from assaylake.streaming.runner import build_aggregate_writer, build_quarantine_writer

LATE_AFTER_DAYS = 7


class QualityMonitor:
    """Maintains daily counts of incomplete, rule-violating, valid and late transactions; quarantines invalid rows."""

    NAME = "quality_monitor"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        count_fields = ", ".join(
            f"{metric}_rows bigint"
            for metric in ("source", "null", "rule", "sound", "late")
        )
        schema = f"landing_date date, {count_fields}"
        self._counts = KeyedTable(
            lake, "live/transaction_quality", schema, key=["landing_date"]
        )

    def writers(self, raw_df: DataFrame) -> list[DataStreamWriter]:
        typed_df = cast_to_schema(raw_df, TRANSACTION)
        failure_reason = col("fault")
        flagged_df = typed_df.withColumns(
            {
                "landing_date": to_date("landed_at"),
                "fault": first_failure_reason(TRANSACTION),
            }
        )
        is_late = datediff("landing_date", "transaction_date") > LATE_AFTER_DAYS
        counts_df = flagged_df.groupBy("landing_date").agg(
            count("*").alias("source_rows"),
            count_if(failure_reason == NULL).alias("null_rows"),
            count_if(failure_reason == BUSINESS_RULE).alias("rule_rows"),
            count_if(failure_reason.isNull()).alias("sound_rows"),
            count_if(failure_reason.isNull() & is_late).alias("late_rows"),
        )
        return [
            build_aggregate_writer(self.lake, self.NAME, counts_df, self._counts),
            build_quarantine_writer(self.lake, self.NAME, TRANSACTION, typed_df),
        ]

    def read(self) -> DataFrame:
        return self._counts.read()


class StreamingUpsert:
    """Upserts a stream of record versions into an entity's current-state table."""

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.lake = lake
        self.entity = entity
        self._current = CurrentTable(lake, entity)

    def writers(self, raw_df: DataFrame) -> list[DataStreamWriter]:
        name = f"{self.entity.name}_upsert"
        typed_df = cast_to_schema(raw_df, self.entity)
        latest_df = self._current.latest(filter_valid_rows(typed_df, self.entity))
        return [
            build_aggregate_writer(self.lake, name, latest_df, self._current.table),
            build_quarantine_writer(self.lake, name, self.entity, typed_df),
        ]

    def read(self) -> DataFrame:
        return self._current.read()
