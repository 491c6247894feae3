"""Incremental load of newly landed transactions that keeps silver identical to a full rebuild.

Validation is not monotonic: a later row with a duplicate key retracts the published one. Each run therefore
writes its validation results to a journal first. Quarantine and silver are derived only from the journal and the
bookmark is advanced last, so a run can be interrupted at any point and safely retried.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, every, isnotnull, isnull, lit, when

from assaylake.entities import TRANSACTION, Entity
from assaylake.functions.dates import is_in_dates, month_of
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import (
    DUPLICATE,
    NULL,
    REASON_COLUMN,
    classify,
    filter_complete_rows,
    cast_to_schema,
)
from assaylake.plans.quarantine import classified_schema, quarantine
from assaylake.plans.silver import silver_dataset
from assaylake.session import cached, run_in_parallel, materialize
from assaylake.sources.batches import MICROSECOND, BatchLog, Bookmarks
from assaylake.sources.lake import Lake, Run


class IncrementalSilver:
    """An entity's silver table, partitioned by the month of ``date_column`` and loaded incrementally."""

    def __init__(
        self,
        lake: Lake,
        entity: Entity = TRANSACTION,
        date_column: str = "transaction_date",
    ) -> None:
        if date_column not in [field.name for field in entity.required]:
            raise ValueError(
                f"{entity.name}: {date_column} must be a required column, so that every row has a month"
            )
        self.lake = lake
        self.entity = entity
        self.date_column = date_column
        state_dir = f"state/incremental/{entity.name}"
        journal_schema = f"{classified_schema(entity)}, month date, withdrawn boolean"
        self._journal = BatchLog(lake, f"{state_dir}/journal", journal_schema)
        self._planned = Bookmarks(lake, f"{state_dir}/planned")
        self._loaded = Bookmarks(lake, f"{state_dir}/loaded")

    @property
    def bookmark(self) -> datetime | None:
        """The landing time before which all rows have been loaded."""
        return max(self._loaded.read().values(), default=None)

    def load(self, bronze_df: DataFrame, before: datetime | None = None) -> None:
        """Resume any interrupted run, then load rows from the bookmark onward, up to ``before`` if given."""
        planned_runs = self._planned.read()
        for run_number in sorted(planned_runs.keys() - self._loaded.read().keys()):
            self._run(run_number, bronze_df, planned_runs[run_number])
        end_time = before or _just_after_last_landing(self._past_bookmark(bronze_df))
        if end_time and (self.bookmark is None or end_time > self.bookmark):
            self._planned.record(len(planned_runs) + 1, end_time)
            self._run(len(planned_runs) + 1, bronze_df, end_time)

    def changes(self) -> DataFrame:
        """Return the silver rows that each ``run`` changed, with an ``action`` of 'added' or 'withdrawn'."""
        action = when(col("withdrawn"), "withdrawn").otherwise("added").alias("action")
        changes_df = self._journal.read().where(
            col("withdrawn") | isnull(REASON_COLUMN)
        )
        return changes_df.select(
            col("batch").cast("int").alias("run"), action, *self.entity.columns, "month"
        )

    def _past_bookmark(self, bronze_df: DataFrame) -> DataFrame:
        bookmark = self.bookmark
        return bronze_df.where(col("landed_at") >= bookmark) if bookmark else bronze_df

    def _run(self, run_number: int, bronze_df: DataFrame, end_time: datetime) -> None:
        incoming_df = cast_to_schema(
            self._past_bookmark(bronze_df).where(col("landed_at") < end_time),
            self.entity,
        )
        journal_df = self._record_decisions(
            run_number, incoming_df.withColumn("month", month_of(self.date_column))
        )
        run = Run.start("incremental_silver_load", f"LOAD-{run_number:06d}")
        writes = [
            partial(
                quarantine,
                self.lake,
                run,
                self.entity,
                journal_df.where(isnotnull(REASON_COLUMN)),
            ),
            partial(self._rewrite_changed_months, run_number),
        ]
        run_in_parallel(self.lake.spark, writes)
        self._loaded.record(run_number, end_time)

    def _record_decisions(self, run_number: int, incoming_df: DataFrame) -> DataFrame:
        """Journal each incoming row with its validation result, and each silver row retracted as a duplicate.

        The incoming keys are materialized so that Spark knows their size and, when they are few, can look up their
        journal history without a shuffle. Full rows are read only from months that have a retraction.
        """
        key_columns = list(self.entity.key)
        history_df = self._journal.read(before=run_number).where(
            ~col(REASON_COLUMN).eqNullSafe(NULL)
        )
        incoming_keys_df = materialize(
            filter_complete_rows(incoming_df, self.entity)
            .select(key_columns)
            .distinct()
        )
        silver_month = when(every(isnull(REASON_COLUMN)), F.max("month")).alias(
            "silver_month"
        )
        with cached(
            lookup_join(history_df, incoming_keys_df, key_columns, "left_semi")
            .groupBy(key_columns)
            .agg(silver_month)
        ) as seen_keys_df:
            # Safe to collect: at most one value per calendar month.
            months = seen_keys_df.agg(collect_set("silver_month")).first()[0]
            duplicates_df = history_df.where(is_in_dates("month", months)).join(
                seen_keys_df.dropna(), key_columns, "left_semi"
            )
            classified_df = classify(incoming_df, self.entity, seen_keys_df).withColumn(
                "withdrawn", lit(False)
            )
            retracted_df = duplicates_df.withColumns(
                {REASON_COLUMN: lit(DUPLICATE), "withdrawn": lit(True)}
            )
            return self._journal.commit(
                run_number, union_by_name([classified_df, retracted_df])
            )

    def _rewrite_changed_months(self, run_number: int) -> None:
        """Sync silver with the journal, rewriting the whole table if a full validation has since replaced it."""
        dataset = silver_dataset(self.entity)
        is_added = col("action") == "added"
        changes_df = self.changes()

        def get_active_rows(df: DataFrame) -> DataFrame:
            # Materialize the retracted keys so that Spark knows their size and can avoid a shuffle when they are few.
            retracted_keys_df = materialize(
                df.where(~is_added).select(*self.entity.key)
            )
            return (
                df.where(is_added)
                .join(retracted_keys_df, retracted_keys_df.columns, "left_anti")
                .drop("run", "action")
            )

        if run_number == 1 or not self.lake.folders(dataset):
            self.lake.replace(
                dataset,
                get_active_rows(changes_df).hint("rebalance", "month"),
                partition_by=["month"],
            )
            return
        row_delta = when(is_added, 1).otherwise(-1)
        month_stats_df = changes_df.groupBy("month").agg(
            F.sum(row_delta).alias("rows"), F.max("run").alias("run")
        )
        month_counts = dict(
            month_stats_df.where(col("run") == run_number)
            .select("month", "rows")
            .collect()
        )
        empty_months = [
            month for month, row_count in month_counts.items() if row_count == 0
        ]
        self.lake.replace_months(
            dataset,
            get_active_rows(changes_df.where(is_in_dates("month", month_counts))),
            empty_months,
        )


def _just_after_last_landing(bronze_df: DataFrame) -> datetime | None:
    max_landed_at = bronze_df.agg(F.max("landed_at")).first()[0]
    return max_landed_at and max_landed_at.astimezone(timezone.utc) + MICROSECOND
