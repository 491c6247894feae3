"""Streaming jobs that ingest files as they land, triggered by uploads or their storage notifications."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from assaylake.entities import ENTITIES
from assaylake.functions.object_keys import in_landing
from assaylake.operators.admission import UPLOAD_KEY, get_latest_uploads
from assaylake.operators.joins import (
    lookup_join,
    filter_by_covering_ranges,
    union_by_name,
)
from assaylake.operators.notifications import extract_valid_records
from assaylake.plans.admission import landing_to_bronze, read_admission_log
from assaylake.plans.catalog import register_gold
from assaylake.plans.gold import gold_dataset
from assaylake.plans.refresh import FILE_COUNT_SCHEMA, get_lake_status, landing_to_gold
from assaylake.plans.silver import silver_dataset
from assaylake.sources.batches import BatchLog, KeyedTable
from assaylake.sources.lake import Lake
from assaylake.sources.landing import describe_notified_files
from assaylake.sources.literal import create_local_dataframe
from assaylake.streaming.event_log import EventLog
from assaylake.streaming.runner import create_batch_run, build_batch_writer


class ArrivalRefresh:
    """Ingests each batch of uploads, then refreshes silver and gold. Batches run serially, so refreshes never overlap.

    A new file can replace an old one or remove a published key, so each refresh reads all of bronze.
    """

    NAME = "arrival_refresh"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._file_counts = BatchLog(
            lake, f"state/{self.NAME}_files", FILE_COUNT_SCHEMA
        )

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        return [build_batch_writer(self.lake, self.NAME, uploads, self.apply)]

    def apply(self, uploads: DataFrame, batch_id: int) -> None:
        result = landing_to_gold(
            self.lake, create_batch_run(self.NAME, batch_id), uploads
        )
        counts = create_local_dataframe(
            self.lake.spark, result.bronze_files.items(), FILE_COUNT_SCHEMA
        )
        self._file_counts.commit(batch_id, counts.coalesce(1), snapshot=True)

    def status(self) -> DataFrame:
        """Return ``get_lake_status`` after the last batch, reusing the bronze file counts from its refresh."""
        return get_lake_status(
            self.lake,
            (
                self._file_counts.read().drop("batch")
                if self._file_counts.batches()
                else None
            ),
        )


class NotifiedRefresh:
    """Ingests each landing file named in a notification, then refreshes silver and all gold tables.

    Unlike a folder watch, this detects empty files, hidden files and every re-upload under an existing name. The
    gold tables are registered after each batch, in ``database`` if given, otherwise as views in the lake's session.
    """

    NAME = "notified_refresh"

    def __init__(self, lake: Lake, database: str | None = None) -> None:
        self.lake = lake
        self.database = database

    def writers(self, messages: DataFrame) -> list[DataStreamWriter]:
        return [
            build_batch_writer(
                self.lake,
                self.NAME,
                extract_valid_records(messages).select("object_key"),
                self.apply,
            )
        ]

    def apply(self, notifications: DataFrame, batch_id: int) -> None:
        landing_to_gold(
            self.lake,
            create_batch_run(self.NAME, batch_id),
            describe_notified_files(self.lake, notifications),
            star_schema=True,
        )
        register_gold(self.lake, self.database)

    def status(self) -> DataFrame:
        """Return per-entity counts of keys last ``accepted`` or ``rejected``, and of silver and gold rows."""
        admission_log = read_admission_log(self.lake).where(
            col("run_id").startswith(self.NAME)
        )
        latest_results = admission_log.groupBy("entity", "object_key").agg(
            max_by("valid", "run_id").alias("valid")
        )
        labeled_dfs = [
            latest_results.select(
                "entity",
                when(col("valid"), "accepted").otherwise("rejected").alias("kind"),
            )
        ]
        for entity in ENTITIES:
            for kind, dataset in [
                ("silver_count", silver_dataset(entity)),
                ("gold_count", gold_dataset(entity)),
            ]:
                if self.lake.exists(dataset):
                    labels = lit(entity.name).alias("entity"), lit(kind).alias("kind")
                    labeled_dfs.append(
                        self.lake.read(dataset, entity.schema).select(*labels)
                    )
        pivoted = (
            union_by_name(labeled_dfs)
            .groupBy("entity")
            .pivot("kind", ["accepted", "rejected", "silver_count", "gold_count"])
        )
        all_entities = create_local_dataframe(
            self.lake.spark, [(entity.name,) for entity in ENTITIES], "entity string"
        )
        return all_entities.join(pivoted.count(), "entity", "left").fillna(0)


class NotifiedAdmission:
    """Runs admission on the latest upload of each notified object and maintains one outcome per object key."""

    NAME = "notified_admission"

    def __init__(self, lake: Lake, read_store: Callable[[], DataFrame]) -> None:
        """``read_store`` returns the uploads in the object store at the time it is called."""
        self.lake = lake
        self.read_store = read_store
        notification_schema = (
            "message_id bigint, record_index int, object_key string, sent_at timestamp"
        )
        self._notices = EventLog(lake, self.NAME, notification_schema, "sent_at")
        outcome_schema = "object_key string, outcome string, upload_id bigint, destination string, notices bigint"
        self._outcomes = KeyedTable(
            lake, "live/announced_objects", outcome_schema, key=["object_key"]
        )

    def writers(self, messages: DataFrame) -> list[DataStreamWriter]:
        notifications = extract_valid_records(messages).select(
            "message_id", "record_index", "object_key", "sent_at"
        )
        return [build_batch_writer(self.lake, self.NAME, notifications, self.apply)]

    def apply(self, notifications: DataFrame, batch_id: int) -> None:
        new_counts = (
            self._notices.add(batch_id, notifications)
            .groupBy("object_key")
            .agg(count("*").alias("notices"))
        )
        keys = new_counts.select("object_key")
        with Lake.temporary(self.lake.spark) as temp_lake:
            admission_results = landing_to_bronze(
                self.lake,
                create_batch_run(self.NAME, batch_id),
                self._current_uploads(keys, temp_lake),
            )
        combined_counts = union_by_name(
            [new_counts, self._outcomes.matching(keys, before=batch_id)]
        )
        totals = combined_counts.groupBy("object_key").agg(
            F.sum("notices").alias("notices")
        )
        outcome = (
            when(~in_landing(col("object_key")), "skipped")
            .when(isnull("upload_id"), "missing")
            .when(col("valid"), "accepted")
            .otherwise("rejected")
        )
        self._outcomes.upsert(
            batch_id,
            totals.join(admission_results, "object_key", "left").withColumn(
                "outcome", outcome
            ),
        )

    def _current_uploads(self, keys: DataFrame, temp_lake: Lake) -> DataFrame:
        """Return the latest upload for each key.

        Uploads are identified from metadata first, so content is read only from the relevant parts of the store.
        """
        uploads = self.read_store()
        versions = lookup_join(
            uploads.drop("content"), keys, ["object_key"], "left_semi"
        )
        latest_versions = temp_lake.replace(
            "current", get_latest_uploads(versions, per="object_key")
        )
        candidates = filter_by_covering_ranges(
            uploads, latest_versions, "upload_id", cluster=to_date("landed_at")
        )
        return candidates.join(latest_versions, UPLOAD_KEY, "left_semi")

    def read(self) -> DataFrame:
        return self._outcomes.read()
