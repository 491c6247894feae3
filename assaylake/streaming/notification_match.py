"""Match the upload stream to the notification stream to find files that did not trigger a run in time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from assaylake.functions.object_keys import in_landing
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.notifications import extract_valid_records
from assaylake.session import cached
from assaylake.sources.batches import MICROSECOND, KeyedTable
from assaylake.sources.lake import Lake
from assaylake.streaming.event_log import EventLog
from assaylake.streaming.runner import build_batch_writer

NOTIFICATION_WINDOW = timedelta(minutes=15)

_EVENT_SCHEMA = "upload_id bigint, object_key string, at timestamp, message_id bigint, record_index int"
_UPLOAD_SCHEMA = "upload_id bigint, object_key string, landed_at timestamp"


def count_notifications_after_uploads(events: DataFrame) -> DataFrame:
    """For each key and upload time ``at``, count the notifications that follow within ``NOTIFICATION_WINDOW``.

    Avoids a many-to-many join, since one key may have many uploads and notifications. Time is bucketed into slots
    as long as the allowed delay. An upload matches notifications at or after its offset in the same slot, and at
    or before that offset in the next slot. Both counts are computed as running totals.
    """
    slot_micros = NOTIFICATION_WINDOW // MICROSECOND
    is_notification = isnull("upload_id")
    per_timestamp = events.groupBy("object_key", "at").agg(
        bool_or(~is_notification).alias("uploaded"),
        count_if(is_notification).alias("sent"),
        F.max(when(is_notification, col("batch"))).alias("batch"),
    )
    offset = pmod(unix_micros("at"), lit(slot_micros))
    bucketed = per_timestamp.withColumn(
        "slots_ahead", explode(lit([0, 1]))
    ).withColumns(
        {
            "offset": offset,
            "slot": unix_micros("at") - offset - col("slots_ahead") * slot_micros,
        }
    )
    slot_window = Window.partitionBy("object_key", "slot")
    windows = {0: slot_window.orderBy(desc("offset")), 1: slot_window.orderBy("offset")}

    def aggregate_over_slots(
        agg_func: Callable[[Column], Column], column_name: str
    ) -> list[Column]:
        notification_value = when(col("sent") > 0, col(column_name))
        return [
            agg_func(when(col("slots_ahead") == slots_ahead, notification_value)).over(
                window
            )
            for slots_ahead, window in windows.items()
        ]

    matched = bucketed.withColumns(
        {
            "notices": sum(map(zeroifnull, aggregate_over_slots(F.sum, "sent"))),
            "first_notice_at": least(*aggregate_over_slots(F.min, "at")),
            "last_notice_batch": greatest(*aggregate_over_slots(F.max, "batch")),
        }
    )
    uploads = matched.where("uploaded AND slots_ahead = 0")
    return uploads.select(
        "object_key", "at", "notices", "first_notice_at", "last_notice_batch"
    )


class NotificationMatch:
    """Maintains each upload's on-time notification count, and tracks uploads with none for resubmission.

    Either stream may run ahead: an upload counts as missed until a matching notification arrives.
    """

    NAME = "notification_match"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self._events = EventLog(lake, self.NAME, _EVENT_SCHEMA, "at")
        match_schema = f"{_UPLOAD_SCHEMA}, notices bigint, first_notice_at timestamp, missed boolean"
        self._matches = KeyedTable(
            lake, "live/upload_notices", match_schema, key=["upload_id"]
        )
        self._missed = KeyedTable(
            lake, "live/missed_uploads", _UPLOAD_SCHEMA, key=["upload_id"]
        )

    def writers(
        self, uploads: DataFrame, messages: DataFrame
    ) -> list[DataStreamWriter]:
        landing_uploads = uploads.where(in_landing(col("object_key")))
        upload_events = landing_uploads.select(
            "upload_id", "object_key", col("landed_at").alias("at")
        )
        records = extract_valid_records(messages)
        notification_events = records.select(
            "message_id", "record_index", "object_key", col("sent_at").alias("at")
        )
        return [
            build_batch_writer(
                self.lake,
                self.NAME,
                union_by_name([upload_events, notification_events]),
                self.apply,
            )
        ]

    def apply(self, events: DataFrame, batch_id: int) -> None:
        new_events = self._events.add(batch_id, events)
        keys = new_events.select("object_key").distinct()
        related_events = lookup_join(
            self._events.around(new_events, days=1), keys, ["object_key"], "left_semi"
        )
        uploads = lookup_join(
            related_events.where(isnotnull("upload_id")),
            count_notifications_after_uploads(related_events),
            ["object_key", "at"],
        )
        changed_uploads = uploads.where(
            greatest("batch", "last_notice_batch") == batch_id
        )
        with cached(
            changed_uploads.withColumns(
                {"landed_at": col("at"), "missed": col("notices") == 0}
            )
        ) as matches:
            self._matches.upsert(batch_id, matches)
            is_missed = col("missed")
            self._missed.upsert(
                batch_id,
                matches.where(is_missed | (col("batch") < batch_id)),
                deleted=~is_missed,
            )

    def read(self) -> DataFrame:
        return self._matches.read()

    def missed(self) -> DataFrame:
        return self._missed.read()
