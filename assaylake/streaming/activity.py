"""Streaming event-time aggregations of transaction activity: hourly totals, sessions and velocity alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from assaylake.entities import TRANSACTION
from assaylake.functions.money import MONEY, MONEY_TOTAL, money, money_sum
from assaylake.operators.gold import clean_rows, filter_completed
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import filter_valid_rows, cast_to_schema
from assaylake.sources.batches import KeyedTable
from assaylake.sources.lake import Lake
from assaylake.streaming.event_log import EventLog
from assaylake.streaming.runner import build_batch_writer

SESSION_GAP_SECONDS = 30 * 60
BURST_TRANSACTIONS = 5


def _clean_timestamped_transactions(raw_df: DataFrame) -> DataFrame:
    valid_df = filter_valid_rows(cast_to_schema(raw_df, TRANSACTION), TRANSACTION)
    return clean_rows(valid_df.where(isnotnull("updated_at")), TRANSACTION)


class HourlyTotals:
    """Maintains the count, sum and maximum of deduplicated, completed transactions per hour and currency."""

    NAME = "hourly_totals"
    _HOUR = ("window_start", "currency")

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        event_schema = f"transaction_id string, updated_at timestamp, currency string, amount {MONEY}"
        self._events = EventLog(lake, self.NAME, event_schema, "updated_at")
        metrics_schema = (
            f"transactions bigint, amount {MONEY_TOTAL}, largest_amount {MONEY}"
        )
        schema = f"window_start timestamp, currency string, {metrics_schema}"
        self._totals = KeyedTable(lake, "live/hourly_totals", schema, self._HOUR)

    def writers(self, raw_df: DataFrame) -> list[DataStreamWriter]:
        amount = money("amount").alias("amount")
        events = filter_completed(_clean_timestamped_transactions(raw_df)).select(
            "transaction_id", "updated_at", "currency", amount
        )
        return [build_batch_writer(self.lake, self.NAME, events, self.apply)]

    def apply(self, events: DataFrame, batch_id: int) -> None:
        increments = self._events.add(batch_id, events).select(
            date_trunc("hour", "updated_at").alias("window_start"),
            "currency",
            lit(1).alias("transactions"),
            "amount",
            col("amount").alias("largest_amount"),
        )
        totals = (
            union_by_name(
                [
                    increments,
                    self._totals.matching(
                        increments.select(*self._HOUR), before=batch_id
                    ),
                ]
            )
            .groupBy(*self._HOUR)
            .agg(
                F.sum("transactions").alias("transactions"),
                money_sum("amount").alias("amount"),
                F.max("largest_amount").alias("largest_amount"),
            )
        )
        self._totals.upsert(batch_id, totals)

    def read(self) -> DataFrame:
        return self._totals.read()


class AccountSessions:
    """Sessionizes each account's transactions, starting a new session after a gap of more than 30 minutes.

    A late row may extend an existing session or merge two sessions. Rows are pre-aggregated into half-hour buckets,
    which cannot contain such a gap, so each account adds at most 48 rows per day to its window partition.
    """

    NAME = "account_sessions"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        metrics_schema = "session_end timestamp, row_count bigint, failed_count bigint"
        schema = f"account_id string, session_start timestamp, {metrics_schema}"
        self._sessions = KeyedTable(
            lake, "live/account_sessions", schema, key=["account_id", "session_start"]
        )

    def writers(self, raw_df: DataFrame) -> list[DataStreamWriter]:
        events = _clean_timestamped_transactions(raw_df).select(
            "account_id", "updated_at", "status"
        )
        return [build_batch_writer(self.lake, self.NAME, events, self.apply)]

    def apply(self, events: DataFrame, batch_id: int) -> None:
        half_hour = floor(unix_seconds("updated_at") / SESSION_GAP_SECONDS).alias(
            "half_hour"
        )
        incoming = events.groupBy("account_id", half_hour).agg(
            F.min("updated_at").alias("session_start"),
            F.max("updated_at").alias("session_end"),
            count("*").alias("row_count"),
            count_if(col("status") == "FAILED").alias("failed_count"),
        )
        cutoff = events.agg(
            F.min("updated_at") - timedelta(seconds=SESSION_GAP_SECONDS)
        ).scalar()
        existing = self._sessions.matching(
            events.select("account_id"), batch_id, recent=col("session_end") >= cutoff
        )
        intervals = union_by_name(
            [
                existing.withColumn("is_new", lit(False)),
                incoming.withColumn("is_new", lit(True)),
            ]
        )
        self._sessions.upsert(
            batch_id, _merge_sessions(intervals), deleted=~col("opens")
        )

    def read(self) -> DataFrame:
        return self._sessions.read()


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals into sessions and return the changes for sessions that contain a new interval.

    A session's first interval is flagged ``opens`` and holds its totals. Its other stored intervals must be deleted.
    """
    account_window = Window.partitionBy("account_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("session_start") - unix_seconds(previous_end)
    flagged = intervals.withColumn(
        "opens", coalesce(gap_seconds > SESSION_GAP_SECONDS, lit(True))
    )
    session_window = Window.partitionBy("account_id", "session")
    with_totals = flagged.withColumn(
        "session", count_if("opens").over(account_window)
    ).withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "row_count": F.sum("row_count").over(session_window),
            "failed_count": F.sum("failed_count").over(session_window),
            "changed": bool_or("is_new").over(session_window),
        }
    )
    return with_totals.where("changed AND (opens OR NOT is_new)")


class VelocityAlerts:
    """Maintains one alert per account and one-hour sliding window with five or more distinct transactions."""

    NAME = "velocity_alerts"

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        event_schema = "account_id string, transaction_id string, updated_at timestamp"
        self._events = EventLog(lake, self.NAME, event_schema, "updated_at")
        metrics_schema = (
            "transactions bigint, first_seen timestamp, last_seen timestamp"
        )
        schema = f"account_id string, window_start timestamp, {metrics_schema}"
        self._alerts = KeyedTable(
            lake, "live/velocity_alerts", schema, key=["account_id", "window_start"]
        )

    def writers(self, raw_df: DataFrame) -> list[DataStreamWriter]:
        events = _clean_timestamped_transactions(raw_df).select(
            "account_id", "transaction_id", "updated_at"
        )
        return [build_batch_writer(self.lake, self.NAME, events, self.apply)]

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Recompute each window that received a new event, since distinct counts are not additive."""
        nearby_events = self._events.around(self._events.add(batch_id, events), days=1)
        sliding_window = window("updated_at", "1 hour", "15 minutes")
        windowed_events = _filter_burst_candidates(nearby_events).withColumn(
            "window_start", sliding_window["start"]
        )
        window_stats = windowed_events.groupBy("account_id", "window_start").agg(
            count_distinct("transaction_id").alias("transactions"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
            F.max("batch").alias("last_batch"),
        )
        bursts = window_stats.where(col("transactions") >= BURST_TRANSACTIONS)
        self._alerts.upsert(batch_id, bursts.where(col("last_batch") == batch_id))

    def read(self) -> DataFrame:
        return self._alerts.read()


def _filter_burst_candidates(events: DataFrame) -> DataFrame:
    """Keep only events that could be part of a burst, to avoid expanding the rest into four windows each.

    A one-hour sliding window overlaps at most two clock hours, so one of them must contain at least half of a burst.
    """
    bucketed_events = events.withColumn(
        "hour", floor(unix_seconds("updated_at") / 3600)
    )
    busy_hours = (
        bucketed_events.groupBy("account_id", "hour")
        .count()
        .where(col("count") * 2 >= BURST_TRANSACTIONS)
    )
    candidate_hours = busy_hours.select(
        "account_id", explode(sequence(col("hour") - 1, col("hour") + 1)).alias("hour")
    )
    return lookup_join(
        bucketed_events, candidate_hours.distinct(), ["account_id", "hour"], "left_semi"
    )
