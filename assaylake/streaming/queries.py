"""Streaming job queries. Each streams all available input from a data directory into a new temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.entities import ACCOUNT, TRANSACTION
from assaylake.sources.lake import Lake
from assaylake.sources.tables import InputStreams, InputTables
from assaylake.streaming.activity import AccountSessions, HourlyTotals, VelocityAlerts
from assaylake.streaming.arrivals import ArrivalRefresh, NotifiedAdmission
from assaylake.streaming.notification_match import NotificationMatch
from assaylake.streaming.runner import run_streams
from assaylake.streaming.validation import QualityMonitor, StreamingUpsert


def file_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake for each micro-batch of uploads and return final file, audit and gold row counts per entity."""
    job = ArrivalRefresh(Lake.scratch(spark))
    run_streams(job.writers(InputStreams(spark, data_dir).uploads()))
    return job.status()


def event_driven_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as their notifications arrive and return the outcome for each notified object key."""
    job = NotifiedAdmission(Lake.scratch(spark), InputTables(spark, data_dir).uploads)
    run_streams(job.writers(InputStreams(spark, data_dir).messages()))
    return job.read()


def stream_notification_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upload to the notifications sent within the following 15 minutes."""
    job = NotificationMatch(Lake.scratch(spark))
    streams = InputStreams(spark, data_dir)
    run_streams(job.writers(streams.uploads(), streams.messages()))
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, rule-violating, valid and late transactions per landing date."""
    job = QualityMonitor(Lake.scratch(spark))
    run_streams(job.writers(InputStreams(spark, data_dir).bronze(TRANSACTION)))
    return job.read()


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each account, with its version count."""
    job = StreamingUpsert(Lake.scratch(spark), ACCOUNT)
    run_streams(job.writers(InputStreams(spark, data_dir).bronze(ACCOUNT)))
    return job.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and maximum of completed transactions per hour and currency."""
    job = HourlyTotals(Lake.scratch(spark))
    run_streams(job.writers(InputStreams(spark, data_dir).bronze(TRANSACTION)))
    return job.read()


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's transactions into sessions of continuous activity."""
    job = AccountSessions(Lake.scratch(spark))
    run_streams(job.writers(InputStreams(spark, data_dir).bronze(TRANSACTION)))
    return job.read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's one-hour sliding windows that contain five or more distinct transactions."""
    job = VelocityAlerts(Lake.scratch(spark))
    run_streams(job.writers(InputStreams(spark, data_dir).bronze(TRANSACTION)))
    return job.read()
