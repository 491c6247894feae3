"""Tests comparing streaming jobs with batch SQL, using out-of-order input, a restart and a replayed micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from assaylake.entities import ACCOUNT, TRANSACTION
from assaylake.plans.gold import read_gold
from assaylake.plans.layers import Layers
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.refresh import get_lake_status
from assaylake.plans.silver import read_audit
from assaylake.sources.tables import InputStreams, InputTables
from assaylake.sql_definitions import build_sql
from assaylake.streaming.activity import AccountSessions, HourlyTotals, VelocityAlerts
from assaylake.streaming.arrivals import ArrivalRefresh, NotifiedAdmission
from assaylake.streaming.notification_match import NotificationMatch
from assaylake.streaming.runner import run_streams
from assaylake.streaming.validation import QualityMonitor, StreamingUpsert
from tests.builders import read_files
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_table,
    connect,
    connect_to_landed,
)


@pytest.fixture
def replay(spark, awkward, root, tmp_path) -> Callable:
    """Return a function that splits the named tables into random parts and streams them to a job one at a time."""

    def delete_latest_commits() -> None:
        """Simulate a crash between the job's writes and Spark's checkpoint commit."""
        for commits_dir in root.glob("state/streams/*/commits"):
            latest_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(latest_batch_id),
                commits_dir / f".{latest_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def write_input_part(name: str, part: int, num_parts: int) -> None:
        table = pq.read_table(awkward / f"{name}.parquet")
        shuffled_indices = Random(name).sample(range(len(table)), len(table))
        input_dir: Path = tmp_path / "input" / f"{name}.parquet"
        input_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[part::num_parts]), input_dir / f"{part}.parquet"
        )

    def run_with_restart(
        tables: Sequence[str],
        build_writers: Callable[[InputStreams], list],
        parts: int = 3,
    ) -> None:
        streams = InputStreams(spark, str(tmp_path / "input"), files_per_batch=1)
        for name in tables:
            write_input_part(name, 0, parts)
        run_streams(build_writers(streams))
        delete_latest_commits()
        for name in tables:
            for part in range(1, parts):
                write_input_part(name, part, parts)
        run_streams(build_writers(streams))

    return run_with_restart


def count_invalid_rows(spark, data_dir, entity) -> int:
    layers = Layers(spark, str(data_dir))
    return layers.bronze(entity).count() - layers.sound(entity).count()


@pytest.mark.parametrize(
    "job_class, name",
    [
        (HourlyTotals, "stream_hourly_totals"),
        (AccountSessions, "stream_account_sessions"),
        (VelocityAlerts, "stream_velocity_alerts"),
    ],
)
def test_activity_results_are_independent_of_arrival_order(
    lake, awkward, replay, job_class, name
):
    replay(
        ["bronze_transaction"],
        lambda streams: job_class(lake).writers(streams.bronze(TRANSACTION)),
    )
    assert_matches_sql(job_class(lake).read(), awkward, build_sql(name))


def test_quality_monitor_counts_and_quarantines_each_row_once(
    spark, lake, awkward, replay
):
    replay(
        ["bronze_transaction"],
        lambda streams: QualityMonitor(lake).writers(streams.bronze(TRANSACTION)),
    )
    assert_matches_sql(
        QualityMonitor(lake).read(), awkward, build_sql("stream_quality_monitor")
    )
    assert read_quarantine(lake, TRANSACTION).count() == count_invalid_rows(
        spark, awkward, TRANSACTION
    )


def test_upsert_ignores_stale_account_versions(spark, lake, awkward, replay):
    replay(
        ["bronze_account"],
        lambda streams: StreamingUpsert(lake, ACCOUNT).writers(streams.bronze(ACCOUNT)),
    )
    assert_matches_sql(
        StreamingUpsert(lake, ACCOUNT).read(),
        awkward,
        build_sql("stream_account_upsert"),
    )
    assert read_quarantine(lake, ACCOUNT).count() == count_invalid_rows(
        spark, awkward, ACCOUNT
    )


def test_uploads_and_notifications_match_regardless_of_arrival_order(
    lake, awkward, replay
):
    job = NotificationMatch(lake)
    replay(
        ["landing_files", "arrival_events"],
        lambda streams: job.writers(streams.uploads(), streams.messages()),
    )
    assert_matches_sql(job.read(), awkward, build_sql("stream_notification_match"))
    assert_same_rows(
        job.missed(), job.read().where("missed").select(job.missed().columns)
    )


def test_notified_admission_routes_files_and_counts_each_notification_once(
    spark, lake, root, awkward, replay
):
    job = NotifiedAdmission(lake, InputTables(spark, str(awkward)).uploads)
    replay(["arrival_events"], lambda streams: job.writers(streams.messages()))
    assert_matches_sql(job.read(), awkward, build_sql("event_driven_admission"))
    with connect(awkward) as duckdb:
        expected_files = duckdb.sql(
            f"""SELECT destination, first(content ORDER BY landed_at DESC, upload_id DESC)
                FROM ({build_sql("event_driven_admission")}) JOIN landing_files USING (upload_id)
                WHERE outcome = 'accepted' GROUP BY destination"""
        )
        assert read_files(root, "bronze") == dict(expected_files.fetchall())


def test_micro_batch_refresh_matches_full_load(lake, awkward, replay):
    replay(
        ["landing_files"],
        lambda streams: ArrivalRefresh(lake).writers(streams.uploads()),
        parts=2,
    )
    with connect_to_landed(awkward) as duckdb:
        expected_facts = duckdb.sql(build_sql("fact_transaction"))
        assert_same_table(
            read_gold(lake, TRANSACTION).toArrow(), expected_facts.to_arrow_table()
        )
        expected_status = duckdb.sql(
            f"""SELECT entity, bronze_files, audit.* EXCLUDE (entity),
                       CASE WHEN entity IN ('customer', 'transaction') THEN silver_count END AS gold_count
                FROM ({build_sql("audit_counts")}) audit
                JOIN (SELECT entity, count(*) FILTER (passes) AS bronze_files
                      FROM ({build_sql("schema_contract_check")}) GROUP BY entity) USING (entity)"""
        )
        assert_same_table(
            get_lake_status(lake).toArrow(), expected_status.to_arrow_table()
        )
    assert read_audit(lake).count() == 2 * 5
