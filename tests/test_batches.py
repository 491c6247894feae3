"""Tests for datasets written incrementally by batch ID, and for the shared scratch directory."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from assaylake.session import CHECKPOINT_DIR, configure, new_scratch_path
from assaylake.sources.batches import BatchLog, Bookmarks, KeyedTable
from assaylake.sources.literal import create_local_dataframe
from assaylake.streaming.event_log import EventLog
from tests.builders import day_to_timestamp, values
from tests.stops import SimulatedCrash, inject_crash_on_call

SCHEMA = "key string, value int"


def test_batch_log_ignores_uncommitted_batches_and_commits_idempotently(spark, lake):
    log = BatchLog(lake, "log", SCHEMA)
    log.commit(0, create_local_dataframe(spark, [("a", 1)], SCHEMA))
    lake.replace(
        "log/batch=1", create_local_dataframe(spark, [("half written", 2)], SCHEMA)
    )
    assert values(log.read(), "key") == ["a"]
    for key in ("b", "replayed"):
        assert values(
            log.commit(1, create_local_dataframe(spark, [(key, 2)], SCHEMA)), "key"
        ) == ["b"]
    assert values(log.read(), "key", "batch") == [("a", 0), ("b", 1)]


def test_keyed_table_upserts_and_deletes_match_dict_across_snapshots(spark, lake):
    rng = Random(1)
    table = KeyedTable(lake, "table", SCHEMA, ["key"], most_batches=3)
    expected_states = [{}]
    for batch_id in range(8):
        changes = {
            key: rng.choice([batch_id, batch_id, -1])
            for key in rng.sample([None, *"abcde"], 3)
        }
        table.upsert(
            batch_id,
            create_local_dataframe(spark, changes.items(), SCHEMA),
            deleted=col("value") < 0,
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value >= 0
            }
        )
        assert dict(table.read().collect()) == expected_states[-1]
    all_keys_df = create_local_dataframe(
        spark, [(key,) for key in [None, *"abcde"]], "key string"
    )
    for batch_id in (0, 3, 4, 7):
        assert (
            dict(table.matching(all_keys_df, before=batch_id).collect())
            == expected_states[batch_id]
        )
    assert BatchLog(lake, "table", SCHEMA).batches() == [6, 7]


def test_compacted_events_are_deduplicated_after_crash(spark, lake, monkeypatch):
    schema = "name string, moment timestamp"
    log = EventLog(lake, "test", schema, "moment", most_batches=2)

    def add_batch(batch_id: int) -> list[str]:
        events_df = create_local_dataframe(
            spark,
            [(str(i), day_to_timestamp(i % 2)) for i in range(batch_id + 1)],
            schema,
        )
        return values(log.add(batch_id, events_df), "name")

    assert [add_batch(0), add_batch(1)] == [["0"], ["1"]]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_call(patch, "mark", "batch=2")
        add_batch(2)
    assert [add_batch(2), add_batch(3), add_batch(4), add_batch(4)] == [
        ["2"],
        ["3"],
        ["4"],
        ["4"],
    ]
    first_day_df = log.around(
        create_local_dataframe(spark, [(day_to_timestamp(0).date(),)], "day date"),
        days=0,
    )
    assert values(first_day_df, "name", "batch") == [("0", 0), ("2", 2), ("4", 4)]
    assert lake.folders("state/event_days/test") == ["day=2024-01-01", "day=2024-01-02"]


def test_bookmarks_preserve_exact_timestamps(lake):
    bookmarks = {1: day_to_timestamp(-20_000), 2: day_to_timestamp(1 / 7)}
    for batch_id, timestamp in bookmarks.items():
        Bookmarks(lake, "marks").record(batch_id, timestamp)
    assert Bookmarks(lake, "marks").read() == bookmarks


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "name, own, expected",
    [
        ("spark.sql.session.timeZone", "Asia/Kolkata", "UTC"),
        ("spark.sql.parquet.outputTimestampType", "INT96", "INT96"),
    ],
)
def test_only_required_settings_override_session_config(spark, name, own, expected):
    session = spark.newSession()
    session.conf.set(name, own)
    assert configure(session).conf.get(name) == expected
