"""End-to-end CLI tests that run sequences of commands against a persistent lake."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaylake import commands
from assaylake.cli import main
from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, TRANSACTION, Entity
from assaylake.plans.bronze import NoBronzeFilesError
from assaylake.plans.silver import read_audit
from assaylake.registry import all_queries
from assaylake.streaming.activity import HourlyTotals
from tests.builders import (
    MESSAGE_ARROW_SCHEMA,
    day_to_timestamp,
    bronze,
    make_bronze_table,
    make_csv,
    read_files,
    make_payload,
    write_files,
    record,
    make_row,
    make_valid_files,
    values,
    write_tables,
)


@pytest.fixture
def cli(spark, root, tmp_path) -> Callable[..., list[dict]]:
    """Provide a helper that runs a CLI command on the test lake and returns its output rows."""
    output_paths = (tmp_path / f"output-{i}" for i in count())

    def run_command(command: str, *options) -> list[dict]:
        output_path = next(output_paths)
        root_flag = "--tables" if command == "query" else "--lake"
        main(
            [
                command,
                *map(str, options),
                root_flag,
                str(root),
                "--output",
                str(output_path),
            ]
        )
        return pq.read_table(output_path).to_pylist() if output_path.exists() else []

    return run_command


@pytest.fixture
def delivery(tmp_path_factory) -> Callable[..., Path]:
    """Provide a helper that writes rows as an entity's bronze table in a new directory."""

    def write_bronze_table(entity: Entity, *rows: dict) -> Path:
        return write_tables(
            tmp_path_factory.mktemp("delivery"),
            {f"bronze_{entity.name}": make_bronze_table(entity, rows)},
        )

    return write_bronze_table


def test_pipeline_runs_stage_by_stage_from_landing_to_reports(cli, lake, root):
    repairable_csv = make_csv(
        TRANSACTION, [make_row(TRANSACTION, "T2", status="completed")]
    )
    write_files(
        root,
        make_valid_files()
        | {
            "landing/transaction/b.csv": repairable_csv,
            "landing/account/empty.csv": b"",
        },
    )
    assert [rejected["errors"] for rejected in cli("admit", "--only-new")] == [
        ["File is empty."]
    ]
    assert [
        audit["silver_count"] for audit in cli("silver", "--job-name", "nightly")
    ] == [1] * 5
    assert set(values(read_audit(lake), "job_name")) == {"nightly"}
    assert [row["transaction_id"] for row in cli("replay")] == ["T2"]
    assert sorted(table["row_count"] for table in cli("gold", "--star-schema")) == [
        1
    ] * 6 + [2]

    statement = "SELECT city, count(*) AS n FROM fact_transaction JOIN dim_customer USING (customer_id) GROUP BY city"
    assert cli("sql", "--statement", statement) == [{"city": "Pune", "n": 2}]
    assert len(cli("catalog", "--database", "finance")) == 7
    assert lake.spark.table("finance.fact_transaction").count() == 2
    assert sorted(row["running_net"] for row in cli("query", "account_statement")) == [
        -201,
        -100.5,
    ]
    cli("tabulate")
    scorecard = {
        (row["entity"], row["source_file"]): row
        for row in cli("query", "source_file_scorecard")
    }
    assert (
        len(scorecard) == 6
        and scorecard["transaction", "b.csv"]["business_rule_count"] == 1
    )
    assert sum(partition["row_count"] for partition in cli("compact")) == 6


def test_watch_processes_only_new_files_on_restart(cli, lake, root):
    names = ("a.csv", "b é+%20.csv")
    files = {
        name: make_csv(TRANSACTION, [make_row(TRANSACTION, name)]) for name in names
    }
    for name, content in files.items():
        write_files(root, {f"landing/transaction/{name}": content})
        cli("watch")
    assert read_files(root, "bronze") == {
        f"bronze/transaction/{name}": files[name] for name in names
    }
    assert values(lake.read("audit/admissions"), "file_name") == list(names)
    assert {row["entity"]: row["gold_count"] for row in cli("status")}[
        "transaction"
    ] == 2


def test_notifications_process_new_and_empty_files_and_refresh_gold(
    cli, lake, root, tmp_path
):
    queue_dir = tmp_path / "arrival_events.parquet"
    queue_dir.mkdir()

    def notify_and_process(message_id: int, *keys: str) -> tuple:
        payloads = [make_payload(*map(record, keys)), '{"Records": [']
        messages = [
            dict(
                message_id=message_id,
                sent_at=day_to_timestamp(message_id),
                payload=payload,
            )
            for payload in payloads
        ]
        pq.write_table(
            pa.Table.from_pylist(messages, MESSAGE_ARROW_SCHEMA),
            queue_dir / f"{message_id}.parquet",
        )
        (status,) = (
            row
            for row in cli("follow", "--tables", tmp_path)
            if row["entity"] == "transaction"
        )
        return (
            status["accepted"],
            status["rejected"],
            values(lake.spark.table("fact_transaction"), "transaction_id"),
        )

    def write_landing_file(name: str, transaction_id: str | None) -> None:
        write_files(
            root,
            {
                f"landing/transaction/{name}": (
                    make_csv(TRANSACTION, [make_row(TRANSACTION, transaction_id)])
                    if transaction_id
                    else b""
                )
            },
        )

    write_landing_file("a b.csv", "T1")
    write_landing_file("unannounced.csv", "T9")
    invalid_keys = [
        "landing/account/absent.csv",
        "landing/transaction",
        "landing/../landing/transaction/unannounced.csv",
    ]
    assert notify_and_process(1, "landing/transaction/a+b.csv", *invalid_keys) == (
        1,
        0,
        ["T1"],
    )
    write_landing_file("a b.csv", "T2")
    write_landing_file("empty.csv", None)
    assert notify_and_process(
        2, "landing/transaction/a+b.csv", "landing/transaction/empty.csv"
    ) == (1, 1, ["T2"])
    assert len(lake.folders("gold")) == 7


def test_reingesting_file_preserves_landed_at(cli, lake, root):
    write_files(
        root,
        {"landing/transaction/a.csv": make_csv(TRANSACTION, [make_row(TRANSACTION)])},
    )
    os.utime(root / "landing/transaction/a.csv", (day_to_timestamp(3).timestamp(),) * 2)
    for command in ("admit", "admit", "tabulate"):
        cli(command)
    assert lake.read("bronze_transaction.parquet").toArrow()[
        "landed_at"
    ].to_pylist() == [day_to_timestamp(3)]


def test_strict_refresh_raises_when_bronze_files_are_missing(cli):
    with pytest.raises(NoBronzeFilesError, match="customer"):
        cli("refresh", "--strict")


def test_incremental_loads_persist_state_between_runs(cli, delivery):
    first_row = make_row(TRANSACTION, "T1", landed_at=day_to_timestamp(1))
    late_row = make_row(
        TRANSACTION,
        "T2",
        transaction_date="2024-02-01",
        updated_at="2023-01-01 00:00:00",
        landed_at=day_to_timestamp(40),
    )
    initial_dir = delivery(TRANSACTION, first_row)
    full_dir = delivery(TRANSACTION, first_row, late_row)
    for command in ("load", "watermark", "backfill"):
        cli(command, "--tables", initial_dir)
    assert [
        (load["run"], load["count"]) for load in cli("load", "--tables", full_dir)
    ] == [(2, 1), (1, 1)]
    assert [load["late_rows"] for load in cli("watermark", "--tables", full_dir)] == [1]
    partitions = cli("backfill", "--tables", full_dir, "--since", "2024-02-01")
    assert [
        partition["month"] for partition in partitions if partition["rewritten"]
    ] == [date(2024, 2, 1)]


def test_batch_updates_current_and_history_tables(cli, delivery):
    tables_dir = delivery(
        CUSTOMER,
        make_row(CUSTOMER),
        make_row(CUSTOMER, city="Kochi", updated_at="2024-06-01 00:00:00"),
    )
    (current_row,) = cli(
        "upsert", "--tables", tables_dir, "--entity", "customer", "--batch", 1
    )
    assert (current_row["city"], current_row["versions"]) == ("Kochi", 2)
    history_rows = cli("history", "--tables", tables_dir, "--batch", 1)
    assert {row["city"]: row["is_current"] for row in history_rows} == {
        "Pune": False,
        "Kochi": True,
    }


def test_account_merge_and_change_data_capture(cli, lake, root, awkward):
    (audit,) = cli("silver", "--tables", awkward, "--entities", "account")
    action_counts = {
        row["action"]: row["count"] for row in cli("merge", "--tables", awkward)
    }
    assert (
        lake.read("silver/account").count()
        == audit["silver_count"] + action_counts["inserted"]
    )
    write_files(
        root,
        {"landing/account/new.csv": make_csv(ACCOUNT, [make_row(ACCOUNT, "landed")])},
    )
    assert {row["action"]: row["count"] for row in cli("merge")}["inserted"] == 1
    assert {change["operation"] for change in cli("changes", "--tables", awkward)} == {
        "insert",
        "update",
        "close",
    }


def test_rollback_erasure_and_warehouse_load_on_published_lake(cli, lake):
    for entity in ENTITIES:
        rows = [
            make_row(entity),
            make_row(entity, "later", landed_at=day_to_timestamp(2)),
        ]
        lake.replace(
            f"bronze_{entity.name}.parquet",
            bronze(lake.spark, entity, rows).coalesce(1),
        )
    cli("silver", "--tables", lake.root)
    assert {
        row["record_key"]: row["action"]
        for row in cli("recall", "--days", "2024-01-03")
    } == {"later": "removed"}
    assert {change["layer"] for change in cli("erase", "--customers", "C1")} == {
        "bronze",
        "silver",
        "gold",
    }
    assert [dimension["count"] for dimension in cli("warehouse", "--batch", 1)] == [
        2
    ] * 3
    assert values(lake.read("warehouse/customer"), "customer_name") == [
        "Asha Rao",
        "erased",
    ]


def test_monitor_rerun_does_not_duplicate_alerts(cli, lake, sample):
    for _ in range(2):
        alerts = cli("monitor", "--tables", sample)
        assert lake.read("audit/quality_alerts").count() == len(alerts) > 0
    assert (
        lake.exists("audit/batch_manifest")
        and len(lake.folders("quarantine/datatype")) == 5
    )


def test_all_streams_can_share_a_lake(cli, lake, awkward):
    cli("stream", "--tables", awkward, "--jobs", *commands.STREAMS)
    assert set(commands.STREAMS) <= set(lake.folders("state/streams"))
    assert not HourlyTotals(lake).read().isEmpty()


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())


@pytest.mark.parametrize(
    "arguments",
    [["load", "--lake", "x"], ["silver", "--lake", "x", "--entities", "branch"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
