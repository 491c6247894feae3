"""Tests for incremental loads: stored output, crash recovery and idempotency."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from assaylake.entities import ACCOUNT, CUSTOMER, PRODUCT, TRANSACTION
from assaylake.loads import backfill, compaction, history
from assaylake.loads.delivery import merge_delivery
from assaylake.loads.incremental import IncrementalSilver
from assaylake.loads.replay import replay_quarantine
from assaylake.loads.upsert import CurrentTable
from assaylake.loads.watermark import load_by_watermark
from assaylake.operators.validation import REASON_COLUMN, cast_to_schema
from assaylake.plans.bronze import BronzeSnapshot
from assaylake.plans.layers import Layers
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.silver import bronze_to_silver, read_silver, write_silver
from assaylake.sources import objects
from assaylake.sources.lake import Run
from assaylake.sources.landing import list_landing_files
from assaylake.sql_definitions import build_sql
from tests.builders import (
    day_to_timestamp,
    bronze,
    make_csv,
    read_files,
    write_files,
    make_row,
    uploads,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import (
    SimulatedCrash,
    inject_crash_on_call,
    inject_failure_during_write,
)


@pytest.mark.parametrize(
    "method, path_part",
    [("mark", "journal"), ("replace_months", "silver"), ("mark", "loaded")],
)
def test_incremental_load_matches_full_rebuild_after_crash(
    spark, lake, awkward, monkeypatch, method, path_part
):
    layers = Layers(spark, str(awkward))
    silver = IncrementalSilver(lake)
    bronze_df = layers.bronze(TRANSACTION)
    silver.load(bronze_df, before=day_to_timestamp(90))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_call(patch, method, path_part)
        silver.load(bronze_df)
    assert silver.bookmark == day_to_timestamp(90)
    for _ in range(2):
        silver.load(bronze_df)
    stored_df = read_silver(lake, TRANSACTION).unionByName(
        read_quarantine(lake, TRANSACTION), allowMissingColumns=True
    )
    columns = [*TRANSACTION.columns, REASON_COLUMN]
    actual_df = stored_df.select(columns)
    expected_df = layers.classified(TRANSACTION).select(columns)
    assert_same_rows(
        actual_df.where(isnull(REASON_COLUMN)), expected_df.where(isnull(REASON_COLUMN))
    )
    assert_same_rows(actual_df.drop(REASON_COLUMN), expected_df.drop(REASON_COLUMN))


def test_incremental_load_clears_partition_when_last_row_is_removed(spark, lake):
    bronze_df = bronze(
        spark,
        TRANSACTION,
        [
            make_row(TRANSACTION, "T1", landed_at=day_to_timestamp(day))
            for day in (1, 2)
        ],
    )
    silver = IncrementalSilver(lake)
    silver.load(bronze_df, before=day_to_timestamp(2))
    silver.load(bronze_df)
    assert read_silver(lake, TRANSACTION).isEmpty()
    assert values(silver.changes(), "run", "action") == [(1, "added"), (2, "withdrawn")]


def test_incremental_load_restores_silver_overwritten_by_full_load(spark, lake, run):
    rows = [
        make_row(
            TRANSACTION,
            f"T{n}",
            transaction_date=f"2024-0{n}-01",
            landed_at=day_to_timestamp(n),
        )
        for n in (1, 2)
    ]
    silver = IncrementalSilver(lake)
    silver.load(bronze(spark, TRANSACTION, rows[:1]))
    bronze_to_silver(
        lake, run, lambda _: bronze(spark, TRANSACTION, rows[:1]), [TRANSACTION]
    )
    silver.load(bronze(spark, TRANSACTION, rows))
    assert values(read_silver(lake, TRANSACTION), "transaction_id") == ["T1", "T2"]
    with pytest.raises(ValueError, match="loaded incrementally"):
        replay_quarantine(lake)


def test_watermark_load_resumes_from_stored_watermark(spark, lake, awkward):
    bronze_df = Layers(spark, str(awkward)).bronze(TRANSACTION)
    first_report_df = load_by_watermark(
        lake, TRANSACTION, bronze_df.where(col("landed_at") < day_to_timestamp(300))
    )
    assert_matches_sql(
        first_report_df.union(load_by_watermark(lake, TRANSACTION, bronze_df)),
        awkward,
        build_sql("watermark_load"),
    )
    assert load_by_watermark(lake, TRANSACTION, bronze_df).isEmpty()
    loaded_df, held_back_df = (
        lake.read(f"loads/transaction/{folder}") for folder in ("loaded", "held_back")
    )
    assert_same_rows(loaded_df.union(held_back_df).select(bronze_df.columns), bronze_df)


def test_watermark_load_treats_day_split_across_runs_as_one_batch(spark, lake):
    def make_update(source_file: str, landed_day: float, updated_day: str) -> dict:
        return make_row(
            TRANSACTION,
            source_file=source_file,
            landed_at=day_to_timestamp(landed_day),
            updated_at=f"2024-01-{updated_day} 00:00:00",
        )

    rows = [
        make_update("a", 1, "02"),
        make_update("b", 20, "21"),
        make_update("c", 20, "03"),
        make_update("d", 21, "03"),
    ]
    load_by_watermark(lake, TRANSACTION, bronze(spark, TRANSACTION, rows[:2]))
    report_df = load_by_watermark(lake, TRANSACTION, bronze(spark, TRANSACTION, rows))
    assert values(report_df, "load_date", "loaded_rows", "late_rows") == [
        (day_to_timestamp(20).date(), 2, 0),
        (day_to_timestamp(21).date(), 0, 1),
    ]


def test_upsert_rejects_out_of_order_batch_id(spark, lake):
    table = CurrentTable(lake, ACCOUNT)
    bronze_df = bronze(spark, ACCOUNT, [make_row(ACCOUNT), make_row(ACCOUNT, None)])
    table.merge(2, bronze_df)
    with pytest.raises(ValueError, match="has batch 2"):
        table.merge(1, bronze_df)
    assert read_quarantine(lake, ACCOUNT).count() == 1


def test_upsert_handles_out_of_order_data_crash_and_replay(
    spark, lake, awkward, monkeypatch
):
    bronze_df = Layers(spark, str(awkward)).bronze(TRANSACTION)
    table = CurrentTable(lake, TRANSACTION)
    newer_df = bronze_df.where(col("landed_at") >= day_to_timestamp(100))
    older_df = bronze_df.where(col("landed_at") < day_to_timestamp(100))
    table.merge(1, newer_df)
    count_before = table.read().count()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_call(patch, "mark", "batch=2")
        table.merge(2, older_df)
    assert table.read().count() == count_before
    for _ in range(2):
        table.merge(2, older_df)
    assert_matches_sql(table.read(), awkward, build_sql("transaction_upsert"))
    assert (
        table.read().agg(F.sum("versions")).first()[0]
        + read_quarantine(lake, TRANSACTION).count()
        == bronze_df.count()
    )


def test_merge_delivery_is_idempotent_for_silver_accounts(spark, lake):
    write_silver(
        lake,
        ACCOUNT,
        cast_to_schema(
            bronze(spark, ACCOUNT, [make_row(ACCOUNT, f"A{n}") for n in (1, 2, 3)]),
            ACCOUNT,
        ),
    )
    incoming_rows = [
        make_row(ACCOUNT, "A1", balance="1", updated_at="2024-06-01 00:00:00"),
        make_row(ACCOUNT, "A2", balance="2"),
        make_row(ACCOUNT, "A3", balance="-3", updated_at="2024-06-01 00:00:00"),
        make_row(ACCOUNT, "A4", balance="4"),
    ]
    files_df = uploads(
        spark, {"landing/account/a.csv": make_csv(ACCOUNT, incoming_rows)}
    )
    for expected_actions in (
        ["updated", "stale", "untouched", "inserted"],
        ["stale", "stale", "untouched", "stale"],
    ):
        merged_df = merge_delivery(lake, Run.start("test"), ACCOUNT, files_df)
        assert [
            action for _, action in values(merged_df, "account_id", "action")
        ] == expected_actions
        balances = dict(values(read_silver(lake, ACCOUNT), "account_id", "balance"))
        assert balances == {"A1": 1, "A2": 1000.5, "A3": 1000.5, "A4": 4}
    assert set(values(read_quarantine(lake, ACCOUNT), "account_id", REASON_COLUMN)) == {
        ("A3", "business_rule")
    }


def test_merge_delivery_reads_listed_files_with_spark_text_source(
    spark, lake, root, run, monkeypatch
):
    fetched_keys = set()
    original_with_bytes = objects._with_bytes

    def spy_with_bytes(lake, requests_df, **kwargs):
        fetched_keys.update(values(requests_df, "object_key"))
        return original_with_bytes(lake, requests_df, **kwargs)

    write_silver(
        lake,
        ACCOUNT,
        cast_to_schema(bronze(spark, ACCOUNT, [make_row(ACCOUNT, "A1")]), ACCOUNT),
    )
    assert values(
        merge_delivery(lake, Run.start("test"), ACCOUNT, list_landing_files(lake)),
        "action",
    ) == ["untouched"]

    spark_readable_names = ["a.csv", "b é+%20.CSV", "c[1]*?{x}\\\n.csv"]
    spark_unreadable_names = ["d 09:00.csv", "_e.csv", ".f.csv"]
    for index, name in enumerate(spark_readable_names + spark_unreadable_names):
        columns = [*ACCOUNT.columns[index:], *ACCOUNT.columns[:index]]
        content = make_csv(
            ACCOUNT, [make_row(ACCOUNT, f"new {index}")], columns, end="\r\n"
        )
        write_files(root, {f"landing/account/{name}": b"\xef\xbb\xbf" + content})
    excluded_files = {
        "bronze/account/earlier.csv": make_csv(ACCOUNT, [make_row(ACCOUNT, "earlier")]),
        "landing/account/extra.csv": make_csv(
            ACCOUNT, [make_row(ACCOUNT, "extra")], [*ACCOUNT.columns, "note"]
        ),
    }
    write_files(root, excluded_files)
    monkeypatch.setattr(objects, "_with_bytes", spy_with_bytes)
    merged_df = merge_delivery(lake, run, ACCOUNT, list_landing_files(lake))

    expected_inserts = [(f"new {index}", 1000.5, "inserted") for index in range(6)]
    assert values(merged_df, "account_id", "balance", "action") == [
        ("A1", 1000.5, "untouched"),
        *expected_inserts,
    ]
    assert {key for key in fetched_keys if key.startswith("bronze/")} == {
        f"bronze/account/{name}" for name in spark_unreadable_names
    }


def test_merge_delivery_loses_no_accounts_when_silver_write_fails(
    spark, lake, run, monkeypatch
):
    def failing_write(lake, entity, df):
        write_silver(
            lake, entity, df.where("raise_error('stopped ' || account_id) IS NULL")
        )

    write_silver(
        lake,
        ACCOUNT,
        cast_to_schema(bronze(spark, ACCOUNT, [make_row(ACCOUNT, "A1")]), ACCOUNT),
    )
    files_df = uploads(
        spark, {"landing/account/a.csv": make_csv(ACCOUNT, [make_row(ACCOUNT, "A2")])}
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr("assaylake.loads.delivery.write_silver", failing_write)
        merge_delivery(lake, run, ACCOUNT, files_df)
    merge_delivery(lake, run, ACCOUNT, files_df)
    assert values(read_silver(lake, ACCOUNT), "account_id") == ["A1", "A2"]


def test_scd2_history_merges_late_deliveries_and_ignores_replays(spark, lake, awkward):
    valid_df = Layers(spark, str(awkward)).sound(CUSTOMER)
    bucket = pmod(xxhash64("updated_at", "landed_at"), lit(3))
    for delivery_id in (0, 1, 1, 2, 0):
        history_df = history.merge_into_history(
            lake, delivery_id, valid_df.where(bucket == delivery_id)
        )
    assert_matches_sql(history_df, awkward, build_sql("customer_scd2"))


def test_backfill_rewrites_only_changed_partitions(spark, lake, root):
    def make_transaction(key: str, month: int, landed_day: int) -> dict:
        return make_row(
            TRANSACTION,
            key,
            transaction_date=f"2024-{month:02}-15",
            landed_at=day_to_timestamp(landed_day),
        )

    initial_rows = [
        make_transaction("kept", 1, 1),
        make_transaction("withdrawn", 2, 1),
        make_transaction("joined", 3, 1),
    ]
    bronze_df = bronze(
        spark,
        TRANSACTION,
        [
            *initial_rows,
            make_transaction("withdrawn", 9, 5),
            make_transaction("late", 3, 5),
        ],
    )
    backfill.publish_by_month(lake, bronze(spark, TRANSACTION, initial_rows))
    january_files = read_files(root, f"{backfill.MONTHLY_FACT}/month=2024-01-01")
    report_df = backfill.backfill(lake, bronze_df, landed_since=day_to_timestamp(5))
    assert values(report_df.where("rewritten"), "month", "rows_after") == [
        (date(2024, 2, 1), 0),
        (date(2024, 3, 1), 2),
    ]
    assert values(lake.read(backfill.MONTHLY_FACT), "transaction_id") == [
        "joined",
        "kept",
        "late",
    ]
    assert (
        read_files(root, f"{backfill.MONTHLY_FACT}/month=2024-01-01") == january_files
    )

    files_before_rerun = read_files(root, backfill.MONTHLY_FACT)
    assert (
        backfill.backfill(lake, bronze_df, landed_since=day_to_timestamp(5))
        .where("rewritten")
        .isEmpty()
    )
    assert read_files(root, backfill.MONTHLY_FACT) == files_before_rerun


def test_mistyped_year_gets_its_own_month_partition(spark, lake):
    rows = [
        make_row(
            TRANSACTION,
            key,
            transaction_date="0924-01-05",
            landed_at=day_to_timestamp(day),
        )
        for day, key in enumerate("aab")
    ]
    bronze_df = bronze(spark, TRANSACTION, rows)
    silver = IncrementalSilver(lake)
    silver.load(bronze_df, before=day_to_timestamp(1))
    silver.load(bronze_df)
    backfill.publish_by_month(lake, bronze(spark, TRANSACTION, rows[:1]))
    backfill.backfill(lake, bronze_df, landed_since=day_to_timestamp(1))
    for dataset in ("silver/transaction", backfill.MONTHLY_FACT):
        assert values(lake.read(dataset), "transaction_id", "month") == [
            ("b", date(924, 1, 1))
        ]


def test_compaction_preserves_rows_and_does_not_publish_on_count_mismatch(
    lake, root, monkeypatch
):
    keys = [[f"P{file}-{line}" for line in range(20)] for file in range(6)]
    source_files = {
        f"bronze/product/{n}.csv": make_csv(
            PRODUCT, [make_row(PRODUCT, key) for key in keys[n]]
        )
        for n in range(6)
    }
    write_files(root, source_files)
    with BronzeSnapshot.scan(lake, [PRODUCT]) as snapshot:
        lines = snapshot.lines()
        original_bound_rows = compaction.bound_rows
        for bytes_per_file, max_files in [
            (3000, 3),
            (compaction.CSV_BYTES_PER_FILE, 1),
        ]:
            (report,) = compaction.compact(
                lake, lines, [PRODUCT], bytes_per_file
            ).collect()
            assert (report.input_files, report.row_count) == (
                6,
                120,
            ) and 1 <= report.output_files <= max_files
        monkeypatch.setattr(
            compaction,
            "bound_rows",
            lambda *args, keep: original_bound_rows(*args, keep).limit(119),
        )
        with pytest.raises(compaction.RowCountMismatch):
            compaction.compact(lake, lines, [PRODUCT])
    assert values(compaction.read_compacted(lake, PRODUCT), "product_id") == sorted(
        sum(keys, []), key=repr
    )
    assert read_files(root, "bronze") == source_files


def test_quarantine_replay_moves_repaired_rows_exactly_once_despite_write_failures(
    spark, lake, run, monkeypatch
):
    rows = [
        make_row(TRANSACTION, "fine"),
        make_row(TRANSACTION, "fine", transaction_date="02/01/2024"),
        make_row(TRANSACTION, "cased", status=" completed"),
        make_row(TRANSACTION, "resent"),
        make_row(TRANSACTION, "resent"),
        make_row(TRANSACTION, "resent", transaction_date="20240101"),
        make_row(TRANSACTION, "resent", amount=None),
        *(make_row(TRANSACTION, "conflict", amount=amount) for amount in "12"),
    ]
    bronze_to_silver(
        lake, run, lambda _: bronze(spark, TRANSACTION, rows), [TRANSACTION]
    )
    for method, path_prefix in [
        ("replace", "state"),
        ("append", "silver"),
        ("replace", "quarantine"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            inject_failure_during_write(patch, method, path_prefix)
            replay_quarantine(lake)
    assert values(replay_quarantine(lake), "transaction_id", "copies") == [
        ("cased", 1),
        ("resent", 3),
    ]
    assert replay_quarantine(lake).isEmpty()
    assert values(read_silver(lake, TRANSACTION), "transaction_id") == [
        "cased",
        "fine",
        "resent",
    ]
    assert values(read_quarantine(lake, TRANSACTION), "transaction_id") == [
        "conflict",
        "conflict",
        "fine",
        "resent",
    ]
