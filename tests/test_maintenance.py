"""Tests for jobs that modify a published lake: schema evolution, delivery recalls, PII erasure and surrogate keys."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, PRODUCT, TRANSACTION
from assaylake.loads import queries
from assaylake.loads.erasure import ERASURE_LOG, erase_customers, read_stored_pii
from assaylake.loads.evolution import (
    load_with_extra_columns,
    read_extra_columns,
    widened,
)
from assaylake.loads.recall import recall_deliveries
from assaylake.loads.warehouse import Warehouse
from assaylake.operators.validation import cast_to_schema
from assaylake.plans.bronze import RECALL_LOG, BronzeSnapshot, write_bronze_tables
from assaylake.plans.gold import publish_table, read_gold
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.silver import bronze_to_silver, read_silver
from assaylake.sources.lake import Run
from assaylake.sources.literal import create_local_dataframe
from assaylake.sql_definitions import build_sql
from tests.builders import (
    day_to_timestamp,
    bronze,
    make_csv,
    write_files,
    make_row,
    values,
)
from tests.comparison import assert_same_table, connect
from tests.stops import (
    SimulatedCrash,
    inject_crash_on_call,
    inject_failure_during_write,
)


def test_extra_columns_propagate_to_silver_and_quarantine(lake, root, run):
    wide_rows = [
        make_row(PRODUCT, "P2", note=" a,b", Zone=None) | {"": "x"},
        make_row(PRODUCT, "P1", note="again"),
    ]
    files = {
        "bronze/product/plain.csv": make_csv(
            PRODUCT, [make_row(PRODUCT, "P1"), make_row(PRODUCT, "P3")]
        ),
        "bronze/product/wide.csv": make_csv(
            PRODUCT, wide_rows, ["note", *PRODUCT.columns, "Zone", ""]
        ),
    }
    write_files(root, files)
    with BronzeSnapshot.scan(lake, [PRODUCT]) as snapshot:
        load_with_extra_columns(
            lake, run, snapshot.lines(extra_columns=True), [PRODUCT]
        )
    assert values(
        read_extra_columns(lake, [PRODUCT]),
        "record_key",
        "file_name",
        "extra_columns",
        "extra_values",
    ) == [
        ("P2", "wide.csv", ["", "note"], ["x", " a,b"]),
        ("P3", "plain.csv", [], []),
    ]
    assert values(read_quarantine(lake, widened(PRODUCT)), "extras") == [
        {"note": "again"},
        {},
    ]
    assert read_silver(lake, PRODUCT).columns == PRODUCT.columns


def test_all_landed_files_are_validated_together(spark, awkward):
    with connect(awkward) as conn:
        conn.execute(f"CREATE TABLE lines AS {build_sql('bronze_lines')}")
        for entity in ENTITIES:
            select_list = ", ".join(
                f"cells['{name}'] AS {name}" for name in entity.columns
            )
            conn.execute(
                f"""CREATE OR REPLACE VIEW bronze_{entity.name} AS
                    SELECT {select_list}, file_name AS source_file, landed_at FROM lines WHERE entity = '{entity.name}'"""
            )
        valid_rows = conn.sql(build_sql("checked_rows")).filter(
            "validation_reason IS NULL"
        )
        expected = valid_rows.select(
            "entity, record_key, source_file AS file_name"
        ).to_arrow_table()
    actual = queries.schema_evolution_load(spark, str(awkward)).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)


def test_recall_changes_same_keys_as_full_rebuild(spark, sample):
    def build_silver_table_sql(name: str) -> str:
        return f"""CREATE TABLE {name} AS
            SELECT entity, record_key, '{name}' AS action, source_file, landed_at::DATE AS landing_date
            FROM ({build_sql("checked_rows")}) WHERE validation_reason IS NULL"""

    with connect(sample) as conn:
        conn.execute(
            f"{build_silver_table_sql('removed')}; CREATE TABLE alerts AS FROM ({build_sql('quality_alerts')}) WHERE alert"
        )
        for name in (entity.name for entity in ENTITIES):
            conn.execute(
                f"""CREATE OR REPLACE VIEW bronze_{name} AS FROM '{sample}/bronze_{name}.parquet'
                    ANTI JOIN alerts
                    ON entity = '{name}' AND landing_date = make_timestamp(epoch_us(landed_at))::DATE"""
            )
        conn.execute(build_silver_table_sql("restored"))
        expected = conn.sql(
            """FROM removed ANTI JOIN restored USING (entity, record_key)
               UNION ALL FROM restored ANTI JOIN removed USING (entity, record_key)"""
        ).to_arrow_table()
    assert set(expected["action"].to_pylist()) == {"removed", "restored"}
    assert_same_table(queries.delivery_recall(spark, str(sample)).toArrow(), expected)


def test_interrupted_recall_completes_on_retry_and_rows_stay_excluded(
    lake, root, monkeypatch
):
    entities = [CUSTOMER, TRANSACTION]
    write_files(
        root, {"bronze/customer/0.csv": make_csv(CUSTOMER, [make_row(CUSTOMER)])}
    )
    for day, keys in enumerate([["T1", "T2"], ["T2", "T3", "T4", "T4"]]):
        write_files(
            root,
            {
                f"bronze/transaction/{day}.csv": make_csv(
                    TRANSACTION, [make_row(TRANSACTION, k) for k in keys]
                )
            },
        )
        os.utime(
            root / f"bronze/transaction/{day}.csv",
            (day_to_timestamp(day).timestamp(),) * 2,
        )
    write_bronze_tables(lake, entities)
    bronze_to_silver(lake, Run.start("test"), entities=entities)

    deliveries = [("transaction", day_to_timestamp(1).date())]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure_during_write(patch, "replace", "bronze_transaction")
        recall_deliveries(lake, Run.start("test"), deliveries)
    changes_df = recall_deliveries(lake, Run.start("test"), deliveries)
    assert values(changes_df, "record_key", "action") == [
        ("T2", "restored"),
        ("T3", "removed"),
    ]
    assert values(lake.read("archive/transaction"), "transaction_id") == [
        "T2",
        "T3",
        "T4",
        "T4",
    ]
    assert values(lake.read(RECALL_LOG), "row_count") == [4]
    assert values(read_gold(lake, TRANSACTION), "transaction_id") == ["T1", "T2"]
    with BronzeSnapshot.scan(lake, [TRANSACTION]) as snapshot:
        assert values(snapshot.rows(TRANSACTION), "transaction_id") == ["T1", "T2"]


def test_interrupted_erasure_completes_on_retry_and_removes_all_pii_copies(
    spark, lake, root, run, monkeypatch
):
    rows = [
        make_row(CUSTOMER, "C1"),
        make_row(CUSTOMER, " C1", email=" "),
        make_row(CUSTOMER, "C2", customer_name="Ravi"),
    ]
    bronze_df = lake.replace("bronze_customer.parquet", bronze(spark, CUSTOMER, rows))
    bronze_to_silver(lake, run, lambda _: bronze_df, [CUSTOMER])
    publish_table(lake, CUSTOMER)
    erasure_requests_df = create_local_dataframe(spark, [("C1",)], "customer_id string")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure_during_write(patch, "replace", "bronze_customer")
        erase_customers(lake, erasure_requests_df)
    erase_customers(lake, erasure_requests_df)

    assert Counter(values(read_stored_pii(lake), "customer_name")) == {
        "erased": 5,
        "Ravi": 3,
    }
    assert values(
        read_stored_pii(lake).where("layer = 'quarantine'"), "email", "phone"
    ) == [(" ", "erased")]
    assert not any(
        "Asha" in str(pq.ParquetFile(path).read().to_pylist())
        for path in root.rglob("part-*.parquet")
    )
    expected_counts = dict(bronze=2, gold=1, quarantine=1, silver=1)
    assert values(lake.read(ERASURE_LOG), "layer", "changed_rows") == list(
        expected_counts.items()
    )

    write_files(root, {"landing/customer/a.csv": make_csv(CUSTOMER, rows)})
    with pytest.raises(ValueError, match="landing/customer"):
        erase_customers(lake, erasure_requests_df)


def test_placeholder_keeps_surrogate_key_across_crashes_and_reruns(
    spark, lake, monkeypatch
):
    def make_table_reader(account_ids: str, referenced_account_ids: str):
        rows_by_entity = {
            ACCOUNT: [make_row(ACCOUNT, key) for key in account_ids],
            TRANSACTION: [
                make_row(TRANSACTION, account_id=key) for key in referenced_account_ids
            ],
        }
        return lambda entity: cast_to_schema(
            bronze(spark, entity, rows_by_entity.get(entity, [])), entity
        ).select(entity.columns)

    warehouse = Warehouse(lake)
    warehouse.load(1, make_table_reader("m", "mz"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_call(patch, "mark", "_LOADED")
        warehouse.load(2, make_table_reader("az", "zzb"))
    warehouse.load(2, make_table_reader("az", "zzb"))
    warehouse.load(1, make_table_reader("m", "mz"))
    members_df = warehouse.members().where("dimension = 'account'").drop("dimension")
    assert values(members_df, *members_df.columns) == [
        ("a", 3, 2, 2, False, 0),
        ("b", 4, 2, None, True, 1),
        ("m", 1, 1, 1, True, 0),
        ("z", 2, 1, 2, False, 2),
    ]


def test_every_fact_has_surrogate_key_for_each_dimension(spark, awkward):
    members_pdf = queries.surrogate_key_load(spark, str(awkward)).toPandas()
    with connect(awkward) as conn:
        facts_pdf = conn.sql(build_sql("fact_transaction")).df()
        for name, group in members_pdf.sort_values("surrogate_key").groupby(
            "dimension"
        ):
            assert (
                group.surrogate_key.is_unique
                and group.natural_id.is_unique
                and group.first_run.is_monotonic_increasing
            )
            assert Counter(dict(zip(group.natural_id, group.facts))) == Counter(
                facts_pdf[f"{name}_id"]
            )
            dimension_pdf = conn.sql(build_sql(f"dim_{name}")).df()
            assert set(group.natural_id[~group.placeholder]) == set(
                dimension_pdf[f"{name}_id"]
            )
