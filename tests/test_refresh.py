"""Tests for publishing silver and gold: output locations, state after a failure, and rerun behavior."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnotnull, isnull, lit

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, PRODUCT, TRANSACTION
from assaylake.loads.delivery import read_bronze_rows
from assaylake.operators.validation import REASON_COLUMN, SchemaError, cast_to_schema
from assaylake.plans import catalog, gold, queries
from assaylake.plans.bronze import BronzeSnapshot, NoBronzeFilesError
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.refresh import landing_to_gold, read_refreshes
from assaylake.plans.silver import (
    bronze_to_silver,
    read_audit,
    read_silver,
    write_silver,
)
from assaylake.session import materialize
from assaylake.sources.lake import Lake, Run
from assaylake.sql_definitions import build_sql
from tests.builders import (
    bronze,
    make_csv,
    read_files,
    write_files,
    make_row,
    uploads,
    make_valid_files,
    values,
)
from tests.comparison import assert_matches_sql, assert_same_table, connect_to_landed

ACCOUNTS = [
    make_row(ACCOUNT, "A1"),
    make_row(ACCOUNT, "A2"),
    make_row(ACCOUNT, "A2"),
    make_row(ACCOUNT, "A3", customer_id=None),
]
EXTRA_COLUMN_CSV = make_csv(
    PRODUCT, [make_row(PRODUCT, "P2")], [*PRODUCT.columns, "note"]
)


def test_audit_counts_match_reference_sql(spark, awkward):
    audit_df = queries.bronze_to_silver(spark, str(awkward))
    assert audit_df.where(isnull("audit_timestamp")).isEmpty()
    assert_matches_sql(
        audit_df.drop("audit_timestamp"), awkward, build_sql("audit_counts")
    )


def test_rerun_overwrites_silver_and_appends_to_quarantine_and_audit(spark, lake, root):
    bronze_to_silver(
        lake, Run.start("first"), lambda _: bronze(spark, ACCOUNT, ACCOUNTS), [ACCOUNT]
    )
    assert values(read_silver(lake, ACCOUNT), "account_id") == ["A1"]
    assert lake.folders("quarantine") == ["duplicate", "null"]
    parquet_file = pq.ParquetFile(next((root / "silver/account").glob("*.parquet")))
    assert parquet_file.schema_arrow.names == ACCOUNT.columns
    assert all(
        path.name.endswith(".snappy.parquet")
        for path in (root / "silver/account").glob("part-*")
    )

    second_run = Run.start("second")
    for _ in range(2):
        bronze_to_silver(
            lake, second_run, lambda _: bronze(spark, ACCOUNT, ACCOUNTS[1:]), [ACCOUNT]
        )
    assert lake.read("silver/account").isEmpty()
    quarantine_df = read_quarantine(lake, ACCOUNT).where(
        isnotnull("quarantine_timestamp")
    )
    assert values(quarantine_df, REASON_COLUMN) == ["duplicate"] * 4 + ["null"] * 2
    assert values(read_audit(lake), "job_name", "source_count", "silver_count") == [
        ("first", 4, 1),
        ("second", 3, 0),
    ]


def test_repeated_run_keeps_quarantine_consistent_with_audit(spark, lake, run):
    for rows in (ACCOUNTS, ACCOUNTS[2:]):
        (audit,) = bronze_to_silver(
            lake, run, lambda _: bronze(spark, ACCOUNT, rows), [ACCOUNT]
        ).collect()
    assert (audit.null_count, audit.duplicate_count) == (1, 0)
    assert values(read_quarantine(lake, ACCOUNT), REASON_COLUMN) == ["null"]


@pytest.mark.parametrize("when", ["checking", "planning", "reading"])
def test_run_stops_at_first_failing_entity(spark, lake, run, when):
    fault_injectors = {
        "checking": lambda raw_df: raw_df.withColumn("lost", lit("")),
        "planning": lambda raw_df: raw_df.where("raise_error('lost') IS NULL"),
        "reading": lambda raw_df: materialize(raw_df).where(
            "raise_error('lost ' || status) IS NULL"
        ),
    }

    def read_source(entity):
        raw_df = bronze(spark, entity, [make_row(entity)])
        return fault_injectors[when](raw_df) if entity == PRODUCT else raw_df

    with pytest.raises(Exception, match="lost"):
        bronze_to_silver(lake, run, read_source)
    assert (
        lake.folders("silver")
        == values(read_audit(lake), "entity")
        == ["account", "customer"]
    )


def test_bronze_columns_are_mapped_by_per_file_header(lake, root, run):
    files = {
        "bronze/account/a.csv": b"\xef\xbb\xbf"
        + make_csv(ACCOUNT, [make_row(ACCOUNT, "A1", currency='I,"N"')], end="\r\n"),
        "bronze/account/_b.csv": make_csv(
            ACCOUNT, [make_row(ACCOUNT, "A2")], ACCOUNT.columns[::-1]
        )
        + b"\n  \n",
        "bronze/account/c.csv": make_csv(ACCOUNT, [])
        + b"A3,C1,SAVINGS\nA4,C1,SAVINGS,,,,USD,,surplus",
    }
    write_files(root, files)
    bronze_to_silver(lake, run, entities=[ACCOUNT])
    expected = [("A1", 'I,"N"'), ("A2", "INR"), ("A3", None), ("A4", "USD")]
    assert values(read_silver(lake, ACCOUNT), "account_id", "currency") == expected
    with pytest.raises(NoBronzeFilesError, match="customer"):
        bronze_to_silver(lake, run, entities=[CUSTOMER])


def test_scan_skips_only_first_line_regardless_of_file_name_or_split(spark, root):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    names = [
        "a.csv",
        "b é+%20.CSV",
        "c 09:00.csv",
        "_d=1+%.csv",
        ".e.csv",
        ".csv",
        "f[1]*?{x}.csv",
    ]
    for name in names:
        content = make_csv(
            PRODUCT, [make_row(PRODUCT, f"{name}{number}") for number in range(4)]
        )
        write_files(
            root,
            {
                f"bronze/product/{name}": b"\xef\xbb\xbf"
                + content
                + b"\t\n"
                + make_csv(PRODUCT, [])
            },
        )
    with BronzeSnapshot.scan(Lake(session, str(root)), [PRODUCT]) as snapshot:
        assert set(values(snapshot.lines(), "file_name")) == set(names)
        expected = [
            key
            for name in names
            for key in (*(f"{name}{n}" for n in range(4)), "\t", "product_id")
        ]
        assert values(snapshot.rows(PRODUCT), "product_id") == sorted(
            expected, key=repr
        )


@pytest.mark.parametrize("block_bytes", [1, 7, 100, 10_000])
def test_reading_in_blocks_returns_each_line_once(spark, root, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    keys = [f"P{'é' * (number % 5)}{number}" for number in range(12)]
    write_files(
        root,
        {
            "bronze/product/a.csv": make_csv(
                PRODUCT, [make_row(PRODUCT, key) for key in keys], end="\r\n"
            )[:-2]
        },
    )
    files_df = session.sql(
        "SELECT 'bronze/product/a.csv' AS stored_key, now() AS landed_at"
    )
    assert values(
        read_bronze_rows(Lake(session, str(root)), PRODUCT, files_df),
        "product_id",
        "created_date",
    ) == sorted(((key, "2023-01-01") for key in keys), key=repr)


def test_scan_cleans_up_only_its_own_workspace(lake, root):
    files = {"bronze/product/a.csv": make_csv(PRODUCT, [make_row(PRODUCT)])}
    write_files(root, files)
    with BronzeSnapshot.scan(lake, [PRODUCT]) as snapshot:
        df = snapshot.rows(PRODUCT)
        assert df.count() == 1
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        df.count()
    assert read_files(root, "") == files


def test_gold_requires_persisted_silver(lake, run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        gold.silver_to_gold(lake, run)


def test_interrupted_silver_write_does_not_truncate_gold(spark, lake):
    customers_df = materialize(
        cast_to_schema(bronze(spark, CUSTOMER, [make_row(CUSTOMER)]), CUSTOMER)
    )
    write_silver(lake, CUSTOMER, customers_df)
    gold.publish_table(lake, CUSTOMER)
    with pytest.raises(Exception, match="stopped"):
        write_silver(
            lake,
            CUSTOMER,
            customers_df.where("raise_error('stopped ' || city) IS NULL"),
        )
    with pytest.raises(FileNotFoundError, match="not written to the end"):
        gold.publish_table(lake, CUSTOMER)
    assert gold.read_gold(lake, CUSTOMER).count() == 1


def test_landing_to_gold_matches_reference_sql_on_landed_rows(spark, awkward):
    with connect_to_landed(awkward) as duckdb:
        expected = duckdb.sql(build_sql("fact_transaction")).to_arrow_table()
    assert expected.num_rows
    assert_same_table(queries.landing_to_gold(spark, str(awkward)).toArrow(), expected)


def test_reupload_overwrites_file_and_cross_file_duplicates_are_rejected(spark, lake):
    def make_transactions_csv(*keys):
        return make_csv(TRANSACTION, [make_row(TRANSACTION, key) for key in keys])

    first_batch = {
        "landing/transaction/a.csv": make_transactions_csv("T1"),
        "landing/transaction/b.csv": make_transactions_csv("T2", "T3"),
    }
    landing_to_gold(lake, Run.start("test"), uploads(spark, first_batch, day=0))
    second_batch = {
        "landing/transaction/a.csv": make_transactions_csv("T4"),
        "landing/transaction/copy.csv": make_transactions_csv("T2"),
    }
    landing_to_gold(lake, Run.start("test"), uploads(spark, second_batch, day=1))
    assert values(gold.read_gold(lake, TRANSACTION), "transaction_id") == ["T3", "T4"]
    assert lake.folders("silver") == sorted(entity.name for entity in ENTITIES)


def test_refresh_keeps_published_star_schema_consistent(spark, lake):
    gold.publish_star_schema(
        lake,
        lambda entity: cast_to_schema(
            bronze(spark, entity, [make_row(entity)]), entity
        ),
    )
    files = {
        "landing/account/a.csv": make_csv(
            ACCOUNT, [make_row(ACCOUNT, "A9", account_type="SALARY")]
        ),
        "landing/transaction/a.csv": make_csv(
            TRANSACTION,
            [make_row(TRANSACTION, account_id="A9", transaction_date="2025-03-01")],
        ),
    }
    assert (
        landing_to_gold(lake, Run.start("test"), uploads(spark, files)).rows_written[-1]
        == 1
    )
    catalog.register_gold(lake)
    assert values(catalog.query_star_totals(spark), "year", "account_type") == [
        (2025, "SALARY")
    ]
    assert spark.table("daily_portfolio_summary").isEmpty()


def test_strict_refresh_skips_gold_until_invalid_file_is_quarantined(lake, root):
    write_files(
        root, make_valid_files() | {"landing/product/noted.csv": EXTRA_COLUMN_CSV}
    )
    failed_run = Run.start("test")
    with pytest.raises(
        SchemaError,
        match=r"product: unexpected columns \['note'\] in bronze/product/noted.csv",
    ):
        landing_to_gold(lake, failed_run, strict=True)
    assert lake.folders("silver") == ["account", "customer"] and not lake.exists("gold")
    assert (
        values(read_refreshes(lake), "status")
        == ["failed"] + ["skipped"] * 3 + ["succeeded"] * 2
    )

    assert landing_to_gold(lake, Run.start("test")).rows_written == [1, 1, 1, 1, 1, 2]
    assert read_files(root, "quarantine") == {
        "quarantine/schema/files/product/noted.csv": EXTRA_COLUMN_CSV
    }
    with BronzeSnapshot.scan(lake, [PRODUCT]) as snapshot:
        assert snapshot.required_rows(PRODUCT).count() == 1


def test_stop_and_rerun_reports_both_attempts(spark, sample):
    with connect_to_landed(sample) as duckdb:
        file_checks = duckdb.sql(build_sql("schema_contract_check")).df()
        audit = duckdb.sql(build_sql("audit_counts")).df().set_index("entity")
    silver_counts = audit.silver_count
    rejected_counts = audit.source_count - audit.silver_count
    names = [entity.name for entity in ENTITIES]
    failure_index = min(map(names.index, file_checks[~file_checks.passes].entity))
    expected = [
        *(
            (1, name, "succeeded", silver_counts[name], rejected_counts[name])
            for name in names[:failure_index]
        ),
        *(
            (1, name, "failed" if name == names[failure_index] else "skipped", None, 0)
            for name in names[failure_index:]
        ),
        (1, "gold", "skipped", None, None),
        *(
            (
                2,
                name,
                "succeeded",
                silver_counts[name],
                rejected_counts[name] * (1 + (name in names[:failure_index])),
            )
            for name in names
        ),
        (
            2,
            "gold",
            "succeeded",
            silver_counts["customer"] + silver_counts["transaction"],
            None,
        ),
    ]
    assert (
        list(map(tuple, queries.refresh_stop_and_rerun(spark, str(sample)).collect()))
        == expected
    )


@pytest.mark.parametrize("database", [None, "gold_test"])
def test_registered_tables_reflect_refreshes_and_new_datasets(spark, lake, database):
    def publish(entity, *keys):
        write_silver(
            lake,
            entity,
            cast_to_schema(
                bronze(spark, entity, [make_row(entity, key) for key in keys]), entity
            ),
        )
        gold.publish_table(lake, entity)

    prefix = f"{database}." if database else ""
    publish(CUSTOMER, "C1")
    assert catalog.register_gold(lake, database) == ["dim_customer"]
    publish(CUSTOMER, "C1", "C2")
    assert spark.sql(f"SELECT count(*) FROM {prefix}dim_customer").first()[0] == 2
    publish(PRODUCT)
    assert catalog.register_gold(lake, database) == ["dim_customer", "dim_product"]
    assert spark.table(f"{prefix}dim_product").columns == PRODUCT.columns
