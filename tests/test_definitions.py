"""Tests that compare each query with its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from assaylake.registry import all_queries
from assaylake.sql_definitions import build_sql, has_definition
from tests.comparison import assert_same_table, connect

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]

# Make Spark plan small tables like large ones, with shuffle joins and multi-partition aggregations.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

# These queries return rows for every entity, stage or day even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "bronze_to_silver": 5,
    "file_arrival_refresh": 5,
    "refresh_stop_and_rerun": 12,
    "daily_volume_forecast": 168,
}

# Unique keys for queries whose values are covered by tests of their underlying functions.
KEYS = {
    "customer_segments": ["customer_id"],
    "daily_volume_forecast": ["transaction_type", "forecast_date"],
    "file_arrival_refresh": ["entity"],
    "lost_field_diagnosis": ["entity", "record_key", "source_file"],
    "product_recommendations": ["customer_id", "place"],
    "transaction_anomaly_scores": ["rank"],
}


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected queries concurrently in separate sessions, since they mostly wait on small Spark jobs."""

    def run_query(name: str, tables_dir: Path, conf: dict[str, str]):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, str(tables_dir)).toArrow()

    def submit_query(name: str, tables: str) -> Future:
        return pool.submit(
            run_query,
            name,
            request.getfixturevalue(tables),
            LARGE_SCALE_CONF if tables == "awkward" else {},
        )

    pool = ThreadPoolExecutor(6)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {(case["name"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_query_matches_sql_definition(request, results, name, tables):
    with connect(request.getfixturevalue(tables)) as conn:
        expected = conn.sql(build_sql(name)).to_arrow_table()
    assert_same_table(results[name, tables].result(), expected)
    assert (
        expected.num_rows or tables != "awkward"
    ), "the awkward tables should give every query something to find"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_definition_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize("tables", ["sample"])
def test_query_without_sql_definition_returns_one_row_per_key(results, name, tables):
    actual = results[name, tables].result()
    assert 0 < actual.num_rows == actual.group_by(KEYS[name]).aggregate([]).num_rows


@pytest.mark.parametrize("name, tables", [("transaction_failure_model", "sample")])
def test_failure_model_scores_every_settled_transaction_in_holdout_period(
    sample, results, name, tables
):
    with connect(sample) as conn:
        facts = conn.sql(build_sql("fact_transaction"))
        settled = facts.filter(
            "status IN ('COMPLETED', 'FAILED') AND transaction_date >= '2025-07-01'"
        )
        expected = settled.select(
            "transaction_id, transaction_date, status = 'FAILED' AS failed"
        ).to_arrow_table()
    assert_same_table(
        results[name, tables].result().drop_null().select(expected.column_names),
        expected,
    )
