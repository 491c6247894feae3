"""Scalability tests: scan and shuffle counts, column pruning, and idempotent task retries."""

from __future__ import annotations

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaylake.entities import TRANSACTION
from assaylake.operators.joins import filter_by_covering_ranges
from assaylake.plans.admission import landing_to_bronze
from assaylake.plans.layers import Layers
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.silver import bronze_to_silver, read_silver
from assaylake.registry import all_queries
from assaylake.sources.landing import read_landing_stream
from assaylake.sources.lines import read_lines
from tests.builders import read_files, write_files, uploads, make_valid_files
from tests.comparison import assert_same_rows


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_plan_nodes(plan_text: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}", plan_text, re.MULTILINE))


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has yielded all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.coalesce(1).mapInArrow(yield_then_fail_once, df.schema)


def test_facts_use_one_column_pruned_scan_and_one_shuffle(spark, awkward, plan):
    plan_text = plan(
        Layers(spark, str(awkward)).facts().select("customer_id", "amount")
    )
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)
    assert "partial_count" in plan_text
    assert not re.search("ReadSchema:.*(updated_at|currency|source_file)", plan_text)


@pytest.mark.parametrize(
    "name, shuffles", [("file_verdicts", 0), ("arrival_run_requests", 1)]
)
def test_files_and_messages_are_parsed_in_jvm_with_one_scan(
    spark, awkward, plan, name, shuffles
):
    plan_text = plan(all_queries()[name](spark, str(awkward)))
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Python|InArrow", plan_text)


def test_bronze_csv_is_parsed_in_jvm_without_shuffle(spark, awkward, plan):
    plan_text = plan(all_queries()["bronze_csv_scan"](spark, str(awkward)))
    assert (
        count_plan_nodes(plan_text, "Exchange") == 0
        and len(re.findall("ReadSchema:.*content", plan_text)) == 1
    )
    assert "from_csv" in plan_text and not re.search("Python|InArrow", plan_text)


def test_regular_bronze_files_use_native_text_scan(lake, root, plan):
    write_files(root, {"bronze/product/a.csv": b"a\nb"})
    plan_text = plan(read_lines(lake, ["bronze/product"]))
    assert count_plan_nodes(plan_text, "Scan text") == 1 and not re.search(
        "Python|InArrow|Exchange", plan_text
    )


def test_upload_id_range_filter_is_pushed_down(spark, awkward, plan):
    uploads_df = Layers(spark, str(awkward)).uploads()
    requested_df = uploads_df.where("upload_id % 3 = 0")
    filtered_df = filter_by_covering_ranges(
        uploads_df, requested_df, "upload_id", cluster=col("upload_id")
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(upload_id", plan(filtered_df)
    )
    assert (
        requested_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < uploads_df.count()
    )


@pytest.mark.parametrize("name", ["top_customers_by_state", "schema_contract_check"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward, plan, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan(all_queries()[name](spark, str(awkward)))
    )


def test_landing_stream_does_not_read_file_content(lake, root):
    (root / "landing").mkdir(parents=True)
    assert "content" not in read_landing_stream(lake).columns


def test_retried_tasks_copy_and_log_each_file_once(spark, lake, root, run):
    files = make_valid_files()
    assert landing_to_bronze(
        lake, run, fail_first_task_attempts(uploads(spark, files))
    ).count() == len(files)
    assert read_files(root, "bronze") == {
        key.replace("landing", "bronze"): files[key] for key in files
    }


def test_retried_tasks_write_and_count_each_row_once(spark, lake, awkward, run):
    layers = Layers(spark, str(awkward))
    (audit,) = bronze_to_silver(
        lake,
        run,
        lambda entity: fail_first_task_attempts(layers.bronze(entity)),
        [TRANSACTION],
    ).collect()
    assert_same_rows(read_silver(lake, TRANSACTION), layers.silver(TRANSACTION))
    assert audit.source_count == layers.bronze(TRANSACTION).count()
    assert (
        audit.source_count - audit.silver_count
        == read_quarantine(lake, TRANSACTION).count()
    )
