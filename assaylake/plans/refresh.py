"""End-to-end lake refresh: admission, then silver for each entity, then gold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, max_by

from assaylake.entities import ENTITIES
from assaylake.operators.joins import union_by_name
from assaylake.operators.validation import SchemaError
from assaylake.plans.admission import landing_to_bronze
from assaylake.plans.bronze import BronzeSnapshot, NoBronzeFilesError
from assaylake.plans.gold import (
    CORE_ENTITIES,
    GOLD,
    publish_non_core_tables,
    publish_table,
    read_gold,
)
from assaylake.plans.quarantine import count_quarantined_rows
from assaylake.plans.silver import (
    COUNT_COLUMNS,
    BronzeSource,
    publish_in_order,
    read_audit,
)
from assaylake.session import run_in_parallel
from assaylake.sources.lake import Lake, Run
from assaylake.sources.literal import create_local_dataframe

REFRESH_LOG = "audit/refreshes"
STAGES = (*(entity.name for entity in ENTITIES), GOLD)
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"
FILE_COUNT_SCHEMA = "entity string, bronze_files bigint"

_LOG_SCHEMA = (
    "stage string, status string, rows_written bigint, error string, "
    "job_name string, started_at timestamp, run_status string"
)
_ATTEMPT_SCHEMA = "attempt int, stage string, status string, rows_written bigint, quarantine_total bigint"


class StageResult(NamedTuple):
    name: str
    status: str
    rows_written: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: rows written by each completed stage, and any input error that stopped it.

    ``landing_to_gold`` also sets ``bronze_files`` to the number of files used per entity.
    """

    rows_written: Sequence[int]
    error: Exception | None = None
    bronze_files: Mapping[str, int] | None = None

    @property
    def status(self) -> str:
        return FAILED if self.error else SUCCEEDED

    @property
    def stages(self) -> list[StageResult]:
        finished = [
            StageResult(name, SUCCEEDED, row_count)
            for name, row_count in zip(STAGES, self.rows_written)
        ]
        failed = [
            StageResult(name, FAILED, error=str(self.error))
            for name in STAGES[len(finished) :][:1]
        ]
        return [
            *finished,
            *failed,
            *(StageResult(name, SKIPPED) for name in STAGES[len(finished) + 1 :]),
        ]


def refresh(
    lake: Lake, run: Run, source: BronzeSource, star_schema: bool = False
) -> RefreshResult:
    """Rebuild silver, then gold if every silver stage succeeded. Every stage is logged to ``audit/refreshes``.

    The gold stage rebuilds the two core tables and any other existing star schema tables, but counts only the
    core tables' rows. With ``star_schema``, missing tables are created too.

    Missing input or a schema mismatch returns a failed result. Any other error is logged the same way and re-raised.
    """
    rows_written, error = [], None
    try:
        for _, audit in publish_in_order(lake, run, source, ENTITIES):
            rows_written.append(audit.silver_count)
        core_tables = run_in_parallel(
            lake.spark,
            (partial(publish_table, lake, entity) for entity in CORE_ENTITIES),
        )
        publish_non_core_tables(lake, create=star_schema)
        rows_written.append(union_by_name(core_tables).count())
    except Exception as exc:
        error = exc
    result = RefreshResult(rows_written, error)
    log_rows = [
        (*stage, run.job_name, run.started_at, result.status) for stage in result.stages
    ]
    lake.append_for_run(
        REFRESH_LOG,
        create_local_dataframe(lake.spark, log_rows, _LOG_SCHEMA).coalesce(1),
        run,
    )
    if error and not isinstance(error, (SchemaError, NoBronzeFilesError)):
        raise error
    return result


def read_refreshes(lake: Lake) -> DataFrame:
    """Read the refresh log, with one row per run and stage."""
    return lake.read(REFRESH_LOG, f"{_LOG_SCHEMA}, run_id string")


def landing_to_gold(
    lake: Lake,
    run: Run,
    uploads: DataFrame | None = None,
    strict: bool = False,
    star_schema: bool = False,
) -> RefreshResult:
    """Ingest ``uploads`` (the landing folder by default) and rebuild silver and gold from all bronze files.

    Files with unexpected columns are quarantined, and an entity without files is treated as empty. With ``strict``,
    either case raises instead, leaving gold unchanged.
    """
    landing_to_bronze(lake, run, uploads)
    with BronzeSnapshot.scan(lake) as bronze:
        if not strict:
            bronze.set_aside_offenders()
        result = refresh(
            lake, run, bronze.required_rows if strict else bronze.rows, star_schema
        )
    if result.error:
        raise result.error
    return replace(result, bronze_files=_file_counts(bronze))


def _file_counts(bronze: BronzeSnapshot) -> dict[str, int]:
    return {name: files.count for name, files in bronze.by_entity.items()}


def refresh_with_quarantine_retry(lake: Lake, job_name: str) -> DataFrame:
    """Run a strict refresh, quarantine the files that fail the schema check, and run it again.

    Returns each attempt's stage results, with each entity's quarantined row count after that attempt.
    """
    with BronzeSnapshot.scan(lake) as bronze:
        first_attempt = _run_attempt(lake, job_name, bronze, number=1)
        bronze.set_aside_offenders()
        second_attempt = _run_attempt(lake, job_name, bronze, number=2)
    return create_local_dataframe(
        lake.spark, first_attempt + second_attempt, _ATTEMPT_SCHEMA
    )


def _run_attempt(
    lake: Lake, job_name: str, bronze: BronzeSnapshot, number: int
) -> list[tuple]:
    result = refresh(lake, Run.start(job_name), bronze.required_rows)
    counts = count_quarantined_rows(lake, ENTITIES)
    return [
        (number, stage.name, stage.status, stage.rows_written, counts.get(stage.name))
        for stage in result.stages
    ]


def get_lake_status(lake: Lake, file_counts: DataFrame | None = None) -> DataFrame:
    """Return each entity's usable bronze file count, latest audit counts and gold row count in a refreshed lake.

    Scans all of bronze to count its files, unless ``file_counts`` provides each entity's ``bronze_files``.
    """
    if file_counts is None:
        with BronzeSnapshot.scan(lake) as bronze:
            file_counts = create_local_dataframe(
                lake.spark, _file_counts(bronze).items(), FILE_COUNT_SCHEMA
            )
    latest_counts = [
        max_by(name, "audit_timestamp").alias(name) for name in COUNT_COLUMNS
    ]
    audits = read_audit(lake).groupBy("entity").agg(*latest_counts)
    gold_counts = union_by_name(
        read_gold(lake, entity).select(
            lit(entity.name).alias("entity"), count("*").alias("gold_count")
        )
        for entity in CORE_ENTITIES
    )
    return file_counts.join(audits, "entity").join(gold_counts, "entity", "left")
