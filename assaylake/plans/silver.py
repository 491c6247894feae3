"""Bronze to silver: classify every row once, then write silver, quarantine and audit counts from the result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from assaylake.entities import ENTITIES, Entity
from assaylake.operators.validation import (
    LINEAGE_COLUMNS,
    REASON_COLUMN,
    REASONS,
    require_columns,
    classify_with_duplicate_keys,
    find_duplicate_keys,
    cast_to_schema,
)
from assaylake.plans.bronze import BronzeSnapshot
from assaylake.plans.quarantine import write_reasons
from assaylake.session import cached, run_in_parallel, started
from assaylake.sources.lake import Lake, Run
from assaylake.sources.literal import create_local_dataframe

QUALITY_AUDIT = "audit/data_quality"
COUNT_COLUMNS = (
    "source_count",
    "null_count",
    "duplicate_count",
    "business_rule_count",
    "silver_count",
)
_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_AUDIT_SCHEMA = f"{_COUNT_SCHEMA}, audit_timestamp timestamp, job_name string, run_id string, entity string"

# Returns an entity's raw rows, or raises if they cannot be loaded.
BronzeSource = Callable[[Entity], DataFrame]

log = logging.getLogger(__name__)


class AuditCounts(NamedTuple):
    """An entity's row counts by validation outcome for one run. The last four sum to ``source_count``."""

    source_count: int
    null_count: int
    duplicate_count: int
    business_rule_count: int
    silver_count: int


class _ValidationResult(NamedTuple):
    """An entity's cached silver and rejected rows, and the number of rejected rows for each reason that occurs."""

    passed: DataFrame
    rejected: DataFrame
    rejections: dict[str, int]


def silver_dataset(entity: Entity) -> str:
    return f"silver/{entity.name}"


def read_silver(lake: Lake, entity: Entity) -> DataFrame:
    """Read an entity's silver table. Raises if the dataset is missing or its last write was interrupted."""
    silver_df = lake.read(silver_dataset(entity), entity.schema)
    if not lake.is_written(silver_dataset(entity)):
        raise FileNotFoundError(
            f"{lake.path(silver_dataset(entity))} was not written to the end; repeat that run"
        )
    return silver_df.select(entity.columns)


def write_silver(lake: Lake, entity: Entity, rows: DataFrame) -> DataFrame:
    return lake.replace(silver_dataset(entity), rows.select(entity.columns))


def read_audit(lake: Lake) -> DataFrame:
    """Read the audit counts of all runs, with one row per run and entity."""
    return lake.read(QUALITY_AUDIT, _AUDIT_SCHEMA)


def bronze_to_silver(
    lake: Lake,
    run: Run,
    source: BronzeSource | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Validate the entities from ``source`` (the bronze CSV folders by default) and return the run's audit counts.

    Each run overwrites silver and appends to quarantine and audit. The first entity that fails stops the run:
    earlier entities are not rolled back, and later ones are left unchanged.
    """
    if source is None:
        with BronzeSnapshot.scan(lake, entities) as bronze:
            return bronze_to_silver(lake, run, bronze.required_rows, entities)
    for entity, audit in publish_in_order(lake, run, source, entities):
        log.info("%s %s: %s %s", run.job_name, run.id, entity.name, audit)
    return (
        read_audit(lake)
        .where(col("run_id") == run.id)
        .select("entity", *COUNT_COLUMNS, "audit_timestamp")
    )


def publish_in_order(
    lake: Lake, run: Run, source: BronzeSource, entities: Sequence[Entity]
) -> Iterator[tuple[Entity, AuditCounts]]:
    """Publish the entities sequentially, yielding each with its audit counts once it is written.

    Only the writes are ordered. Validation runs concurrently because it does not modify the lake.
    Audit rows are written last, even after a failure, so each one guarantees that its entity's rows were written.
    """
    published: dict[Entity, AuditCounts] = {}
    bronze, load_error = _load_until_failure(source, entities)
    with ExitStack() as cleanup:
        cleanup.callback(_append_audit, lake, run, published)
        validation_tasks = [
            partial(_validate_entity, raw, entity, cleanup)
            for entity, raw in bronze.items()
        ]
        with started(lake.spark, validation_tasks) as futures:
            for entity, future in zip(bronze, futures):
                published[entity] = _write_rows(lake, run, entity, future.result())
                yield entity, published[entity]
    if load_error:
        raise load_error


def _load_until_failure(
    source: BronzeSource, entities: Sequence[Entity]
) -> tuple[dict[Entity, DataFrame], Exception | None]:
    """Load entities until one fails to load or fails the schema check; return the loaded rows and any error."""
    loaded = {}
    for entity in entities:
        try:
            loaded[entity] = require_columns(source(entity), entity)
        except Exception as error:
            return loaded, error
    return loaded, None


def _validate_entity(
    raw: DataFrame, entity: Entity, caches: ExitStack
) -> _ValidationResult:
    typed = cast_to_schema(raw.drop(*LINEAGE_COLUMNS), entity)
    duplicate_keys = caches.enter_context(cached(find_duplicate_keys(typed, entity)))
    classified = caches.enter_context(
        cached(classify_with_duplicate_keys(typed, entity, duplicate_keys))
    )
    # Cache the rejected rows separately: they are a small subset and are scanned once per reason.
    rejected = caches.enter_context(cached(classified.where(isnotnull(REASON_COLUMN))))
    return _ValidationResult(
        classified.where(isnull(REASON_COLUMN)),
        rejected,
        dict(rejected.groupBy(REASON_COLUMN).count().collect()),
    )


def _write_rows(
    lake: Lake, run: Run, entity: Entity, result: _ValidationResult
) -> AuditCounts:
    actions = [
        result.passed.count,
        partial(write_silver, lake, entity, result.passed),
        partial(write_reasons, lake, run, entity, result.rejected, result.rejections),
    ]
    silver_count, *_ = run_in_parallel(lake.spark, actions)
    rejection_counts = [result.rejections.get(reason, 0) for reason in REASONS]
    return AuditCounts(
        sum(rejection_counts) + silver_count, *rejection_counts, silver_count
    )


def _append_audit(lake: Lake, run: Run, audits: Mapping[Entity, AuditCounts]) -> None:
    rows = [
        (*audit, run.started_at, run.job_name, run.id, entity.name)
        for entity, audit in audits.items()
    ]
    if rows:
        lake.replace_partitions(
            QUALITY_AUDIT,
            create_local_dataframe(lake.spark, rows, _AUDIT_SCHEMA),
            ["run_id", "entity"],
        )
