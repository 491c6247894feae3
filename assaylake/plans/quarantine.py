"""Rejected rows, stored under ``quarantine/<reason>/<entity>`` and partitioned by ``run_id``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from assaylake.entities import Entity
from assaylake.operators.joins import union_by_name
from assaylake.operators.validation import REASON_COLUMN, REASONS, raw_text_columns
from assaylake.session import cached, run_in_parallel
from assaylake.sources.lake import Lake, Run
from assaylake.sources.literal import create_local_dataframe


def quarantine_dataset(entity: Entity, reason: str) -> str:
    return f"quarantine/{reason}/{entity.name}"


def classified_schema(entity: Entity) -> str:
    """Return the DDL schema of a classified row: typed columns, any raw text columns and the rejection reason."""
    return ", ".join(
        [
            entity.schema,
            *(f"{name} string" for name in [*raw_text_columns(entity), REASON_COLUMN]),
        ]
    )


def _stored_columns(entity: Entity) -> list[str]:
    return [*entity.columns, *raw_text_columns(entity), REASON_COLUMN]


def write_reasons(
    lake: Lake, run: Run, entity: Entity, rows: DataFrame, reasons: Iterable[str]
) -> None:
    """Write the run's rejected rows for each given reason. ``rows`` is scanned once per reason.

    On a rerun, partitions that this run previously wrote for other reasons are cleared.
    """
    timestamped = rows.select(
        *_stored_columns(entity), lit(run.started_at).alias("quarantine_timestamp")
    )

    def write_partition(reason: str) -> None:
        lake.append_for_run(
            quarantine_dataset(entity, reason),
            timestamped.where(col(REASON_COLUMN) == reason),
            run,
        )

    existing_reasons = (
        reason
        for reason in REASONS
        if lake.exists(f"{quarantine_dataset(entity, reason)}/run_id={run.id}")
    )
    run_in_parallel(
        lake.spark,
        (partial(write_partition, reason) for reason in {*reasons, *existing_reasons}),
    )


def quarantine(lake: Lake, run: Run, entity: Entity, rejected: DataFrame) -> None:
    """Append rejected rows by ``validation_reason``. No dataset is created for a reason with no rows."""
    with cached(rejected.select(_stored_columns(entity))) as rows:
        write_reasons(
            lake, run, entity, rows, rows.agg(collect_set(REASON_COLUMN)).first()[0]
        )


def quarantine_once(lake: Lake, run: Run, entity: Entity, rejected: DataFrame) -> None:
    """Quarantine a batch's rejected rows unless this run already has, so that replays are idempotent."""
    marker = f"state/quarantined/{entity.name}/{run.id}"
    if not lake.exists(marker):
        quarantine(lake, run, entity, rejected)
        lake.mark(marker)


def _existing_datasets(lake: Lake, entity: Entity) -> list[str]:
    return [
        dataset
        for reason in REASONS
        if lake.exists(dataset := quarantine_dataset(entity, reason))
    ]


def read_quarantine(lake: Lake, entity: Entity) -> DataFrame:
    """Read an entity's quarantined rows across all reasons and runs."""
    schema = (
        f"{classified_schema(entity)}, quarantine_timestamp timestamp, run_id string"
    )
    dfs = [lake.read(dataset, schema) for dataset in _existing_datasets(lake, entity)]
    return union_by_name(dfs) if dfs else create_local_dataframe(lake.spark, [], schema)


def count_quarantined_rows(lake: Lake, entities: Sequence[Entity]) -> dict[str, int]:
    """Count each entity's quarantined rows across all reasons and runs."""
    zero_counts = {entity.name: 0 for entity in entities}
    dfs = [
        read_quarantine(lake, entity).select(lit(entity.name).alias("entity"))
        for entity in entities
        if _existing_datasets(lake, entity)
    ]
    return (
        zero_counts | dict(union_by_name(dfs).groupBy("entity").count().collect())
        if dfs
        else zero_counts
    )
