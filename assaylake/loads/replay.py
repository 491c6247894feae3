"""Quarantine replay: repair common errors in quarantined transactions and release rows that then pass validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    struct,
    unix_micros,
)

from assaylake.entities import TRANSACTION
from assaylake.functions.casts import parse_loose_date
from assaylake.functions.text import trimmed_upper
from assaylake.operators.joins import lookup_join
from assaylake.operators.validation import (
    REASON_COLUMN,
    REASONS,
    breaks_any_rule,
    filter_complete_rows,
    is_incomplete,
    filter_unique_keys,
)
from assaylake.plans.quarantine import quarantine_dataset, read_quarantine
from assaylake.plans.silver import read_audit, read_silver, silver_dataset
from assaylake.session import run_in_parallel
from assaylake.sources.lake import Lake

_PLANNED, _FINISHED = "_PLANNED", "_FINISHED"


def _repairs() -> dict[str, Column]:
    return {
        "status": trimmed_upper("status"),
        "transaction_date": coalesce(
            "transaction_date", parse_loose_date(col("transaction_date_text"))
        ),
    }


def releasable_rows(quarantined_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the repaired rows that can be added to silver, each with its number of identical ``copies``.

    Exact duplicates are collapsed into one row. Conflicting versions of a key are never released.
    """
    repaired_df = filter_complete_rows(
        quarantined_df.withColumns(_repairs()), TRANSACTION
    )
    deduplicated_df = repaired_df.groupBy(*TRANSACTION.columns).agg(
        count("*").alias("copies")
    )
    valid_df = filter_unique_keys(deduplicated_df, TRANSACTION.key).where(
        ~breaks_any_rule(TRANSACTION)
    )
    return valid_df.join(silver_df, "transaction_id", "left_anti")


def _remaining_quarantined_rows(
    quarantined_df: DataFrame, released_df: DataFrame
) -> DataFrame:
    """Return the quarantined rows not represented by a released row, with their original values."""
    repaired_df = quarantined_df.withColumn("original", struct("*")).withColumns(
        _repairs()
    )
    joined_df = lookup_join(
        repaired_df, released_df.select("transaction_id", "copies"), ["transaction_id"]
    )
    return joined_df.where(isnull("copies") | is_incomplete(TRANSACTION)).select(
        "original.*"
    )


def replay_quarantine(lake: Lake) -> DataFrame:
    """Move the repairable transactions of the latest validation run from quarantine to silver and return them.

    The released and remaining rows are staged under ``state`` before any table is modified, so if a replay is
    interrupted during any write, the next call resumes it. Once it has completed, further calls release nothing.
    """
    if lake.folders(silver_dataset(TRANSACTION)):
        raise ValueError(
            "Silver transactions are loaded incrementally, and the next load would undo a replay."
        )
    audit_df = read_audit(lake).where(col("entity") == TRANSACTION.name)
    run_id, audit_micros = audit_df.agg(
        max_by("run_id", "audit_timestamp"), unix_micros(F.max("audit_timestamp"))
    ).first()
    state_dir = f"state/replays/{run_id}/{audit_micros}"
    if not lake.exists(f"{state_dir}/{_PLANNED}"):
        quarantined_df = (
            read_quarantine(lake, TRANSACTION)
            .where(col("run_id") == run_id)
            .drop("run_id")
        )
        released_df = lake.replace(
            f"{state_dir}/released",
            releasable_rows(quarantined_df, read_silver(lake, TRANSACTION)),
        )
        lake.replace(
            f"{state_dir}/remaining",
            _remaining_quarantined_rows(quarantined_df, released_df),
        )
        lake.mark(f"{state_dir}/{_PLANNED}")
    released_df = lake.read(f"{state_dir}/released")
    if lake.exists(f"{state_dir}/{_FINISHED}"):
        return released_df.limit(0)
    _apply_replay(lake, run_id, released_df, lake.read(f"{state_dir}/remaining"))
    lake.mark(f"{state_dir}/{_FINISHED}")
    return released_df


def _apply_replay(
    lake: Lake, run_id: str, released_df: DataFrame, remaining_df: DataFrame
) -> None:
    new_df = released_df.join(
        read_silver(lake, TRANSACTION), "transaction_id", "left_anti"
    )
    lake.append(silver_dataset(TRANSACTION), new_df.drop("copies"))
    partition_paths = {
        reason: f"{quarantine_dataset(TRANSACTION, reason)}/run_id={run_id}"
        for reason in REASONS
    }
    rewrites = [
        partial(lake.replace, path, remaining_df.where(col(REASON_COLUMN) == reason))
        for reason, path in partition_paths.items()
        if lake.exists(path)
        or not remaining_df.where(col(REASON_COLUMN) == reason).isEmpty()
    ]
    run_in_parallel(lake.spark, rewrites)
