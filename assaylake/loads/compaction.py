"""Compact many small bronze CSV files into a few large Parquet files, preserving every row.

Compactions alternate between two directories. Each writes to the inactive one and is published by committing its
report, only after row counts are reconciled. Readers therefore never see a partial compaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions.dates import month_of
from assaylake.operators.bronze_csv import bound_rows
from assaylake.operators.joins import union_by_name
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.batches import BatchLog
from assaylake.sources.lake import Lake

CSV_BYTES_PER_FILE = 128 * 2**20

_REPORT_SCHEMA = "entity string, month date, input_files bigint, input_bytes bigint, row_count bigint, output_files bigint"


class RowCountMismatch(RuntimeError):
    """Raised when the compacted row count does not match the source row count."""


def _compaction_log(lake: Lake) -> BatchLog:
    return BatchLog(lake, "audit/compactions", _REPORT_SCHEMA)


def _compacted_dataset(compaction: int, entity: Entity) -> str:
    return f"compacted/{('even', 'odd')[compaction % 2]}/{entity.name}"


def read_compacted(lake: Lake, entity: Entity) -> DataFrame:
    """Read the entity's untyped rows from the latest published compaction, with ``file_name`` and ``month``."""
    published = _compaction_log(lake).batches()
    if not published:
        raise FileNotFoundError(f"No compaction has been published under {lake.root}")
    return lake.read(
        _compacted_dataset(published[-1], entity),
        f"file_name string, {entity.text_schema}, month date",
    )


def compact(
    lake: Lake,
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    bytes_per_file: int = CSV_BYTES_PER_FILE,
) -> DataFrame:
    """Compact the files by entity and landing month, and return one report row per entity and month.

    ``lines`` is the output of ``BronzeFolder.lines``. It is counted in one pass and shuffled once in a second pass.
    Each month gets at most ``ceil(input_bytes / bytes_per_file)`` output files.
    """
    compaction_log = _compaction_log(lake)
    compaction = len(compaction_log.batches())
    sources = lines.withColumn("month", month_of("landed_at"))
    inputs = materialize(_input_totals(sources))
    file_plan = inputs.select(
        "entity", "month", ceil(col("input_bytes") / bytes_per_file).alias("parts")
    )
    # Safe to broadcast: the plan has one small row per entity and calendar month.
    assigned = sources.join(broadcast(file_plan), ["entity", "month"])
    outputs = run_in_parallel(
        lake.spark,
        (
            partial(_compact_entity, lake, compaction, assigned, entity)
            for entity in entities
        ),
    )
    report = materialize(
        inputs.join(union_by_name(outputs), ["entity", "month"], "left").fillna(0)
    )
    mismatch = report.where("row_count != source_rows").first()
    if mismatch:
        raise RowCountMismatch(
            f"{mismatch.entity} {mismatch.month}: wrote {mismatch.row_count} of {mismatch.source_rows} rows"
        )
    return compaction_log.commit(compaction, report)


def _input_totals(sources: DataFrame) -> DataFrame:
    row_count = count_if("is_data").alias("rows")
    per_file = sources.groupBy("entity", "month", "file_name", "file_size").agg(
        row_count
    )
    return per_file.groupBy("entity", "month").agg(
        count("*").alias("input_files"),
        F.sum("file_size").alias("input_bytes"),
        F.sum("rows").alias("source_rows"),
    )


def _compact_entity(
    lake: Lake, compaction: int, assigned: DataFrame, entity: Entity
) -> DataFrame:
    """Write one entity, then read it back and return its row and file counts per month."""
    lines = assigned.where(col("entity") == entity.name)
    rows = bound_rows(lines, entity.columns, keep=["file_name", "month", "parts"])
    bucket = pmod(xxhash64("file_name", *entity.columns), col("parts"))
    written = lake.replace(
        _compacted_dataset(compaction, entity),
        rows.repartition("month", bucket).drop("parts"),
        ["month"],
    )
    per_file = written.groupBy("month", col("_metadata.file_path")).count()
    return per_file.groupBy(lit(entity.name).alias("entity"), "month").agg(
        F.sum("count").alias("row_count"), count("*").alias("output_files")
    )
