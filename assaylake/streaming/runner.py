"""Build and run streaming queries, with checkpoints stored in the lake alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from assaylake.entities import Entity
from assaylake.operators.validation import filter_invalid_rows
from assaylake.plans.quarantine import quarantine_once
from assaylake.sources.batches import KeyedTable
from assaylake.sources.lake import Lake, Run

_POLL_SECONDS = 1


def build_batch_writer(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a stream writer that calls ``process_batch`` with each micro-batch's new or updated rows."""
    checkpoint_path = lake.path(f"state/streams/{name}")
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )


def build_aggregate_writer(
    lake: Lake, name: str, aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a stream writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark only commits aggregation state if the batch is evaluated, so force evaluation even on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    return build_batch_writer(lake, name, aggregated_df, upsert_batch)


def create_batch_run(name: str, batch_id: int) -> Run:
    """Create a run with a deterministic id, so a replayed batch overwrites the output of its earlier attempt."""
    return Run.start(name, f"{name}-{batch_id:08d}")


def build_quarantine_writer(
    lake: Lake, name: str, entity: Entity, typed_df: DataFrame
) -> DataStreamWriter:
    """Build a stream writer that appends invalid rows to quarantine as they arrive."""

    def quarantine_batch(invalid_df: DataFrame, batch_id: int) -> None:
        quarantine_once(lake, create_batch_run(name, batch_id), entity, invalid_df)

    return build_batch_writer(
        lake,
        f"{name}_quarantine",
        filter_invalid_rows(typed_df, entity),
        quarantine_batch,
    )


def run_streams(
    writers: Sequence[DataStreamWriter], trigger_interval: str | None = None
) -> None:
    """Start or resume the streams and process all available input. With a trigger interval, run until one fails."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        queries.extend(writer.trigger(**trigger).start() for writer in writers)
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
