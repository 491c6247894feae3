"""Daily loads driven by a high watermark on ``updated_at``, retaining the rows such loads would silently skip."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)

from assaylake.entities import Entity
from assaylake.functions.casts import parse_timestamp
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import LINEAGE_COLUMNS
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.batches import BatchLog
from assaylake.sources.lake import Lake
from assaylake.sources.tables import LINEAGE_SCHEMA

ALLOWED_LAG = timedelta(hours=72)
LOADED, LATE, UNSTAMPED = KINDS = ("loaded", "late", "unstamped")


def _with_event_time(raw_df: DataFrame) -> DataFrame:
    """Add the load date and event time, nulling any event time later than the landing time.

    A row cannot change after it landed, and trusting such a timestamp would push the watermark into the future.
    """
    updated_at = parse_timestamp(col("updated_at"))
    event_time = when(updated_at <= col("landed_at"), updated_at)
    return raw_df.withColumns({"load_date": to_date("landed_at"), "stamp": event_time})


def _daily_watermarks(files_df: DataFrame) -> DataFrame:
    """Return one row per landing date with its watermark, the maximum event time of all earlier dates."""
    daily_max_df = files_df.groupBy(to_date("landed_at").alias("load_date")).agg(
        F.max("newest").alias("newest")
    )
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return daily_max_df.select(
        "load_date", F.max("newest").over(prior_days_window).alias("high_mark")
    )


def _filter_new_rows(raw_df: DataFrame, loaded_files_df: DataFrame) -> DataFrame:
    """Return the rows that landed after the last loaded file, or at the same time but in a different file."""
    max_landed_micros = loaded_files_df.agg(unix_micros(F.max("landed_at"))).first()[0]
    if max_landed_micros is None:
        return raw_df
    max_landed_at = timestamp_micros(lit(max_landed_micros))
    last_files_df = materialize(
        loaded_files_df.where(col("landed_at") == max_landed_at).select(
            *LINEAGE_COLUMNS
        )
    )
    return lookup_join(
        raw_df.where(col("landed_at") >= max_landed_at),
        last_files_df,
        LINEAGE_COLUMNS,
        "left_anti",
    )


def _classify_by_lag(
    events_df: DataFrame, watermarks_df: DataFrame, allowed_lag: timedelta
) -> DataFrame:
    # Safe to broadcast: the watermarks have one small row per calendar day.
    joined_df = events_df.join(broadcast(watermarks_df), "load_date")
    kind = when(isnull("stamp"), UNSTAMPED).when(
        col("lag_seconds") > allowed_lag.total_seconds(), LATE
    )
    with_lag_df = joined_df.withColumn(
        "lag_seconds", unix_seconds("high_mark") - unix_seconds("stamp")
    )
    return with_lag_df.withColumn("kind", kind.otherwise(LOADED)).drop("stamp")


def load_by_watermark(
    lake: Lake, entity: Entity, raw_df: DataFrame, allowed_lag: timedelta = ALLOWED_LAG
) -> DataFrame:
    """Load the rows landed since the last call, as one load per landing date, and return a summary row per load.

    Rows are written to ``loads/<entity>/loaded``, or to ``loads/<entity>/held_back`` if they lag the watermark by more
    than ``allowed_lag`` or lack a valid event time. Each file's maximum event time is committed last and determines
    the watermarks. A day split across several calls is classified and reported as if it had arrived in one.
    """
    base_dir = f"loads/{entity.name}"
    file_log = BatchLog(
        lake, f"{base_dir}/marks", f"{LINEAGE_SCHEMA}, newest timestamp"
    )
    batch_id = len(file_log.batches())
    loaded_files_df = file_log.read()
    events_df = _with_event_time(_filter_new_rows(raw_df, loaded_files_df))
    new_files_df = materialize(
        events_df.groupBy(*LINEAGE_COLUMNS).agg(F.max("stamp").alias("newest"))
    )
    classified_df = _classify_by_lag(
        events_df,
        materialize(_daily_watermarks(union_by_name([loaded_files_df, new_files_df]))),
        allowed_lag,
    )
    output_filters = {
        f"{base_dir}/loaded": col("kind") == LOADED,
        f"{base_dir}/held_back": col("kind") != LOADED,
    }
    writes = (
        partial(
            lake.replace, f"{dataset}/batch={batch_id}", classified_df.where(condition)
        )
        for dataset, condition in output_filters.items()
    )
    run_in_parallel(lake.spark, writes)
    first_load_date = (
        file_log.commit(batch_id, new_files_df)
        .agg(to_date(F.min("landed_at")).cast("string"))
        .first()[0]
    )

    written_df = union_by_name(
        lake.read(dataset, classified_df.schema) for dataset in output_filters
    )
    return (
        written_df.where(col("load_date") >= lit(first_load_date).cast("date"))
        .groupBy("load_date", "high_mark")
        .agg(
            count("*").alias("source_rows"),
            *(count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in KINDS),
            F.max(when(col("kind") == LATE, col("lag_seconds"))).alias(
                "worst_lag_seconds"
            ),
        )
    )
