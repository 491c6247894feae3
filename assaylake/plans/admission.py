"""Landing to bronze: validate each upload and copy it, byte for byte, to the bronze or the rejected folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_format,
    lit,
    struct,
    to_date,
    when,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions.dates import is_in_dates, month_of
from assaylake.functions.object_keys import sanitize_key
from assaylake.operators.admission import (
    UPLOAD_KEY,
    check_headers,
    validate_blocks,
    validate_uploads,
    filter_landing_uploads,
    flag_latest_per_destination,
    has_valid_entity_path,
    upload_order,
)
from assaylake.operators.joins import union_by_name
from assaylake.session import cached, materialize
from assaylake.sources import objects
from assaylake.sources.lake import Lake, Run
from assaylake.sources.landing import list_landing_files
from assaylake.sources.literal import create_local_dataframe

ADMISSION_LOG = "audit/admissions"
RUN_LOG = "audit/admission_runs"
_COUNTED_UPLOADS = "state/counted_uploads"

_LOGGED_UPLOAD_SCHEMA = (
    "upload_id bigint, object_key string, landed_at timestamp, entity string, valid boolean, destination string, "
    "stored_key string, run_id string"
)
# Marker file written next to a run's validation results once all its files are copied.
_ROUTED_MARKER = "_ROUTED"

log = logging.getLogger(__name__)


def landing_to_bronze(
    lake: Lake,
    run: Run,
    uploads: DataFrame | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Ingest ``uploads`` (by default, all files in the landing folder) and return the run's validation results.

    Uploads either include their bytes as ``content``, or are a listing of files in the landing folder, which are left
    in place. The results, including rejection reasons, are appended to ``audit/admissions``.
    That log also prevents an upload from overwriting a newer one from an earlier run. Its ``stored_key`` is the
    sanitized ``destination`` actually written, which differs only if the storage system would reject the name.
    """
    uploads = list_landing_files(lake) if uploads is None else uploads
    admit = _admit_from_content if "content" in uploads.columns else _admit_from_listing
    results_df = admit(lake, run, uploads, entities)
    lake.mark(f"{ADMISSION_LOG}/run_id={run.id}/{_ROUTED_MARKER}")
    return results_df.withColumn("run_id", lit(run.id))


def list_new_files(lake: Lake, run: Run) -> DataFrame:
    """List the landing files, excluding uploads that another run has already validated and copied."""
    completed_partitions = {
        marker.split("/")[-2]
        for marker in lake.glob(f"{ADMISSION_LOG}/*/{_ROUTED_MARKER}")
    }
    incomplete_run_ids = [
        folder.removeprefix("run_id=")
        for folder in lake.folders(ADMISSION_LOG)
        if folder not in completed_partitions
    ]
    processed_df = read_admission_log(lake).where(
        ~col("run_id").isin(run.id, *incomplete_run_ids)
    )
    return list_landing_files(lake).join(processed_df, UPLOAD_KEY, "left_anti")


def read_landing_times(lake: Lake) -> DataFrame:
    """Return the latest ``landed_at`` for each destination ``object_key`` in the admission log."""
    by_destination = read_admission_log(lake).groupBy(
        coalesce("stored_key", "destination").alias("object_key")
    )
    return by_destination.agg(F.max("landed_at").alias("landed_at"))


def _admit_from_content(
    lake: Lake, run: Run, uploads: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    results_df = _log_validation_results(
        lake, run, validate_uploads(uploads, entities).drop("content"), upload_order()
    )
    # Most uploads go to bronze. Join only the exceptions to the file contents, so that Spark can usually broadcast them.
    exceptions_df = materialize(
        results_df.where("NOT (valid AND kept)").select(
            *UPLOAD_KEY, "destination", "kept"
        )
    )
    routed_df = (
        filter_landing_uploads(uploads)
        .join(exceptions_df, UPLOAD_KEY, "left")
        .fillna({"kept": True})
    )
    destination = coalesce(
        "destination", concat_ws("/", lit("bronze"), "entity", "file_name")
    )
    objects.write_files(
        lake, _filter_uploads_to_copy(routed_df.withColumn("destination", destination))
    )
    return results_df


def _admit_from_listing(
    lake: Lake, run: Run, files: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    with Lake.temporary(lake.spark) as workspace:
        # Write the listing to storage so that a retried task sees the same files as its first attempt.
        listing_df = workspace.replace("listing", files)
        readable_df = listing_df.where(has_valid_entity_path(entities))
        file_count, total_bytes = readable_df.agg(
            count("*"), F.sum("file_size")
        ).first()
        blocks_df = objects.read_line_blocks(
            lake,
            readable_df,
            objects.estimate_read_tasks(lake, file_count, total_bytes or 0),
        )
        invalid_paths_df = listing_df.where(
            ~has_valid_entity_path(entities)
        ).withColumn("offset", lit(0))
        # The ids of listed files are hashes, so use the object key to break timestamp ties.
        sort_key = struct("landed_at", "object_key")
        results_df = _log_validation_results(
            lake,
            run,
            validate_blocks(union_by_name([blocks_df, invalid_paths_df]), entities),
            sort_key,
        )
    objects.copy_files(lake, _filter_uploads_to_copy(results_df))
    return results_df


def _log_validation_results(
    lake: Lake, run: Run, results_df: DataFrame, sort_key: Column
) -> DataFrame:
    is_valid = col("valid")
    history_df = read_admission_log(lake).where(col("run_id") != run.id)
    stored_key = sanitize_key(col("destination"), lake.longest_name_bytes)
    with cached(results_df):
        accepted_count, rejected_count = results_df.agg(
            count_if(is_valid), count_if(~is_valid)
        ).first()
        entries_df = flag_latest_per_destination(
            results_df, history_df, sort_key
        ).withColumn("stored_key", stored_key)
        logged_df = lake.append_for_run(ADMISSION_LOG, entries_df, run)
    log.info(
        "%s %s: %d files accepted, %d rejected; see %s",
        run.job_name,
        run.id,
        accepted_count,
        rejected_count,
        ADMISSION_LOG,
    )
    return logged_df


def _filter_uploads_to_copy(results_df: DataFrame) -> DataFrame:
    """Return the uploads to copy. Keys ending in a slash are folder markers, so they are skipped."""
    return results_df.where("kept AND file_name != ''")


def read_admission_log(lake: Lake) -> DataFrame:
    """Read the main columns of the validation results from all runs."""
    if not lake.exists(ADMISSION_LOG):
        return create_local_dataframe(lake.spark, [], _LOGGED_UPLOAD_SCHEMA)
    return lake.read(ADMISSION_LOG, _LOGGED_UPLOAD_SCHEMA)


def summarize_daily_runs(checked_df: DataFrame) -> DataFrame:
    """Summarize each landing date as one run, marked failed if an accepted file would fail the silver job."""
    is_valid = col("valid")

    def sum_accepted(column: str) -> Column:
        return F.sum(when(is_valid, col(column)).otherwise(0))

    return checked_df.groupBy("month", to_date("landed_at").alias("run_date")).agg(
        date_format(F.max("landed_at"), "'RUN-'yyyyMMdd-HHmmss-SSSSSS").alias("run_id"),
        when(bool_or(is_valid & ~col("passes")), "FAILED")
        .otherwise("SUCCEEDED")
        .alias("status"),
        count_if(is_valid).alias("files_accepted"),
        count_if(~is_valid).alias("files_rejected"),
        sum_accepted("file_size").alias("bytes_accepted"),
        sum_accepted("record_count").alias("records_accepted"),
    )


def record_daily_runs(lake: Lake, results_df: DataFrame) -> DataFrame:
    """Add the uploads to the totals in ``audit/admission_runs`` (one row per day) and return the full log.

    This is idempotent: each upload is counted once, so a day can be reprocessed or recorded in several batches.
    """
    metrics_df = check_headers(results_df).select(
        *UPLOAD_KEY, "landed_at", "valid", "passes", "file_size", "record_count"
    )
    batch_df = materialize(metrics_df.withColumn("month", month_of("landed_at")))
    lake.append_new(_COUNTED_UPLOADS, batch_df, UPLOAD_KEY)
    # Safe to collect: there is at most one value per calendar month.
    months = batch_df.agg(collect_set(col("month").cast("string"))).first()[0]
    runs_df = summarize_daily_runs(
        lake.read(_COUNTED_UPLOADS, batch_df.schema).where(is_in_dates("month", months))
    )
    lake.replace_months(RUN_LOG, runs_df)
    return (
        lake.read(RUN_LOG, runs_df.schema) if lake.exists(RUN_LOG) else runs_df
    ).drop("month")
