"""Upsert a delivery of files into the silver layer, inserting new ids and rejecting stale updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from assaylake.entities import Entity
from assaylake.functions.csv_text import split_fields
from assaylake.functions.object_keys import entity_of
from assaylake.operators.admission import (
    UPLOAD_KEY,
    check_headers,
    filter_landing_uploads,
)
from assaylake.operators.bronze_csv import (
    bound_rows,
    parse_csv_rows,
    is_data,
    header_positions,
)
from assaylake.operators.joins import lookup_join
from assaylake.operators.validation import (
    filter_valid_rows,
    cast_to_schema,
    filter_invalid_rows,
)
from assaylake.operators.versions import get_latest_versions
from assaylake.plans.admission import landing_to_bronze
from assaylake.plans.bronze import BRONZE
from assaylake.plans.quarantine import quarantine
from assaylake.plans.silver import read_silver, silver_dataset, write_silver
from assaylake.session import cached, materialize
from assaylake.sources.lake import Lake, Run
from assaylake.sources.lines import path_to_object_key, read_lines


def upsert_rows(existing: DataFrame, incoming: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per key in either input, with the ``action`` taken: inserted, untouched, updated or stale.

    The latest incoming version replaces an existing row only if its ``updated_at`` is strictly later, with nulls
    ordered first. Rows are never deleted.
    """
    row = struct(*entity.columns)
    latest = get_latest_versions(incoming, entity, by=entity.key).select(
        *entity.key, row.alias("new")
    )
    joined = existing.select(*entity.key, row.alias("old")).join(
        latest, list(entity.key), "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .when(struct("new.updated_at") > struct("old.updated_at"), "updated")
        .otherwise("stale")
    )
    merged_row = when(action.isin("inserted", "updated"), col("new")).otherwise(
        col("old")
    )
    return joined.select(merged_row.alias("row"), action.alias("action")).select(
        "row.*", "action"
    )


def read_bronze_rows(lake: Lake, entity: Entity, manifest: DataFrame) -> DataFrame:
    """Read untyped rows from the bronze files listed by ``stored_key`` in ``manifest``, with their ``landed_at``."""
    all_lines = read_lines(lake, [f"{BRONZE}/{entity.name}"])
    keyed = all_lines.select(
        path_to_object_key(lake, "path").alias("stored_key"), "block", "number", "line"
    )
    # Materialize because line numbers are only consistent within a single scan.
    lines = materialize(
        lookup_join(
            keyed, manifest.select("stored_key", "landed_at"), ["stored_key"], "inner"
        )
    )
    first_lines = (
        lines.where("block = 0")
        .groupBy("stored_key")
        .agg(F.min(struct("number", "line")).alias("first"))
    )
    headers = first_lines.withColumn("header", split_fields(col("first.line"))).select(
        "stored_key",
        col("first.number").alias("first_number"),
        header_positions(lit(list(entity.columns))),
    )
    is_first_line = (col("block") == 0) & (col("number") == col("first_number"))
    flagged = lookup_join(lines, headers, ["stored_key"], "inner").withColumn(
        "is_data", is_data(is_first_line)
    )
    return bound_rows(flagged, entity.columns, keep=["landed_at"])


def _read_usable_rows(
    lake: Lake, entity: Entity, uploads: DataFrame, check_results: DataFrame
) -> DataFrame:
    is_usable = expr("valid AND kept AND passes")
    if "content" in uploads.columns:
        # Few uploads are excluded, so Spark can usually broadcast their keys and avoid shuffling file contents.
        excluded = materialize(check_results.where(~is_usable).select(UPLOAD_KEY))
        return parse_csv_rows(
            filter_landing_uploads(uploads).join(excluded, UPLOAD_KEY, "left_anti"),
            entity.columns,
            keep=["landed_at"],
        )
    return read_bronze_rows(lake, entity, check_results.where(is_usable))


def merge_delivery(
    lake: Lake, run: Run, entity: Entity, uploads: DataFrame
) -> DataFrame:
    """Ingest the entity's uploads, upsert their valid rows into silver and return the merged rows.

    ``uploads`` either includes the file contents or is a listing of the landing directory.

    Silver is both input and output, so the merged rows are staged under ``state`` first. If a merge is interrupted
    while overwriting silver, the next merge restores it from the staged rows.
    """
    staging_dataset = f"state/merged/{entity.name}"
    if lake.is_written(staging_dataset) and not lake.is_written(silver_dataset(entity)):
        write_silver(lake, entity, lake.read(staging_dataset))
    entity_uploads = uploads.where(entity_of(col("object_key")) == entity.name)
    check_results = check_headers(
        landing_to_bronze(lake, run, entity_uploads, [entity]), [entity]
    )
    with cached(
        cast_to_schema(
            _read_usable_rows(lake, entity, entity_uploads, check_results), entity
        )
    ) as typed:
        quarantine(lake, run, entity, filter_invalid_rows(typed, entity))
        merged = lake.replace(
            staging_dataset,
            upsert_rows(
                read_silver(lake, entity), filter_valid_rows(typed, entity), entity
            ),
        )
    write_silver(lake, entity, merged)
    return merged
