"""Validate the headers of the CSV files under ``bronze/<entity>``, quarantine invalid files and read the rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    regexp_extract,
    size,
    struct,
    to_date,
    when,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions.csv_text import split_fields
from assaylake.operators.admission import check_headers, expected_columns
from assaylake.operators.bronze_csv import bound_rows, is_data, header_positions
from assaylake.operators.joins import lookup_join
from assaylake.operators.validation import LINEAGE_COLUMNS, check_columns
from assaylake.plans.admission import read_landing_times
from assaylake.session import run_in_parallel
from assaylake.sources import objects
from assaylake.sources.lake import Lake
from assaylake.sources.lines import path_to_object_key, read_lines
from assaylake.sources.literal import create_local_dataframe
from assaylake.sources.tables import bronze_table

BRONZE = "bronze"
FILE_QUARANTINE = "quarantine/schema/files"
RECALL_LOG = "audit/recalls"


class NoBronzeFilesError(FileNotFoundError):
    """Raised when a required entity has no files in bronze."""


@dataclass
class EntityFileStats:
    """The count and total size of an entity's schema-valid files, plus one unquarantined invalid file, if any."""

    count: int = 0
    total_bytes: int = 0
    offender: Row | None = None


class BronzeSnapshot:
    """A point-in-time snapshot of the bronze files, so that every stage of a run sees the same rows."""

    def __init__(self, lake: Lake, workspace: Lake, entities: Sequence[Entity]) -> None:
        self.lake = lake
        self.entities = entities
        self._workspace = workspace
        folders = [
            f"{layer}/{entity.name}"
            for layer in (BRONZE, FILE_QUARANTINE)
            for entity in entities
        ]
        self._lines = workspace.replace("lines", read_lines(lake, folders))
        files = _exclude_recalled(lake, _describe_bronze_files(lake, self._lines))
        self._files = workspace.replace("files", check_headers(files, entities))
        self.by_entity = {
            entity.name: EntityFileStats() for entity in entities
        } | _totals(self._files)

    @classmethod
    @contextmanager
    def scan(
        cls, lake: Lake, entities: Sequence[Entity] = ENTITIES
    ) -> Iterator[BronzeSnapshot]:
        """Read each file once and validate its header. The snapshot is readable until the context exits."""
        with Lake.temporary(lake.spark) as workspace:
            yield cls(lake, workspace, entities)

    def set_aside_offenders(self) -> None:
        """Copy the files that fail schema validation to ``quarantine/schema/files``.

        Bronze itself is never modified. The quarantined copy makes subsequent runs skip the original until
        a new upload replaces it.
        """
        if any(stats.offender for stats in self.by_entity.values()):
            quarantine_key = concat_ws("/", lit(FILE_QUARANTINE), "entity", "file_name")
            invalid_files_df = self._files.where(
                _has_unquarantined_schema_error()
            ).withColumn("destination", quarantine_key)
            # The valid files' rows are needed next, so parse them while the copy runs.
            run_in_parallel(
                self.lake.spark,
                [
                    partial(objects.copy_files, self.lake, invalid_files_df),
                    lambda: self._parsed,
                ],
            )
        for stats in self.by_entity.values():
            stats.offender = None

    def lines(self, extra_columns: bool = False) -> DataFrame:
        """Return every ``line`` of the schema-valid files. Set ``extra_columns`` to allow undeclared columns.

        Each row has an ``is_data`` flag and its file's ``entity``, ``file_name``, ``file_size``, ``landed_at``,
        ``header`` and ``places`` (the positions of the declared columns in the header).
        """
        has_all_columns = (
            size(array_except(expected_columns(self.entities), "header")) == 0
        )
        matches_schema = (
            has_all_columns & (array_distinct("header") == col("header"))
            if extra_columns
            else col("passes")
        )
        files = _with_landing_time(self.lake, self._files.where(matches_schema))
        return self._lines_of(
            files, "entity", "file_name", "file_size", "landed_at", "header"
        )

    def _lines_of(self, files: DataFrame, *keep: Column | str) -> DataFrame:
        layouts_df = files.select(
            "path",
            "first_number",
            header_positions(expected_columns(self.entities)),
            *keep,
        )
        lines_df = lookup_join(
            self._lines.select("path", "block", "number", "line"),
            layouts_df,
            ["path"],
            "inner",
        )
        is_first_line = (col("block") == 0) & (col("number") == col("first_number"))
        return lines_df.withColumn("is_data", is_data(is_first_line)).drop(
            "path", "block", "number", "first_number"
        )

    def rows(self, entity: Entity) -> DataFrame:
        """Return the entity's rows as string columns, or an empty DataFrame if it has no files.

        Raises ``SchemaError`` if a file fails schema validation and has not been quarantined.
        """
        stats = self.by_entity[entity.name]
        if stats.offender:
            check_columns(
                stats.offender.header, entity, source=stats.offender.object_key
            )
        if not stats.count:
            return create_local_dataframe(self.lake.spark, [], entity.text_schema)
        entity_df = self._parsed.where(col("entity") == entity.name)
        renamed_df = entity_df.select(
            *(
                col(f"column_{position}").alias(name)
                for position, name in enumerate(entity.columns)
            )
        )
        # Without coalescing, even a small entity would write one file per task to silver and to each quarantine.
        return renamed_df.coalesce(
            objects.estimate_read_tasks(self.lake, 0, stats.total_bytes)
        )

    def required_rows(self, entity: Entity) -> DataFrame:
        """Like ``rows``, but raise ``NoBronzeFilesError`` if there are no files, to avoid publishing an empty table."""
        if self.by_entity[entity.name] == EntityFileStats():
            raise NoBronzeFilesError(
                f"{entity.name}: no files in {self.lake.path(BRONZE)}/{entity.name}"
            )
        return self.rows(entity)

    @cached_property
    def _parsed(self) -> DataFrame:
        """Parse all lines into their entity's column order once, up front, because validation reads its input twice."""
        columns = [
            f"column_{position}"
            for position in range(max(len(entity.columns) for entity in self.entities))
        ]
        parsed_df = bound_rows(
            self._lines_of(self._files.where("passes"), "entity"),
            columns,
            keep=["entity"],
        )
        return self._workspace.replace("rows", parsed_df, partition_by=["entity"])


def write_bronze_tables(lake: Lake, entities: Sequence[Entity] = ENTITIES) -> None:
    """Overwrite each entity's input table at the lake root with the untyped rows of its schema-valid files."""

    def write_table(bronze: BronzeSnapshot, entity: Entity) -> None:
        lines_df = (
            bronze.lines()
            .where(col("entity") == entity.name)
            .withColumnRenamed("file_name", "source_file")
        )
        parsed_df = bound_rows(lines_df, entity.columns, keep=LINEAGE_COLUMNS).select(
            *entity.columns, *LINEAGE_COLUMNS
        )
        lake.replace(f"{bronze_table(entity)}.parquet", parsed_df)

    with BronzeSnapshot.scan(lake, entities) as snapshot:
        run_in_parallel(
            lake.spark, (partial(write_table, snapshot, entity) for entity in entities)
        )


def _with_landing_time(lake: Lake, files: DataFrame) -> DataFrame:
    """Add ``landed_at`` from the admission log, so that a re-ingested upload does not look new.

    Files that are not in the log fall back to their modification time.
    """
    joined_df = files.join(read_landing_times(lake), "object_key", "left")
    return joined_df.withColumn("landed_at", coalesce("landed_at", "modified_at"))


def _exclude_recalled(lake: Lake, files: DataFrame) -> DataFrame:
    if not lake.exists(RECALL_LOG):
        return files
    dated_files_df = _with_landing_time(lake, files).withColumn(
        "landing_date", to_date("landed_at")
    )
    recalls_df = lake.read(RECALL_LOG, "entity string, landing_date date")
    return dated_files_df.join(recalls_df, recalls_df.columns, "left_anti").select(
        files.columns
    )


def _has_unquarantined_schema_error() -> Column:
    return ~col("passes") & ~col("set_aside")


def _totals(files: DataFrame) -> dict[str, EntityFileStats]:
    totals_df = files.groupBy("entity").agg(
        count_if("passes"),
        F.sum(when(col("passes"), col("file_size")).otherwise(0)),
        F.min(when(_has_unquarantined_schema_error(), struct("object_key", "header"))),
    )
    return {name: EntityFileStats(*stats) for name, *stats in totals_df.collect()}


def _describe_bronze_files(lake: Lake, lines_df: DataFrame) -> DataFrame:
    """Return one row per bronze file, with its ``header`` and ``set_aside`` (quarantined since it was last modified)."""
    first_line = F.min(struct("number", "line")).alias("first")
    files = (
        lines_df.where("may_be_first")
        .groupBy("path", "file_size", "modified_at")
        .agg(first_line)
        .where("file_size > 0")
    )
    key_pattern = f"(?s)^({BRONZE}|{FILE_QUARANTINE})/([^/]+)/(.+)"
    capture_groups = enumerate(("layer", "entity", "file_name"), start=1)
    all_files_df = files.withColumn(
        "object_key", path_to_object_key(lake, "path")
    ).withColumns(
        {
            name: regexp_extract("object_key", key_pattern, group)
            for group, name in capture_groups
        }
        | {
            "first_number": col("first.number"),
            "header": split_fields(col("first.line")),
        }
    )
    quarantined_at = when(col("layer") == FILE_QUARANTINE, col("modified_at"))
    is_quarantined = F.max(quarantined_at).over(
        Window.partitionBy("entity", "file_name")
    ) >= col("modified_at")
    flagged_df = all_files_df.withColumn(
        "set_aside", coalesce(is_quarantined, lit(False))
    )
    return flagged_df.where(col("layer") == BRONZE).drop("layer", "first")
