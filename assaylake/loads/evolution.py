"""Schema evolution: load files with undeclared columns instead of quarantining them.

Undeclared values are stored in a single map column, ``extras``, so the silver schema stays stable as senders add
columns, and jobs that only read the declared columns are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    sort_array,
)

from assaylake.entities import ENTITIES, Entity, Field
from assaylake.functions.csv_text import split_fields
from assaylake.operators.joins import union_by_name
from assaylake.plans.silver import bronze_to_silver, read_silver
from assaylake.session import materialize
from assaylake.sources.lake import Lake, Run


def widened(entity: Entity) -> Entity:
    """Return the entity with additional ``file_name`` and ``extras`` columns, which are not validated."""
    return replace(
        entity,
        fields=(
            *entity.fields,
            Field("file_name"),
            Field("extras", "map<string,string>"),
        ),
    )


def load_with_extra_columns(
    lake: Lake, run: Run, lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Validate and load lines into silver or quarantine, preserving undeclared values in both. Return the audit.

    ``lines`` has ``line``, ``is_data``, and its file's ``entity``, ``file_name`` and ``header`` (unique column names).
    """
    fields = split_fields(col("line")).alias("fields")
    parsed = materialize(
        lines.where("is_data").select("entity", "file_name", "header", fields)
    )
    cells = F.filter(
        arrays_zip("header", "fields"),
        lambda cell: cell["header"].isNotNull() & (cell["fields"] != ""),
    )
    rows = parsed.withColumn("cells", map_from_entries(cells))
    declared_columns = {entity.name: entity.columns for entity in entities}

    def select_entity_rows(entity: Entity) -> DataFrame:
        columns = declared_columns[entity.name]
        extras = map_filter("cells", lambda name, _: ~name.isin(columns)).alias(
            "extras"
        )
        values = (col("cells")[name].alias(name) for name in columns)
        return rows.where(col("entity") == entity.name).select(
            *values, "file_name", extras
        )

    return bronze_to_silver(lake, run, select_entity_rows, list(map(widened, entities)))


def read_extra_columns(lake: Lake, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Read each silver row's key and file name, with its extra column names and values sorted by name."""
    extras = sort_array(map_entries("extras"))
    return union_by_name(
        read_silver(lake, widened(entity)).select(
            lit(entity.name).alias("entity"),
            concat(*entity.key).alias("record_key"),
            "file_name",
            extras["key"].alias("extra_columns"),
            extras["value"].alias("extra_values"),
        )
        for entity in entities
    )
