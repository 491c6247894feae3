"""Deduplicate records that share an id by keeping the latest version.

Versions are ordered by ``updated_at``, then ``landed_at``, then their values from left to right, with nulls
first and NaN last. This is a total order, so the result never depends on how the rows were batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from assaylake.entities import Entity


def version_order(entity: Entity) -> list[str]:
    return [
        "updated_at",
        "landed_at",
        *(name for name in entity.columns if name != "updated_at"),
    ]


def get_latest_versions(
    df: DataFrame,
    entity: Entity,
    by: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Return the latest typed row of each group, unchanged, with ``landed_at`` and the number of ``versions``.

    This is an aggregation, so it reduces hot keys before the shuffle and also works on a stream. The result
    can be merged with additional rows by passing each row's version count as ``weight``.
    """
    version_count = count("*") if weight is None else F.sum(weight)
    latest_df = df.groupBy(*by).agg(
        F.max(struct(*version_order(entity))).alias("latest"),
        version_count.alias("versions"),
    )
    return latest_df.select(
        *(f"latest.{name}" for name in [*entity.columns, "landed_at"]), "versions"
    )
