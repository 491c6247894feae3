"""Report on rejected rows by key, check and source file, and sample them for manual review."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from assaylake.entities import Entity
from assaylake.operators.joins import lookup_join
from assaylake.operators.validation import (
    BUSINESS_RULE,
    DUPLICATE,
    NULL,
    REASON_COLUMN,
    breaks_rule,
    filter_complete_rows,
    first_failure_reason,
    is_incomplete,
    is_missing,
    outcome_counts,
    find_duplicate_keys,
)

CASES_PER_STRATUM = 25


def record_key(entity: Entity) -> Column:
    """Alias the entity's single key column, unmodified, as ``record_key`` for reports that union entities."""
    (key,) = entity.key
    return col(key).alias("record_key")


def build_duplicate_report(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per duplicate key. One variant means exact duplicates; several mean conflicting versions."""
    # Duplicate keys are rare, so filter to them first to avoid running the distinct counts over all rows.
    duplicates = lookup_join(
        filter_complete_rows(typed_df, entity),
        find_duplicate_keys(typed_df, entity),
        entity.key,
        "left_semi",
    )
    return duplicates.groupBy(record_key(entity)).agg(
        count("*").alias("row_count"),
        count_distinct(struct(*entity.columns)).alias("variants"),
        count_distinct("source_file").alias("file_count"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def count_check_failures(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """For each check, count the rows that fail it and the rows that fail only that check."""
    checks = {(field.name, NULL): is_missing(field) for field in entity.required}
    checks[", ".join(entity.key), DUPLICATE] = isnotnull("key_rows") & ~is_incomplete(
        entity
    )
    checks |= {
        (field.name, BUSINESS_RULE): breaks_rule(field)
        for field in entity.fields
        if field.rule
    }

    # Encode failures as a bitmask, one bit per check, so rows aggregate to one count per combination of failures.
    bits = {check: 1 << index for index, check in enumerate(checks)}
    failure_mask = reduce(
        add, (failed.cast("bigint") * bits[check] for check, failed in checks.items())
    )
    mask_counts = (
        lookup_join(typed_df, find_duplicate_keys(typed_df, entity), entity.key)
        .groupBy(failure_mask.alias("failures"))
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    totals = [
        struct(
            lit(column).alias("column_name"),
            lit(kind).alias("check_kind"),
            count_rows_where(col("failures").bitwiseAND(bit) != 0).alias("failed_rows"),
            count_rows_where(col("failures") == bit).alias("only_failure_rows"),
        )
        for (column, kind), bit in bits.items()
    ]
    return mask_counts.agg(array(*totals).alias("checks")).select(inline("checks"))


def build_file_scorecard(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Count validation outcomes and cross-file duplicates per source file."""
    is_complete = ~is_incomplete(entity)
    source_file = when(is_complete, col("source_file"))
    key_stats = typed_df.groupBy(*entity.key).agg(
        count(source_file).alias("key_rows"),
        (F.min(source_file) < F.max(source_file)).alias("in_several_files"),
    )
    joined_df = lookup_join(typed_df, key_stats.where("key_rows > 1"), entity.key)
    classified_df = joined_df.withColumn(
        REASON_COLUMN, first_failure_reason(entity, isnotnull("key_rows"))
    )
    file_stats = classified_df.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed"),
        *outcome_counts(),
        count_if((col(REASON_COLUMN) == DUPLICATE) & col("in_several_files")).alias(
            "cross_file_duplicates"
        ),
    )
    return file_stats.withColumn(
        "reject_share",
        (col("source_count") - col("silver_count")) / col("source_count"),
    )


def count_rejected_cases(classified_df: DataFrame, entity: Entity) -> DataFrame:
    """Count rejected rows per reason, source file and key."""
    key = coalesce(record_key(entity), lit("")).alias("record_key")
    rejected_df = classified_df.where(isnotnull(REASON_COLUMN))
    return rejected_df.groupBy(REASON_COLUMN, "source_file", key).agg(
        count("*").alias("case_rows")
    )


def sample_for_review(
    cases: DataFrame, sample_size: int = CASES_PER_STRATUM
) -> DataFrame:
    """Sample ``sample_size`` cases per entity and reason. Ordering by a hash makes the sample deterministic."""
    stratum_columns = ["entity", REASON_COLUMN]
    hashed_df = cases.withColumn(
        "ticket", sha2(concat_ws("|", "source_file", "record_key"), 256)
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*stratum_columns).orderBy("ticket", "source_file")
    )
    sampled_df = hashed_df.withColumn("place", rank).where(col("place") <= sample_size)
    stratum_sizes = cases.groupBy(*stratum_columns).agg(
        count("*").alias("stratum_cases")
    )
    case_columns = ["source_file", "record_key", "ticket", "case_rows"]
    return sampled_df.join(stratum_sizes, stratum_columns).select(
        *stratum_columns, *case_columns, "stratum_cases"
    )
