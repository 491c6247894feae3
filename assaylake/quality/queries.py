"""Data quality reports, exposed as queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, TRANSACTION, Entity
from assaylake.operators.admission import bronze_files, validate_uploads
from assaylake.operators.joins import union_by_name
from assaylake.operators.notifications import find_dead_letters
from assaylake.plans.gold import publish_table
from assaylake.plans.layers import Layers
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.silver import bronze_to_silver
from assaylake.quality import (
    deliveries,
    drift,
    identity,
    integrity,
    layouts,
    raw_values,
    rejections,
    triage,
)
from assaylake.session import materialize
from assaylake.sources.lake import Lake, Run

ID_COLUMNS = ("transaction_id", "customer_id", "account_id", "product_id")
HOT_KEY_THRESHOLD = 0.001


def _union_entity_reports(build_report: Callable[[Entity], DataFrame]) -> DataFrame:
    """Build a report for each entity and union the results with a leading ``entity`` column."""
    return union_by_name(
        build_report(entity).select(lit(entity.name).alias("entity"), "*")
        for entity in ENTITIES
    )


def schema_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines in bronze files whose field count does not match the header."""
    files = bronze_files(Layers(spark, data_dir).uploads())
    return raw_values.quarantine_ragged_lines(
        Lake.scratch(spark), Run.start("schema_quarantine"), files
    )


def datatype_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with values that would be cast to null, and list those values."""
    bronze = Layers(spark, data_dir).all_bronze()
    return raw_values.quarantine_unparseable_rows(
        Lake.scratch(spark), Run.start("datatype_quarantine"), bronze
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every entity."""
    return raw_values.profile_columns(Layers(spark, data_dir).all_bronze())


def value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw formats of keys, dates, timestamps and numbers, with unparseable counts per format."""
    layers = Layers(spark, data_dir)
    return _union_entity_reports(
        lambda entity: layouts.profile_value_formats(layers.bronze(entity), entity)
    )


def lost_field_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose values shifted left because of a missing field, and list the candidate columns."""
    layers = Layers(spark, data_dir)
    return _union_entity_reports(
        lambda entity: layouts.find_shifted_rows(layers.bronze(entity), entity)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw ids that appear in roughly 0.1% or more of transaction rows, with estimated counts."""
    return raw_values.find_heavy_hitters(
        Layers(spark, data_dir).bronze(TRANSACTION), ID_COLUMNS, HOT_KEY_THRESHOLD
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys per entity, distinguishing exact duplicates from conflicting versions."""
    layers = Layers(spark, data_dir)
    return _union_entity_reports(
        lambda entity: rejections.build_duplicate_report(layers.typed(entity), entity)
    )


def rule_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity and check, the rows that fail the check and the rows that fail only that check."""
    layers = Layers(spark, data_dir)
    return _union_entity_reports(
        lambda entity: rejections.count_check_failures(layers.typed(entity), entity)
    )


def source_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row validation outcomes per source file."""
    layers = Layers(spark, data_dir)
    return _union_entity_reports(
        lambda entity: rejections.build_file_scorecard(layers.typed(entity), entity)
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 rejected cases per entity and reason."""
    layers = Layers(spark, data_dir)
    cases = _union_entity_reports(
        lambda entity: rejections.count_rejected_cases(
            layers.classified(entity), entity
        )
    )
    return rejections.sample_for_review(materialize(cases))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unprocessable notifications and their payloads to the dead-letter table, and list each with its reason."""
    layers = Layers(spark, data_dir)
    stored = Lake.scratch(spark).replace(
        deliveries.DEAD_LETTERS, find_dead_letters(layers.messages(), layers.uploads())
    )
    return stored.drop("sent_at", "payload")


def rejected_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected upload with its likely cause, a suggested fix and whether a valid file followed."""
    return triage.triage_rejections(validate_uploads(Layers(spark, data_dir).uploads()))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles, in hours from a row's last update to landing, per daily feed and month."""
    return deliveries.compute_monthly_delays(
        Layers(spark, data_dir).all_bronze(deliveries.DAILY_FEEDS)
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid uploads that are byte-for-byte duplicates of an earlier upload."""
    return deliveries.find_duplicate_files(
        validate_uploads(Layers(spark, data_dir).uploads())
    )


def daily_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch manifest showing which daily feeds arrived each day and which days are complete."""
    bronze = Layers(spark, data_dir).all_bronze(deliveries.DAILY_FEEDS)
    return deliveries.publish_batch_manifest(Lake.scratch(spark), bronze)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily invalid-row rate with its trailing 28-day baseline, and store the alerts."""
    return deliveries.raise_alerts(
        Lake.scratch(spark), Layers(spark, data_dir).all_bronze()
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, accounts and products that are referenced in silver but missing from it, with the reason."""
    return integrity.find_missing_parents(Layers(spark, data_dir).all_bronze())


def fact_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that are inconsistent with their account or with their own quantity and price."""
    layers = Layers(spark, data_dir)
    return integrity.find_inconsistent_facts(layers.facts(), layers.gold(ACCOUNT))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions, then reconcile bronze against the quarantine and gold outputs."""
    layers = Layers(spark, data_dir)
    lake = Lake.scratch(spark)
    bronze_to_silver(
        lake, Run.start("layer_reconciliation"), layers.bronze, [TRANSACTION]
    )
    outputs = read_quarantine(lake, TRANSACTION), publish_table(lake, TRANSACTION)
    return integrity.reconcile(layers.typed(TRANSACTION), *outputs)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in amounts per transaction type and currency."""
    return drift.compute_monthly_drift(Layers(spark, data_dir).facts())


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer ids in the same city with near-duplicate names."""
    return identity.find_similar_customers(Layers(spark, data_dir).gold(CUSTOMER))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id to a cluster of ids linked by shared emails and phone numbers."""
    return identity.cluster_by_contact(Layers(spark, data_dir).sound(CUSTOMER))
