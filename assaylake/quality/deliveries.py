"""Delivery monitoring: missing feeds, error rate spikes, arrival delays and duplicate files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    every,
    explode,
    lit,
    nvl2,
    sequence,
    sha2,
    struct,
    timestamp_diff,
    to_date,
    unix_micros,
    when,
)

from assaylake.entities import ACCOUNT, CUSTOMER, PORTFOLIO, TRANSACTION, Entity
from assaylake.functions.casts import parse_timestamp
from assaylake.functions.dates import month_of, preceding_days
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import first_failure_reason, cast_to_schema
from assaylake.session import materialize
from assaylake.sources.lake import Lake

DAILY_FEEDS = (CUSTOMER, ACCOUNT, TRANSACTION, PORTFOLIO)

BATCH_MANIFEST = "audit/batch_manifest"
ALERTS = "audit/quality_alerts"
DEAD_LETTERS = "quarantine/dead_letters"

BASELINE_DAYS = 28
ALERT_FACTOR = 2
MIN_BAD_ROWS = 5

DELAY_PERCENTILES = (50, 95, 99)


def build_batch_manifest(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return file and row counts per feed and calendar day, and whether every feed delivered that day."""
    arrivals = union_by_name(
        raw.select(
            to_date("landed_at").alias("batch_date"),
            lit(entity.name).alias("entity"),
            "source_file",
        )
        for entity, raw in bronze.items()
    )
    daily_counts = materialize(
        arrivals.groupBy("batch_date", "entity").agg(
            count_distinct("source_file").alias("file_count"),
            count("*").alias("row_count"),
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    expected = date_range.select(explode("days").alias("batch_date")).withColumn(
        "entity", explode(lit([entity.name for entity in bronze]))
    )
    has_rows = col("row_count") > 0
    last_delivery = F.max(when(has_rows, col("batch_date"))).over(
        Window.partitionBy("entity").orderBy("batch_date")
    )
    return (
        expected.join(daily_counts, ["batch_date", "entity"], "left")
        .fillna(0)
        .withColumn("days_since_delivery", datediff("batch_date", last_delivery))
        .withColumn(
            "batch_complete", every(has_rows).over(Window.partitionBy("batch_date"))
        )
    )


def publish_batch_manifest(lake: Lake, bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    return lake.replace(BATCH_MANIFEST, build_batch_manifest(bronze))


def compute_daily_error_rates(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute each feed's daily rate of invalid rows, setting ``alert`` when it spikes above the rolling baseline."""
    rows = union_by_name(
        cast_to_schema(raw, entity).select(
            lit(entity.name).alias("entity"),
            to_date("landed_at").alias("landing_date"),
            first_failure_reason(entity).alias("fault"),
        )
        for entity, raw in bronze.items()
    )
    daily_counts = rows.groupBy("entity", "landing_date").agg(
        count("*").alias("day_rows"), count("fault").alias("bad_rows")
    )
    baseline_window = preceding_days(["entity"], "landing_date", BASELINE_DAYS)
    with_baseline = daily_counts.withColumns(
        {
            "baseline_rows": coalesce(F.sum("day_rows").over(baseline_window), lit(0)),
            "baseline_bad": coalesce(F.sum("bad_rows").over(baseline_window), lit(0)),
            "bad_share": col("bad_rows") / col("day_rows"),
        }
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow 64 bits.
    bad_rows, baseline_bad = (
        col(name).cast("decimal(18,0)") for name in ("bad_rows", "baseline_bad")
    )
    is_spike = (
        bad_rows * col("baseline_rows") > baseline_bad * col("day_rows") * ALERT_FACTOR
    )
    return with_baseline.withColumn("alert", (bad_rows >= MIN_BAD_ROWS) & is_spike)


def raise_alerts(lake: Lake, bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Add the alerts that ``audit/quality_alerts`` does not hold yet, and return the levels of all days."""
    error_rates = materialize(compute_daily_error_rates(bronze))
    lake.append_new(ALERTS, error_rates.where("alert"), key=["entity", "landing_date"])
    return error_rates


def compute_monthly_delays(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute percentiles of the update-to-landing delay, rounded up to whole hours, per feed and landing month.

    The percentiles are exact. They come from an hourly histogram, so the window size is bounded by the time span
    of the data. Rows whose ``updated_at`` is missing, unparseable or later than ``landed_at`` have no delay. They
    count toward ``unstamped_rows`` instead of ``row_count``.
    """
    delay = unix_micros("landed_at") - unix_micros(parse_timestamp(col("updated_at")))
    rows = union_by_name(
        raw.select(
            lit(entity.name).alias("entity"),
            month_of("landed_at").alias("month"),
            delay.alias("delay"),
        )
        for entity, raw in bronze.items()
    )
    delay_hours = when(col("delay") >= 0, ceil(col("delay") / 3_600_000_000)).alias(
        "hours"
    )
    histogram = rows.groupBy("entity", "month", delay_hours).count()
    valid_count = F.sum(nvl2("hours", "count", lit(0)))
    month_window = Window.partitionBy("entity", "month")
    running_count = valid_count.over(month_window.orderBy("hours"))
    cumulative = histogram.withColumns(
        {"so_far": running_count, "row_count": valid_count.over(month_window)}
    )
    percentiles = (
        F.min(
            when(col("so_far") * 100 >= col("row_count") * percent, col("hours"))
        ).alias(f"p{percent}_hours")
        for percent in DELAY_PERCENTILES
    )
    return cumulative.groupBy("entity", "month", "row_count").agg(
        *percentiles,
        F.max("hours").alias("max_hours"),
        (F.sum("count") - valid_count).alias("unstamped_rows"),
    )


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find valid uploads byte-identical to an earlier one: a 'retry' if the destination matches, else a 'copy'.

    Files are compared by SHA-256 digest to avoid shuffling their content.
    """
    upload = struct("landed_at", "upload_id", "destination").alias("this")
    digests = materialize(
        uploads.where("valid").select(
            sha2("content", 256).alias("digest"), "object_key", upload
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("this").alias("original"), count("*").alias("uploads")
    )
    duplicates = lookup_join(
        digests, originals.where("uploads > 1"), ["digest"], "inner"
    ).where("this != original")
    return duplicates.select(
        "this.upload_id",
        "object_key",
        col("original.upload_id").alias("original_upload_id"),
        when(col("this.destination") == col("original.destination"), "retry")
        .otherwise("copy")
        .alias("kind"),
        timestamp_diff("SECOND", "original.landed_at", "this.landed_at").alias(
            "seconds_later"
        ),
    )
