"""Cluster customers into four segments with k-means on the type shares of their completed transactions.

Centroids are initialized from a rule-based grouping into investors, savers, spenders and borrowers; Spark's
built-in k-means does not support custom initialization. This keeps segment ids stable between runs, and since
Lloyd's algorithm never increases the cost, the result is never worse than the initial grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    expr,
    when,
)

from assaylake.entities import TRANSACTION_TYPES
from assaylake.operators.gold import filter_completed
from assaylake.session import cached, materialize
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

CENTROIDS_DATASET = "models/customer_segments/centres"

INITIAL_TYPE_GROUPS = (
    ("BUY", "SELL"),
    ("DEPOSIT", "WITHDRAWAL"),
    ("PAYMENT",),
    ("REPAYMENT",),
)
SHARE_COLUMNS = tuple(
    f"{transaction_type.lower()}_share" for transaction_type in TRANSACTION_TYPES
)

# Stop iterating once at most this fraction of customers would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.005

Centroids = dict[int, list[float]]


def compute_transaction_shares(facts: DataFrame) -> DataFrame:
    """Return each customer's completed transaction count, share per transaction type, and initial segment."""
    transaction_type = col("transaction_type")
    total_count = count("*")
    group_counts = array(
        *(count_if(transaction_type.isin(*group)) for group in INITIAL_TYPE_GROUPS)
    )
    return (
        filter_completed(facts)
        .where(transaction_type.isin(*TRANSACTION_TYPES))
        .groupBy("customer_id")
        .agg(
            total_count.alias("transactions"),
            *(
                (count_if(transaction_type == name) / total_count).alias(share)
                for name, share in zip(TRANSACTION_TYPES, SHARE_COLUMNS)
            ),
            (array_position(group_counts, array_max(group_counts)) - 1)
            .cast("int")
            .alias("starting_group"),
        )
    )


def nearest_centroid(centroids: Centroids) -> Column:
    def build_distance_struct(segment: int) -> str:
        distance = " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroids[segment])
        )
        return f"struct({distance} AS distance, {segment} AS segment)"

    return expr(
        f"array_min(array({', '.join(map(build_distance_struct, centroids))})).segment"
    )


def _update_centroids(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Compute each segment's centroid and the fraction of reassigned customers in a single pass."""
    weight = col("count")
    segment_stats = (
        points.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            array(
                *(
                    F.round(F.sum(col(share) * weight) / F.sum(weight), 12)
                    for share in SHARE_COLUMNS
                )
            ).alias("mean"),
            F.sum(weight).alias("size"),
            F.sum(when(col("segment") != previous_segment, weight).otherwise(0)).alias(
                "moved"
            ),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in segment_stats) / max(
        sum(row.size for row in segment_stats), 1
    )
    return {row.segment: row.mean for row in segment_stats}, reassigned_fraction


def segment_customers(lake: Lake, facts: DataFrame) -> DataFrame:
    """Assign each customer a ``segment`` from 0 to 3 and write the centroids to the lake."""
    features = materialize(compute_transaction_shares(facts))
    segment = col("starting_group")
    # Many customers have identical features, so cluster the distinct vectors, weighted by customer count.
    with cached(features.groupBy(*SHARE_COLUMNS, "starting_group").count()) as points:
        centroids, _ = _update_centroids(points, segment, segment)
        while centroids:
            next_segment = nearest_centroid(centroids)
            next_centroids, reassigned_fraction = _update_centroids(
                points, next_segment, segment
            )
            if reassigned_fraction <= CONVERGENCE_THRESHOLD:
                break
            segment, centroids = next_segment, next_centroids
    schema = ", ".join(["segment int", *(f"{share} double" for share in SHARE_COLUMNS)])
    lake.replace(
        CENTROIDS_DATASET,
        create_local_dataframe(
            lake.spark,
            [(segment_id, *centroid) for segment_id, centroid in centroids.items()],
            schema,
        ),
    )
    return features.withColumn("segment", segment).drop("starting_group")
