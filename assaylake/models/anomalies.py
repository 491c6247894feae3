"""Anomaly scoring of transactions by their deviation from the account's amount, hour and product profile.

Each account's per-currency profile is a leave-one-out estimate, so an outlier cannot mask itself. Profiles
are smoothed toward the profile of all accounts, so an account with little history is scored against the
population. Each deviation is a surprisal in nats, and the anomaly score is their sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import OrderedGroups, row_number
from assaylake.session import materialize

# Weight of the population prior, as an equivalent number of the account's own transactions.
PRIOR_TRANSACTIONS = 5

HOURS_PER_BAND = 4
_UNKNOWN_BAND = 24 // HOURS_PER_BAND
# Variance floor, so that a small change does not score as anomalous for an account whose amount never varies.
_MIN_VARIANCE = 0.05

_ACCOUNT_KEY = ("account_id", "currency")
_SUM_COLUMNS = ("facts", "amounts", "size_sum", "size_squares")


def _extract_features(facts_df: DataFrame) -> DataFrame:
    is_finite = coalesce(F.abs("amount") < math.inf, lit(False))
    return facts_df.select(
        *("transaction_id", *_ACCOUNT_KEY, "product_id", "transaction_date", "amount"),
        is_finite.alias("finite_amount"),
        when(is_finite, log1p("amount")).alias("size"),
        coalesce(
            floor(hour("updated_at") / HOURS_PER_BAND).cast("int"), lit(_UNKNOWN_BAND)
        ).alias("band"),
    )


def _account_profiles(features_df: DataFrame) -> DataFrame:
    """Return the aggregates per account and currency (``own``) alongside the currency-wide totals (``everyone``)."""
    bands = range(_UNKNOWN_BAND + 1)
    log_amount = col("size")
    account_stats = struct(
        count("*").alias("facts"),
        count(log_amount).alias("amounts"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
        array(*(count_if(col("band") == band) for band in bands)).alias("bands"),
    )
    population_stats = struct(
        *(F.sum(f"own.{name}").alias(name) for name in _SUM_COLUMNS),
        array(*(F.sum(get("own.bands", band)) for band in bands)).alias("bands"),
    )
    accounts_df = features_df.groupBy(*_ACCOUNT_KEY).agg(account_stats.alias("own"))
    return lookup_join(
        accounts_df,
        accounts_df.groupBy("currency").agg(population_stats.alias("everyone")),
        ["currency"],
    )


def _product_profiles(features_df: DataFrame) -> DataFrame:
    account_counts_df = features_df.groupBy(*_ACCOUNT_KEY, "product_id").agg(
        count("*").alias("own_uses")
    )
    population_counts_df = account_counts_df.groupBy("currency", "product_id").agg(
        F.sum("own_uses").alias("all_uses")
    )
    return lookup_join(
        account_counts_df, population_counts_df, ["currency", "product_id"]
    )


def _category_surprisal(account_count: Column, population_count: Column) -> Column:
    smoothed_count = (
        account_count
        - 1
        + PRIOR_TRANSACTIONS * population_count / col("everyone.facts")
    )
    return log((col("own.facts") - 1 + PRIOR_TRANSACTIONS) / smoothed_count)


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the log amount, or 0 if the log amount is null."""
    log_amount = col("size")

    def estimate_moment(sum_field: str, row_value: Column) -> Column:
        population_moment = try_divide(
            col(f"everyone.{sum_field}"), col("everyone.amounts")
        )
        leave_one_out_sum = col(f"own.{sum_field}") - row_value
        return (leave_one_out_sum + PRIOR_TRANSACTIONS * population_moment) / (
            col("own.amounts") - 1 + PRIOR_TRANSACTIONS
        )

    mean = estimate_moment("size_sum", log_amount)
    variance = greatest(
        estimate_moment("size_squares", log_amount * log_amount) - mean * mean,
        lit(_MIN_VARIANCE),
    )
    return coalesce((log_amount - mean) ** 2 / (2 * variance), lit(0.0))


def compute_anomaly_scores(facts_df: DataFrame) -> DataFrame:
    """Return each fact with its three surprisals, their sum as ``score``, the ``main_reason`` and its overall ``rank``.

    NaN and infinite amounts cannot be scored. Such rows have ``finite_amount`` set to false and are scored on
    hour and product only.
    """
    features_df = materialize(_extract_features(facts_df))
    with_products_df = lookup_join(
        features_df, _product_profiles(features_df), [*_ACCOUNT_KEY, "product_id"]
    )
    with_profiles_df = lookup_join(
        with_products_df, _account_profiles(features_df), _ACCOUNT_KEY
    )
    surprisals = {
        "amount": _amount_anomaly_score(),
        "hour": _category_surprisal(
            get("own.bands", "band"), get("everyone.bands", "band")
        ),
        "product": _category_surprisal(col("own_uses"), col("all_uses")),
    }
    scored_df = with_profiles_df.select(
        *(
            "transaction_id",
            *_ACCOUNT_KEY,
            "product_id",
            "transaction_date",
            "amount",
            "finite_amount",
        ),
        *(
            F.round(surprisal, 6).alias(f"{name}_surprise")
            for name, surprisal in surprisals.items()
        ),
    )
    components = {name: col(f"{name}_surprise") for name in surprisals}
    top_component = greatest(
        *(
            struct(component.alias("surprise"), lit(name).alias("name"))
            for name, component in components.items()
        )
    )
    with_sort_key_df = scored_df.withColumn("normality", -sum(components.values()))
    ranked = OrderedGroups.of(
        with_sort_key_df, [], ["normality", "transaction_id"]
    ).with_columns(rank=row_number())
    score = (-col("normality")).alias("score")
    main_reason = top_component["name"].alias("main_reason")
    return ranked.rows.select("rank", *scored_df.columns, score, main_reason)
