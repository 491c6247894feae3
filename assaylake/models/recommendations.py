"""Product recommendations using implicit ALS collaborative filtering (Hu, Koren and Volinsky, ICDM 2008).

Training uses every interaction, and both factor matrices stay distributed. A product's score is the customer's
predicted affinity plus a multiple of its share of all customers, so popularity is the fallback when the model has
no signal. Scoring pairs customer blocks with product blocks in a task grid, and each task keeps only its top k.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from assaylake.operators.gold import filter_completed
from assaylake.operators.joins import group_by_cell, assign_grid_cells, lookup_join
from assaylake.operators.ordered import OrderedGroups, row_number
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.literal import create_local_dataframe

# Pickle this module by value so that executors can run the UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Confidence split across each product's interactions, so that a low-rank model still fits rare products.
CONFIDENCE_PER_PRODUCT = 100
POPULARITY_WEIGHT = 3
# Approximate block size: each task scores this many customers against this many products.
ROWS_PER_TASK = 2048

_MODEL = dict(
    rank=8, regParam=0.3, maxIter=5, implicitPrefs=True, seed=0, checkpointInterval=-1
)
_SCHEMA = "customer_id string, place int, product_id string, score double"


def build_interactions(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct (customer, active product) pairs that have a completed transaction."""
    pairs = filter_completed(facts).select("customer_id", "product_id").distinct()
    return lookup_join(
        pairs,
        products.where("status = 'ACTIVE'").select("product_id"),
        ["product_id"],
        "left_semi",
    )


def recommend(
    interactions: DataFrame, top_k: int = 5, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return up to ``top_k`` highest-scoring products per customer, among those only other customers have used."""
    spark, interactions = interactions.sparkSession, materialize(interactions)
    customers, products = run_in_parallel(
        spark,
        [
            lambda: _build_id_index(interactions, "customer_id", "user"),
            lambda: _build_id_index(interactions, "product_id", "item"),
        ],
    )
    if not (n_customers := customers.count()):
        return create_local_dataframe(spark, [], _SCHEMA)
    indexed = lookup_join(
        lookup_join(interactions, customers.drop("uses"), ["customer_id"]),
        products,
        ["product_id"],
    )
    ratings = materialize(
        indexed.select(
            "user", "item", (2 + CONFIDENCE_PER_PRODUCT / col("uses")).alias("rating")
        )
    )
    parallelism = spark.sparkContext.defaultParallelism
    model = ALS(numUserBlocks=parallelism, numItemBlocks=parallelism, **_MODEL).fit(
        ratings
    )

    user_factors = customers.join(
        model.userFactors.withColumnRenamed("id", "user"), "user"
    )
    item_factors = products.join(
        model.itemFactors.withColumnRenamed("id", "item"), "item"
    )
    item_factors = item_factors.withColumn(
        "bonus", POPULARITY_WEIGHT * col("uses") / n_customers
    )
    grid = {
        "user": math.ceil(n_customers / rows_per_task),
        "item": math.ceil(products.count() / rows_per_task),
    }
    # An interaction has both a user and an item key, so it maps to a single cell and is not replicated.
    user_rows = assign_grid_cells(user_factors, grid).unionByName(
        assign_grid_cells(ratings.drop("rating"), grid), allowMissingColumns=True
    )
    cells = group_by_cell(user_rows).cogroup(
        group_by_cell(assign_grid_cells(item_factors, grid))
    )
    candidates = cells.applyInArrow(
        lambda left, right: _top_unused_products(left, right, top_k),
        "customer_id string, product_id string, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return candidates.select(
        "customer_id", rank.alias("place"), "product_id", "score"
    ).where(col("place") <= top_k)


def _build_id_index(interactions: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Return each distinct ``key_col`` value with its interaction count (``uses``) and a 1-based ``index_col``."""
    counts = interactions.groupBy(key_col).agg(count("*").alias("uses"))
    return materialize(
        OrderedGroups.of(counts, [], [key_col])
        .with_columns(**{index_col: row_number()})
        .rows
    )


def _top_unused_products(
    user_rows: pa.Table, item_factors: pa.Table, top_k: int
) -> pa.Table:
    def to_matrix(factors: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(factors["features"])
            .to_numpy()
            .astype(float)
            .reshape(-1, _MODEL["rank"])
        )

    user_factors = user_rows.filter(pc.field("item").is_null())
    interactions = user_rows.filter(pc.field("item").is_valid())
    item_factors = item_factors.sort_by("product_id")
    scores = (
        to_matrix(user_factors) @ to_matrix(item_factors).T
        + item_factors["bonus"].to_numpy()
    )
    rows = pc.index_in(interactions["user"], user_factors["user"])
    columns = pc.index_in(interactions["item"], item_factors["item"])
    scores[rows.to_numpy(), columns.to_numpy()] = -np.inf
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
    user_indices, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    )
    item_indices = top_indices[user_indices, ranks]
    return pa.table(
        {
            "customer_id": user_factors["customer_id"].take(user_indices),
            "product_id": item_factors["product_id"].take(item_indices),
            "score": scores[user_indices, item_indices],
        }
    )
