"""Exact top-k search over binary codes.

The corpus is partitioned into shards and the distinct query codes into blocks. Each task indexes one shard with
multi-index hashing and searches it for one block of queries; the per-shard results are then merged. Duplicate codes
add almost no cost: only the ``k`` smallest ids per code can appear in a result, and each query code is searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    get,
    inline,
    lit,
    lpad,
    nanvl,
    octet_length,
    row_number,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
)

from assaylake.llm.multi_index import MultiIndex
from assaylake.llm.workers import prepare_executors
from assaylake.operators.joins import group_by_cell, assign_grid_cells, lookup_join
from assaylake.session import materialize

# Minimum shard size when shards are shrunk below `shard_codes` to increase parallelism.
_MIN_SHARD_CODES = 4096


def sign_code(vector: str | Column) -> Column:
    """Quantize a vector to a binary code with one bit per component, set if the component is positive.

    The first component is the most significant bit, and the code is zero-padded to whole bytes.
    Null and NaN components give 0. A null or empty vector gives a null code.
    """

    def encode_hex_byte(start: Column) -> Column:
        bits = (
            when(nanvl(get(vector, start + offset), lit(0.0)) > 0, 128 >> offset)
            for offset in range(8)
        )
        return lpad(F.hex(sum(bit.otherwise(0) for bit in bits)), 2, "0")

    hex_bytes = transform(sequence(lit(0), size(vector) - 1, lit(8)), encode_hex_byte)
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_codes: int = 1 << 19,
    block_queries: int = 1 << 15,
) -> DataFrame:
    """Find each query's ``k`` nearest corpus rows. Both inputs need an integer ``id`` and a binary ``code``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the Hamming ``distance``. Ties are broken by
    ascending id, nulls last. A query present in the corpus matches itself. Shard and block sizes do not affect the
    result.

    Only codes of equal length are compared; a query with fewer than ``k`` candidates returns all of them. Null and
    empty codes are excluded on both sides. Duplicate rows count separately, as queries and as neighbours. The result
    is empty if either input is empty; other columns are ignored.
    """
    if min(k, shard_codes, block_queries) < 1:
        raise ValueError("k, shard_codes and block_queries must be positive.")
    spark = prepare_executors(corpus.sparkSession)
    # Filtering before materializing would make Spark compute each code twice.
    has_code = octet_length("code") > 0
    query_df = materialize(_select_id_and_code(queries, "query_id")).where(has_code)
    index_df = materialize(
        _top_k_per_code(_select_id_and_code(corpus, "neighbour_id"), k).drop("rank")
    ).where(has_code)

    n_codes = index_df.count()
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(
        1,
        math.ceil(n_codes / shard_codes),
        min(parallelism, n_codes // _MIN_SHARD_CODES),
    )
    n_blocks = max(1, math.ceil(query_df.count() / block_queries))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("neighbour_id"), k)

    grid = {"query": n_blocks, "code": n_shards}
    width = octet_length("code").alias("width")
    query_blocks = group_by_cell(
        assign_grid_cells(
            query_df.select(col("code").alias("query"), width).distinct(), grid
        ),
        "width",
    )
    corpus_shards = group_by_cell(
        assign_grid_cells(index_df.select("*", width), grid), "width"
    )
    candidates_df = query_blocks.cogroup(corpus_shards).applyInArrow(
        search, "code binary, neighbour_id long, distance int"
    )

    # Aggregate to one row per code so that Spark can split a skewed join when many queries share a code.
    neighbours = collect_list(struct("rank", "neighbour_id", "distance")).alias(
        "answer"
    )
    neighbours_df = (
        _top_k_per_code(candidates_df, k, "distance").groupBy("code").agg(neighbours)
    )
    return lookup_join(query_df, neighbours_df, ["code"], "inner").select(
        "query_id", inline("answer")
    )


def _select_id_and_code(df: DataFrame, id_alias: str) -> DataFrame:
    return df.select(col("id").cast("long").alias(id_alias), "code")


def _top_k_per_code(df: DataFrame, k: int, *order_cols: str) -> DataFrame:
    """Keep the top ``k`` rows per code. Spark applies the limit per partition before the shuffle, which limits skew."""
    window_spec = Window.partitionBy("code").orderBy(
        *order_cols, asc_nulls_last("neighbour_id")
    )
    return df.withColumn("rank", row_number().over(window_spec)).where(col("rank") <= k)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    def to_byte_matrix(codes: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), -1
        )

    row_idx = distances = np.empty((0, 0), np.int64)
    if len(block) and len(shard):
        row_idx, distances = MultiIndex(to_byte_matrix(shard["code"])).search(
            to_byte_matrix(block["query"]), k
        )
    return pa.table(
        {
            "code": block["query"].take(
                np.arange(len(row_idx)).repeat(row_idx.shape[1])
            ),
            "neighbour_id": shard["neighbour_id"].take(row_idx.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }
    )
