"""Helpers for the operators' input schema: an integer ``doc_id`` column and a ``text`` column.

Both are nullable and ids need not be unique. Null text is treated as empty. Other columns are never read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

# About 128 MB of web text.
_ROWS_PER_TASK = 1 << 16


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode the column."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id``, so results join back to the correct row."""
    return xxhash64(sanitize_text()).alias("text_hash")


def repartition_by_bucket(
    df: DataFrame, num_rows: int, rows_per_bucket: int, *columns: str | Column
) -> DataFrame:
    """Assign each row a ``bucket`` by hashing ``columns``, and co-locate each bucket in one partition.

    Buckets are assigned to partitions round-robin, since hash partitioning so few buckets would cause skew.
    The partition count increases if the corpus is too large for the session's shuffle partitions.
    """
    num_buckets = max(1, math.ceil(num_rows / rows_per_bucket))
    num_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_rows / _ROWS_PER_TASK),
    )
    bucket = pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
    return df.withColumn("bucket", bucket).repartitionById(
        min(num_buckets, num_tasks), "bucket"
    )


def select_matching_docs(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each ``(doc_id, text_hash)`` pair in ``keys_df``.

    Spark drops duplicate rows before the shuffle, and the join reuses that shuffle.
    """
    join_key, rank = (
        f"{'_' * max(map(len, docs_df.columns))}{name}" for name in ("key", "rank")
    )
    doc_id = col("doc_id").cast("long")
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text")))
    # Use a string join key: struct keys would differ in nullability, and the cast would force a second shuffle.
    keyed_df = docs_df.select(
        "*", concat_ws(" ", doc_id, text_hash()).alias(join_key), tiebreaker.alias(rank)
    )
    ranked_df = keyed_df.withColumn(
        rank, row_number().over(Window.partitionBy(join_key).orderBy(rank))
    )
    join_keys_df = keys_df.select(concat_ws(" ", doc_id, "text_hash").alias(join_key))
    return (
        ranked_df.where(col(rank) == 1)
        .join(join_keys_df, join_key, "left_semi")
        .drop(join_key, rank)
    )


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``. Null ids match no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and return their documents' ``text`` and binary ``label``.

    Taking the ids with the smallest hashes keeps the sample deterministic and small enough to broadcast.
    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_df = labels_df.select(
        "doc_id", col(label).try_cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_df = deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        select_id_and_text(docs_df)
        .join(broadcast(sample_df), "doc_id")
        .select("text", "label")
    )
