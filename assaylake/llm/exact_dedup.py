"""Exact deduplication that compares full texts using Patricia tries. Hashes are used only for bucketing.

1. Each input partition selects one *representative* per distinct text. Its duplicates drop their text and reference
   it by a join key, ``ticket``, so even a text that makes up a third of the corpus is shuffled once per partition.
2. Representatives are bucketed by length and content hash. One trie per bucket finds the smallest id for each text.
3. Subtrees that a trie spills are written to shared scratch space and repartitioned into smaller buckets in the
   next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaylake.llm.arrays import runs, to_batches, to_rows
from assaylake.llm.documents import (
    select_id_and_text,
    repartition_by_bucket,
    select_matching_docs,
    text_hash,
)
from assaylake.llm.patricia import Entry, PatriciaTrie
from assaylake.llm.workers import prepare_executors
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.session import materialize

_ROW_FIELDS = [
    (name, pa.int64()) for name in ("doc_id", "text_hash", "ticket", "copies")
]
_RESULT_FIELDS = [
    ("keep_id", pa.int64()),
    ("group_size", pa.int64()),
    ("kept", pa.bool_()),
    ("text_sha256", pa.string()),
]
# Partition-local duplicates have null `copies` and `body`. A representative keeps its `body` until it is resolved.
_PENDING_SCHEMA = pa.schema([*_ROW_FIELDS, ("body", pa.binary())])
_RESULT_SCHEMA = pa.schema([*_PENDING_SCHEMA, *_RESULT_FIELDS])
_NULL_RESULT = (None,) * len(_RESULT_FIELDS)


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips the common case of a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(
    docs: DataFrame, bucket_texts: int = 512, trie_bytes: int = 64 << 20
) -> DataFrame:
    """Group rows with identical text after ``normalize_whitespace`` and mark the smallest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the
    normalized text, and ``text_hash``. Each trie receives ``bucket_texts`` texts on average and spills when it
    exceeds ``trie_bytes``; neither setting affects the result.

    Null text is treated as empty. Exactly one row per group is ``kept``, even with duplicate rows or ids. A null id
    is kept only if its group has no non-null id. Empty input gives empty output; other columns are ignored.
    """
    prepare_executors(docs.sparkSession)
    normalized_df = select_id_and_text(docs).select(
        "doc_id", text_hash(), normalize_whitespace("text").cast("binary").alias("body")
    )
    # Sorting on every column keeps representatives and their join keys deterministic across task retries.
    sorted_df = normalized_df.sortWithinPartitions(
        "body", asc_nulls_last("doc_id"), "text_hash"
    )
    pending_df = sorted_df.mapInArrow(
        _select_representatives, from_arrow_schema(_PENDING_SCHEMA)
    )
    n_rows = docs.count()
    pass_dfs = []
    for pass_index in count():
        pass_dfs.append(
            materialize(
                _resolve_duplicates(
                    pending_df,
                    n_rows,
                    pass_index,
                    max(1, bucket_texts // 8**pass_index),
                    trie_bytes,
                )
            )
        )
        pending_df = pass_dfs[-1].where(isnotnull("body")).select(_PENDING_SCHEMA.names)
        if not (n_rows := pending_df.count()):
            break

    all_passes_df = union_by_name(pass_dfs)
    representatives_df = all_passes_df.where(isnotnull("kept"))
    lookup_df = representatives_df.where("copies > 1").select(
        "ticket", "keep_id", "group_size", "text_sha256"
    )
    duplicates_df = all_passes_df.where(isnull("copies")).select(
        "doc_id", "text_hash", "ticket", lit(False).alias("kept")
    )
    result_df = union_by_name(
        [representatives_df, lookup_join(duplicates_df, lookup_df, ["ticket"])]
    )
    return result_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all their original columns."""
    return select_matching_docs(docs, exact_duplicates(docs).where("kept"))


def _select_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        text_groups = groupby(
            to_rows(batches, "doc_id", "text_hash", "body"), itemgetter(2)
        )
        for join_key, (body, group) in enumerate(
            text_groups, TaskContext.get().partitionId() << 32
        ):
            representative, copies = next(group), 1
            for doc_id, hash_value, _ in group:
                copies += 1
                yield doc_id, hash_value, join_key, None, None
            yield *representative[:2], join_key, copies, body

    return to_batches(generate_rows(), _PENDING_SCHEMA, "body")


def _resolve_duplicates(
    df: DataFrame, n_rows: int, seed: int, bucket_texts: int, trie_bytes: int
) -> DataFrame:
    def resolve_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = (
            to_rows(bucket, *_PENDING_SCHEMA.names)
            for _, bucket in runs(batches, "bucket")
        )
        return to_batches(
            (
                row
                for bucket in buckets
                for row in _resolve_bucket_duplicates(bucket, trie_bytes)
            ),
            _RESULT_SCHEMA,
            "body",
        )

    # Partition-local duplicates need no co-location, so salt them by join key and id to avoid skew.
    salt = when(isnull("body"), xxhash64("ticket", "doc_id"))
    bucketed_df = repartition_by_bucket(
        df,
        n_rows,
        bucket_texts,
        lit(seed),
        octet_length("body"),
        xxhash64("body"),
        salt,
    )
    return bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        resolve_buckets, from_arrow_schema(_RESULT_SCHEMA)
    )


def _resolve_bucket_duplicates(
    rows: Iterable[tuple], trie_bytes: int
) -> Iterator[tuple]:
    trie = PatriciaTrie(trie_bytes)
    for doc_id, hash_value, join_key, copies, body in rows:
        if body is None:
            yield doc_id, hash_value, join_key, None, None, *_NULL_RESULT
            continue
        for spilled_body, entry in trie.insert(
            body, Entry((doc_id is None, doc_id, hash_value, join_key), copies)
        ):
            yield *entry.first[1:], entry.copies, spilled_body, *_NULL_RESULT
    for body, node in trie.terminals():
        group_size = sum(entry.copies for entry in node.entries)
        digest = hashlib.sha256(body).hexdigest()
        for entry in node.entries:
            yield *entry.first[1:], entry.copies, None, node.owner[
                1
            ], group_size, entry.first == node.owner, digest
