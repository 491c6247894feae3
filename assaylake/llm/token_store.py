"""Store a corpus as a single stream of token ids in ascending ``doc_id`` order, compressed as Re-Pair grammars.

``shards`` has one row per shard with its serialised grammar, document ids and document offsets. Each task writes
one partition (``part``) of the stream, and ``parts`` records each partition's start offset. Using Parquet lets the
store live anywhere Spark can write and keeps task retries from duplicating data. ``parts`` is written last; the
store cannot be read without it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from assaylake.llm.arrays import offsets_from_sizes, to_batches, to_rows
from assaylake.llm.documents import select_id_and_text
from assaylake.llm.grammar import Grammar
from assaylake.llm.tokens import DocumentEncoder
from assaylake.llm.workers import prepare_executors

_SHARD_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "part",
                "start_in_part",
                "n_tokens",
                "first_doc_id",
                "last_doc_id",
            )
        ),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
        ("grammar", pa.binary()),
    ]
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)

# Rows are hundreds of kilobytes each, so Parquet must check the row group size every few rows.
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def _split_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _compress_shards(
    partition_id: int, shards: Iterable[list[tuple]]
) -> Iterator[tuple]:
    start = 0
    for shard in shards:
        doc_ids, token_arrays = zip(*shard)
        token_ids = np.concatenate(token_arrays)
        first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
        offsets = offsets_from_sizes(list(map(len, token_arrays)))
        yield partition_id, start, len(token_ids), first_id, doc_ids[
            -1
        ], doc_ids, offsets, Grammar.compress(token_ids).to_bytes()
        start += len(token_ids)


def _decompress_shards(
    shards: Iterable[tuple], id_range: tuple[int, int] | None
) -> Iterator[tuple]:
    for shard_start, doc_ids, offsets, grammar_bytes in shards:
        selected_docs = [
            (doc_id, start, stop)
            for doc_id, (start, stop) in zip(doc_ids, pairwise(offsets))
            if not id_range
            or (doc_id is not None and id_range[0] <= doc_id <= id_range[1])
        ]
        if selected_docs:
            span_start = selected_docs[0][1]
            span_stop = selected_docs[-1][2]
            token_ids = Grammar.from_bytes(grammar_bytes).extract(span_start, span_stop)
            for doc_id, start, stop in selected_docs:
                yield doc_id, shard_start + start, stop - start, token_ids[
                    start - span_start : stop - span_start
                ].tobytes()


class TokenStore:
    """Token store rooted at ``path``, which must be accessible to all executors through Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = prepare_executors(spark)
        self.folder = path.rstrip("/")

    def write(
        self, docs: DataFrame, encoder: DocumentEncoder, shard_tokens: int = 1 << 18
    ) -> None:
        """Encode and write all documents, closing each shard at a document boundary once it reaches ``shard_tokens``.

        Null or empty text is stored as just the EOS token. Null ids sort first, and rows with duplicate ids are all
        stored in a deterministic order. Empty input creates an empty store, and extra columns are ignored. An
        existing store is never overwritten.
        """

        def compress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = _split_into_shards(encoder.documents(batches), shard_tokens)
            return to_batches(
                _compress_shards(TaskContext.get().partitionId(), shards),
                _SHARD_SCHEMA,
                "grammar",
            )

        # The text hash breaks ties within a doc_id, so range partitioning can split a skewed id across partitions.
        sort_keys = ("doc_id", xxhash64("text"))
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = sorted_docs.mapInArrow(
            compress_partition, from_arrow_schema(_SHARD_SCHEMA)
        )
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{self.folder}/shards")

        # This unpartitioned window processes only one row per write task.
        preceding_parts = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        part_sizes = (
            self.shards().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        offsets = part_sizes.select(
            "part",
            coalesce(F.sum("n_tokens").over(preceding_parts), lit(0)).alias(
                "part_start"
            ),
        )
        offsets.write.parquet(f"{self.folder}/parts")

    def shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self.folder}/shards"
        )

    def read(self, id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian, 32-bit).

        If ``id_range`` (inclusive) is given, only the shards and grammar rules covering those documents are expanded.
        """
        shards = self.shards()
        if id_range:
            shards = shards.where(
                (col("last_doc_id") >= id_range[0])
                & (col("first_doc_id") <= id_range[1])
            )
        parts = self.spark.read.schema("part long, part_start long").parquet(
            f"{self.folder}/parts"
        )
        with_offsets = shards.join(broadcast(parts), "part").withColumn(
            "start", expr("part_start + start_in_part")
        )
        columns = ("start", "doc_ids", "doc_offsets", "grammar")

        def decompress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_batches(
                _decompress_shards(to_rows(batches, *columns), id_range),
                _DOCUMENT_SCHEMA,
                "ids",
            )

        return with_offsets.select(*columns).mapInArrow(
            decompress_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
        )
