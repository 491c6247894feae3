"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than the context window are split: into full-window chunks, plus a remainder that is packed
like a short document. Documents are hash-partitioned into *pools*, so each pool is a representative sample of the
corpus regardless of input order. Each pool is packed independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaylake.llm.arrays import runs, to_batches
from assaylake.llm.documents import select_id_and_text, repartition_by_bucket
from assaylake.llm.tokens import ID_TYPE, DocumentEncoder
from assaylake.llm.workers import prepare_executors

CONTEXT_WINDOW = 2048

_PIECE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "sequence_id",
                "offset",
                "doc_id",
                "start",
                "length",
                "doc_tokens",
            )
        ),
        ("ids", pa.binary()),
    ]
)


class OpenWindows:
    """Tracks partially filled windows in a segment tree indexed by remaining capacity.

    Each node stores the largest remaining capacity of any window in its subtree, so one descent finds the best fit.
    """

    def __init__(self, window_size: int) -> None:
        self._leaves = 1 << window_size.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, capacity: int) -> None:
        if capacity:
            self._with_room[capacity].append(sequence_id)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens. Return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _best_fit_decreasing(
    remainders: list[tuple], window_size: int, sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    open_windows = OpenWindows(window_size)
    for doc_id, start, length, doc_tokens, ids in sorted(
        remainders, key=lambda chunk: -chunk[2]
    ):
        sequence_id, capacity = open_windows.take_tightest(length) or (
            next(sequence_ids),
            window_size,
        )
        open_windows.add(sequence_id, capacity - length)
        yield sequence_id, window_size - capacity, doc_id, start, length, doc_tokens, ids


def _pack_pool(
    pool_id: int,
    documents: Iterable[tuple[int, np.ndarray]],
    window_size: int,
    max_buffered: int,
) -> Iterator[tuple]:
    """Emit full windows immediately. Buffer remainders and pack them on reaching ``max_buffered`` or the end of input."""
    sequence_ids = count(pool_id << 32)
    remainders = []
    for doc_id, ids in documents:
        remainder_start = len(ids) - len(ids) % window_size
        for start in range(0, remainder_start, window_size):
            yield next(sequence_ids), 0, doc_id, start, window_size, len(ids), ids[
                start : start + window_size
            ].tobytes()
        if remainder_start < len(ids):
            remainders.append(
                (
                    doc_id,
                    remainder_start,
                    len(ids) - remainder_start,
                    len(ids),
                    ids[remainder_start:].tobytes(),
                )
            )
        if len(remainders) == max_buffered:
            yield from _best_fit_decreasing(remainders, window_size, sequence_ids)
            remainders = []
    yield from _best_fit_decreasing(remainders, window_size, sequence_ids)


def pack(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window_size: int = CONTEXT_WINDOW,
    pool_documents: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``window_size`` tokens, each token in exactly one chunk.

    Returns one row per chunk: ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence, ``doc_id``,
    ``start`` within the document, ``length``, ``doc_tokens`` and the token ``ids`` as little-endian 32-bit integers.
    The result is independent of input partitioning, and each task buffers at most ``2 * pool_documents`` remainders.

    Null or empty text encodes to just the end-of-document token. Duplicate rows and rows with a null id are packed
    like any other. Chunks of equal length are placed in ``doc_id`` order. Empty input gives empty output; other
    columns are ignored.
    """
    if window_size < 1 or pool_documents < 1:
        raise ValueError("window and pool_documents must be positive.")
    prepare_executors(docs.sparkSession)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in runs(batches, "bucket"):
            chunks = _pack_pool(
                pool_id,
                encoder.documents(pool_batches),
                window_size,
                2 * pool_documents,
            )
            yield from to_batches(chunks, _PIECE_SCHEMA, "ids")

    bucketed_df = repartition_by_bucket(
        select_id_and_text(docs), docs.count(), pool_documents, "doc_id", "text"
    )
    return bucketed_df.sortWithinPartitions("bucket", "doc_id", "text").mapInArrow(
        pack_pools, from_arrow_schema(_PIECE_SCHEMA)
    )


def padded_sequences(
    chunks_df: DataFrame, pad_id: int, window_size: int = CONTEXT_WINDOW
) -> DataFrame:
    """Concatenate chunks into sequences: ``sequence_id``, ``ids``, and ``doc_ids`` and ``lengths`` for attention masks.

    A sequence is padded to ``window_size`` unless its length is a power of two, which can be batched without padding.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("filled")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = (
        when(bit_count("filled") == 1, col("filled")).otherwise(window_size).cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        rpad(
            concatenated_ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
