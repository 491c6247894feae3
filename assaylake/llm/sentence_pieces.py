"""SentencePiece encoding and decoding as column functions. Neither triggers a shuffle or affects other columns."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from assaylake.llm.documents import sanitize_text
from assaylake.llm.piece_table import PieceDecoder, PieceEncoder
from assaylake.llm.workers import prepare_executors

# Each Python worker caches the lookup tables of its most recently used model across tasks.
_cached_encoder = lru_cache(maxsize=1)(PieceEncoder)
_cached_decoder = lru_cache(maxsize=1)(PieceDecoder)


class SentencePieces:
    """Tokenizer for the SentencePiece BPE model at ``path``, which must be readable from every executor."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_executors(spark)
        self.path = path

    def encode(self, text: str | Column) -> Column:
        """Encode the full text as an ``array<int>`` of token ids. Null or empty text returns an empty array."""
        # Mark the UDF nondeterministic so Catalyst cannot inline it into a later ``decode`` and encode the text twice.
        return arrow_udf(self._encode_batch, "array<int>").asNondeterministic()(
            sanitize_text(text)
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to text.

        A null or empty array returns an empty string. A null or out-of-vocabulary id raises an error.
        """
        return arrow_udf(self._decode_batch, "string")(ids)

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        return _cached_encoder(self.path).encode(texts)

    def _decode_batch(self, ids: pa.Array) -> pa.Array:
        return _cached_decoder(self.path).decode(ids)
