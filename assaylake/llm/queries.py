"""Named queries that run each operator with its production parameters on a full table from the input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from assaylake.llm import recipe
from assaylake.llm.exact_dedup import exact_duplicates
from assaylake.llm.hamming_search import nearest_codes, sign_code
from assaylake.llm.html_text import main_text
from assaylake.llm.packing import pack
from assaylake.llm.sentence_pieces import SentencePieces
from assaylake.llm.simhash import near_duplicates
from assaylake.llm.token_store import TokenStore
from assaylake.llm.tokens import vocabulary_file
from assaylake.session import new_scratch_path
from assaylake.sources.tables import InputTables


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("documents")


def _predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= recipe.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with a checksum of its token ids."""
    chunks = pack(_read_documents(spark, data_dir), recipe.document_encoder())
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a lexicon trained on 75% of the labels."""
    docs, labels = map(InputTables(spark, data_dir).read, ("documents", "labels"))
    return _predictions(
        docs, recipe.held_out_for_toxicity(), recipe.learned_toxicity(docs, labels)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to grammar-compressed shards, read them back, and return a checksum per document."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(_read_documents(spark, data_dir), recipe.document_encoder())
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a discriminant trained on 80% of the labels."""
    docs, labels = map(InputTables(spark, data_dir).read, ("documents", "labels"))
    return _predictions(
        docs, recipe.held_out_for_quality(), recipe.learned_quality(docs, labels)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = InputTables(spark, data_dir).read("pages")
    texts = pages.select("page_id", "url", main_text(pages).alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through SentencePiece and return digests of the token ids and the decoded text."""
    model = SentencePieces(spark, vocabulary_file(recipe.PIECE_MODEL))
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", model.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(model.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are within Hamming distance 4."""
    groups = near_duplicates(
        _read_documents(spark, data_dir), recipe.SHINGLE_WORDS, recipe.BIT_RADIUS
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the 10 nearest neighbours by sign-bit Hamming distance."""
    embeddings = InputTables(spark, data_dir).read("embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes.where(col("id") % 50 == 0), codes, k=10)
