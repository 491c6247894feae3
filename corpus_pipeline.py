"""Turn raw documents into packed training sequences with two filters, two deduplication stages and packing.

Each stage takes a Spark session, the previous stage's output and the input directory, from which the filters read
``labels``. All stages but the last return a subset of their input rows with every column preserved. In every stage,
null text is treated as empty, a null id is treated like any other id, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.llm import recipe
from assaylake.llm.exact_dedup import drop_exact_duplicates
from assaylake.llm.packing import pack
from assaylake.llm.simhash import drop_near_duplicates
from assaylake.session import materialize
from assaylake.sources.tables import InputTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon scores as toxic. Duplicate rows get the same result."""
    return docs.where(
        recipe.learned_toxicity(docs, InputTables(spark, sf_dir).read("labels"))
        < recipe.THRESHOLD
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned discriminant scores as low quality. Duplicate rows get the same result."""
    return docs.where(
        recipe.learned_quality(docs, InputTables(spark, sf_dir).read("labels"))
        >= recipe.THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per connected component."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.BIT_RADIUS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the sequence segments with their token ids."""
    return pack(docs, recipe.document_encoder())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage."""
    docs = InputTables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
