"""Production parameters shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from assaylake.llm.documents import in_fold
from assaylake.llm.quality import fit_discriminant, quality
from assaylake.llm.tokens import DocumentEncoder, vocabulary_file
from assaylake.llm.toxicity import fit_lexicon, toxicity

# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.3

SHINGLE_WORDS = 4
BIT_RADIUS = 4

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"


def document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    return DocumentEncoder(vocabulary_file(VOCABULARY, tokenizer_dir), END_ID)


def held_out_for_toxicity() -> Column:
    return in_fold(folds=4, fold=2)


def held_out_for_quality() -> Column:
    return in_fold(folds=5, fold=0)


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a toxicity model, excluding the held-out labels, and return a score column for ``docs``."""
    return toxicity(docs, fit_lexicon(docs, labels.where(~held_out_for_toxicity())))


def learned_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model, excluding the held-out labels, and return a score column for ``docs``."""
    return quality(docs, fit_discriminant(docs, labels.where(~held_out_for_quality())))
