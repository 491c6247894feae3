"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its README describes the operators and the pipeline.
"""
