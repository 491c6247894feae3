"""Similarity self-join that finds all text pairs within edit distance two, without a cross join.

Each text gets a set of signatures, chosen so that two texts within two edits always share one and other texts
rarely do. Texts are joined on signature, and the candidate pairs are verified against the full text.

* Short texts use their deletion neighbourhood: one signature for each way of deleting up to two characters.
* Long texts would have too many deletion variants, so they are split into segments. Two edits affect at most two
  segments, so each signature hashes the text with two segments omitted.
* Near-identical long texts produce oversized signature buckets. Instead of being joined, these texts get new
  signatures, recursively, from only the *part* in which they can still differ, until that part is short.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substring,
    xxhash64,
    zip_with,
)

from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.session import materialize

MAX_EDITS = 2
MAX_SHORT_TEXT_LENGTH = 32
_NUM_SEGMENTS = 8
_BUCKET_SIZE_THRESHOLD = 16
_SIGNATURES_PER_TASK = 250_000


def _slice_part(start: Column, end: Column) -> Column:
    """Return the substring of ``part`` from zero-based offset ``start`` (inclusive) to ``end`` (exclusive)."""
    return substring("part", start + 1, end - start)


def _deletion_signatures(parts_df: DataFrame) -> DataFrame:
    """Hash each variant with the characters at 1-based positions ``first < second`` deleted; 0 deletes nothing."""
    first = col("first")
    second = col("second")
    length = col("length")
    variants_df = (
        parts_df.where(length <= MAX_SHORT_TEXT_LENGTH + MAX_EDITS)
        .withColumn("second", explode(sequence(lit(0), length)))
        .withColumn("first", explode(sequence(lit(0), greatest(second - 1, lit(0)))))
    )
    remaining_text = concat(
        _slice_part(lit(0), first - 1),
        _slice_part(first, second - 1),
        _slice_part(second, length),
    )
    return variants_df.select(
        "block", "text", xxhash64("scope", remaining_text).alias("signature")
    )


def _segment_signatures(parts_df: DataFrame) -> DataFrame:
    """Hash each variant with two segments omitted, aligned to a potential match up to two characters shorter.

    ``first_growth`` and ``second_growth`` are the length differences between this text's two segments and the
    match's. When both are zero, this text acts as the shorter side of the pair. For adjacent segments only
    the total difference matters. The omitted segments become the new ``part``.
    """
    length_deltas = [(0, 0), (0, 1), (1, 1), (1, 0), (1, -1), (-1, 1)]
    cases = [
        (first, second, *deltas)
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in (length_deltas if second > first + 1 else length_deltas[:3])
    ]
    cases_array = expr(f"array({', '.join(f'struct{case}' for case in cases)})")
    variants_df = parts_df.where(col("length") > MAX_SHORT_TEXT_LENGTH).select(
        "*",
        inline(cases_array).alias("first", "second", "first_growth", "second_growth"),
    )
    first = col("first")
    second = col("second")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    match_length = col("length") - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(match_length.cast("bigint") * segment / _NUM_SEGMENTS).cast("int")

    boundaries = [
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + total_delta,
    ]
    substrings = [
        _slice_part(start, end)
        for start, end in zip([lit(0), *boundaries], [*boundaries, col("length")])
    ]
    signature = xxhash64("scope", match_length, first, second, concat(*substrings[::2]))
    return variants_df.select(
        "block",
        "text",
        signature.alias("signature"),
        concat(*substrings[1::2]).alias("part"),
    )


def _common_prefix_length(part: Column) -> Column:
    """Return an aggregate for a group's common prefix length. Only the min and max values need comparing."""
    char_matches = zip_with(
        split(F.min(part), ""), split(F.max(part), ""), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(char_matches, False), False).cast("int") - 1


def _strip_common_affixes(oversized_df: DataFrame) -> DataFrame:
    """Strip the common prefix and suffix from the parts in each signature bucket, which preserves edit distances."""
    part = col("part")
    affix_lengths_df = oversized_df.groupBy("signature").agg(
        _common_prefix_length(part).alias("start"),
        least(
            _common_prefix_length(reverse(part)),
            F.min(F.length(part)) - _common_prefix_length(part),
        ).alias("end"),
    )
    stripped_part = _slice_part(col("start"), F.length(part) - col("end")).alias("part")
    return lookup_join(oversized_df, affix_lengths_df, ["signature"]).select(
        "block", "text", col("signature").alias("scope"), stripped_part
    )


def _generate_signatures(parts_df: DataFrame) -> list[DataFrame]:
    """Generate signatures from materialized rows of ``block``, ``text``, ``part`` and its comparison ``scope``."""
    row_count, max_length = parts_df.agg(count("*"), F.max(F.length("part"))).first()
    # Each part explodes into up to a few hundred signatures, which Spark cannot estimate from the input size.
    num_partitions = row_count * 200 // _SIGNATURES_PER_TASK + 1
    partitioned_df = parts_df.repartition(num_partitions, "scope", "text").withColumn(
        "length", F.length("part")
    )
    if not row_count or max_length <= MAX_SHORT_TEXT_LENGTH:
        return [_deletion_signatures(partitioned_df)]
    segment_signatures_df = _segment_signatures(partitioned_df)
    hot_keys_df = materialize(
        segment_signatures_df.groupBy("signature")
        .count()
        .where(col("count") > _BUCKET_SIZE_THRESHOLD)
        .drop("count")
    )
    oversized_df = materialize(
        lookup_join(segment_signatures_df, hot_keys_df, ["signature"], "left_semi")
    )
    refined_dfs = _generate_signatures(
        materialize(_strip_common_affixes(oversized_df).distinct())
    )
    return [
        _deletion_signatures(partitioned_df),
        lookup_join(
            segment_signatures_df.drop("part"), hot_keys_df, ["signature"], "left_anti"
        ),
        *refined_dfs,
    ]


def generate_candidate_pairs(texts_df: DataFrame) -> DataFrame:
    """Return ``block``, ``text`` and ``other_text``, with ``text < other_text``, once per shared signature."""
    parts_df = (
        texts_df.select("block", "text")
        .distinct()
        .withColumns({"scope": xxhash64("block"), "part": col("text")})
    )
    signatures_df = union_by_name(_generate_signatures(materialize(parts_df)))
    matches_df = signatures_df.join(
        signatures_df.withColumnRenamed("text", "other_text").hint("merge"),
        ["signature", "block"],
    )
    return matches_df.where("text < other_text").select("block", "text", "other_text")


def find_similar_texts(texts_df: DataFrame) -> DataFrame:
    """Find all pairs of distinct ``text`` values in the same ``block`` with an edit distance of one or two.

    Returns ``block``, ``text``, ``other_text`` and ``edits``, one row per pair, with ``text < other_text``.
    """
    edit_distance = levenshtein("text", "other_text", MAX_EDITS)
    return (
        generate_candidate_pairs(texts_df)
        .distinct()
        .withColumn("edits", edit_distance)
        .where("edits > 0")
    )
