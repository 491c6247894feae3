"""Formatting preference pairs for methods such as DPO, with SQL functions alone.

The turns that a chosen and a rejected conversation have in common are rendered once, as the prompt. What is left of
each is its completion, with a mask over the words that the assistant is to be trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from assaylake.operators.joins import lookup_join, with_columns_evaluated_once
from assaylake.operators.ordered import OrderedGroups, row_number
from assaylake.session import configure, materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``after_role``, its text, ``closing`` and ``between``. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns,
            lambda turn: concat(self.header(turn), self.body(turn), lit(self.between)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """The spans ``[start, stop)`` of the rendered turns, in code points, that hold the trained role's bodies."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["length"] + length(self.header(turn))
            stop = start + length(self.body(turn))
            extended = array_append(
                state["spans"], struct(start.alias("start"), stop.alias("stop"))
            )
            spans = when(turn["role"] == self.trained_role, extended).otherwise(
                state["spans"]
            )
            return struct(
                (stop + len(self.between)).alias("length"), spans.alias("spans")
            )

        no_spans = array().cast("array<struct<start: long, stop: long>>")
        nothing = struct(lit(0).cast("long").alias("length"), no_spans.alias("spans"))
        return aggregate(turns, nothing, advance, lambda state: state["spans"])


CHAT_ML = ChatTemplate()


def format_preferences(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, part_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (their order), ``role``, ``text``.

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``,
    ``rejected_mask`` and ``trainable`` (both masks have a span). A pair is one row, part 0, unless a side has over
    ``part_turns`` turns. It then goes on in further parts, whose texts joined in order are the whole prompt and the
    whole completions, so no task ever holds an endless conversation. A mask counts from the start of its own part.

    Turns are equal if their roles and texts are. A null text is empty, a null role is ``unknown``, a null ``turn``
    comes first, and null ``conv_id`` is one conversation. Repeated rows count once, and other ties in ``turn`` are
    ordered by role and text. Rows of any other ``side`` are ignored, as are other columns. Identical sides are all
    prompt, and a missing side is empty; neither is ``trainable``. No rows give no rows.
    """
    configure(turns.sparkSession)
    said = struct(
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    rows = turns.where(col("side").isin(*SIDES)).select(
        "conv_id", "side", "turn", said.alias("said")
    )
    long = materialize(
        rows.groupBy("conv_id").count().where(col("count") > part_turns).drop("count")
    )

    parts = _group_turns(
        lookup_join(rows, long, ["conv_id"], "left_anti"), part=lit(0)
    ).withColumn("parted", lit(False))
    if not long.isEmpty():
        parts = parts.unionByName(
            _group_long_conversations(
                lookup_join(rows, long, ["conv_id"], "left_semi"), part_turns
            )
        )
    divided = with_columns_evaluated_once(
        parts, shared=when(col("parted"), 0).otherwise(_common_prefix_length())
    )
    own = {side: F.slice(side, col("shared") + 1, size(side)) for side in SIDES}
    formatted = divided.select(
        "conv_id",
        "part",
        col("shared").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *(template.render(own[side]).alias(side) for side in SIDES),
        *(template.mask(own[side]).alias(f"{side}_mask") for side in SIDES),
    )
    return formatted.withColumn(
        "trainable", least(size("chosen_mask"), size("rejected_mask")) > 0
    )


def _group_turns(rows: DataFrame, part: Column) -> DataFrame:
    """One row per conversation and part, with each side's distinct turns in order."""

    def turns_of(side: str) -> Column:
        return sort_array(
            collect_set(when(col("side") == side, struct("turn", "said")))
        )["said"].alias(side)

    return rows.groupBy("conv_id", part.cast("long").alias("part")).agg(
        *map(turns_of, SIDES)
    )


def _group_long_conversations(rows: DataFrame, part_turns: int) -> DataFrame:
    """Gather conversations that many tasks must share, and say whether the sides ``parted`` in an earlier part."""
    placed = OrderedGroups.of(
        rows.distinct(), ["conv_id", "side"], ["turn", "said"]
    ).with_columns(place=row_number())
    parts = materialize(
        _group_turns(placed.rows, part=floor((col("place") - 1) / part_turns))
    )
    # This window sees one flag per part, and no text.
    earlier = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flags = parts.select(
        "conv_id", "part", (col("chosen") != col("rejected")).alias("parted")
    )
    return lookup_join(
        parts,
        flags.withColumn("parted", bool_or("parted").over(earlier)),
        ["conv_id", "part"],
    )


def _common_prefix_length() -> Column:
    """How many leading turns the sides share. The shorter side is padded with nulls, which equal no turn."""
    agreements = zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected))
    return (array_position(array_append(agreements, False), False) - 1).cast("int")
