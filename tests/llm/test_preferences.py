"""Tests for preference pairs: the common prefix of turns is the prompt, and masks cover assistant responses."""

import random
from collections import defaultdict

from assaylake.llm.preferences import SIDES, ChatTemplate, format_preferences
from assaylake.sources.literal import create_local_dataframe
from tests.llm.corpus import get_executed_plan, add_conflicting_columns

SIMPLE_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="$", between="|")


def make_turns_df(spark, rows):
    schema = "conv_id long, side string, turn long, role string, text string"
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(3)
    )


def test_formats_pair_as_prompt_and_two_masked_completions(spark):
    # Synthetic chat turns.
    prompt_turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    completions = {
        "chosen": [("assistant", "4 🧿")],
        "rejected": [("assistant", "5"), ("user", "No"), ("assistant", "4")],
    }
    rows = [
        (1, side, turn, *message)
        for side in SIDES
        for turn, message in enumerate(prompt_turns + completions[side])
    ]
    formatted_df = format_preferences(make_turns_df(spark, rows))
    assert not any(
        keyword in get_executed_plan(formatted_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )

    (pair,) = formatted_df.collect()
    assert pair.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prompt_turns
    )
    assert pair.chosen == "<|im_start|>assistant\n4 🧿<|im_end|>\n"
    assert [pair.chosen[start:stop] for start, stop in pair.chosen_mask] == [
        "4 🧿<|im_end|>"
    ]
    assert [pair.rejected[start:stop] for start, stop in pair.rejected_mask] == [
        "5<|im_end|>",
        "4<|im_end|>",
    ]
    assert (pair.part, pair.prompt_turns, pair.trainable) == (0, 4, True)


def test_concatenated_parts_reconstruct_full_pair(scattered):
    rng, rows, expected = random.Random(11), [], {}
    # Use only a few distinct synthetic turns so the sides often match again after diverging.
    choices = [(role, text) for role in ("user", "assistant") for text in "xy"]
    for conv_id in range(60):
        prompt_turns, *completions = (
            rng.choices(choices, k=rng.randrange(1, 12)) for _ in range(3)
        )
        for side, completion in zip(SIDES, completions):
            rows += [
                (conv_id, side, turn, *message)
                for turn, message in enumerate(prompt_turns + completion)
            ]
        while all(completions) and completions[0][0] == completions[1][0]:
            prompt_turns, completions = prompt_turns + completions[0][:1], [
                completion[1:] for completion in completions
            ]
        expected[conv_id] = [
            "".join(f"[{role}]{text}$|" for role, text in messages)
            for messages in (prompt_turns, *completions)
        ]
        expected[conv_id] += [
            "".join(f"{text}$" for role, text in completion if role == "assistant")
            for completion in completions
        ]

    actual = defaultdict(lambda: [""] * 5)
    for part in (
        format_preferences(
            make_turns_df(scattered, rows), SIMPLE_TEMPLATE, part_turns=4
        )
        .orderBy("part")
        .collect()
    ):
        masked_texts = [
            "".join(part[side][start:stop] for start, stop in part[f"{side}_mask"])
            for side in SIDES
        ]
        for i, text in enumerate(
            [part.prompt, part.chosen, part.rejected, *masked_texts]
        ):
            actual[part.conv_id][i] += text
    assert actual == expected


def test_part_size_is_bounded_with_tied_or_sparse_turn_numbers(scattered):
    tied_rows = [
        (None, side, 7, "user", f"{i:03}") for side in SIDES for i in range(100)
    ]
    sparse_rows = [
        (1, side, i * 10**9 + len(side), "user", "same")
        for side in SIDES
        for i in range(3)
    ]
    parts_df = format_preferences(
        make_turns_df(scattered, tied_rows * 2 + sparse_rows),
        SIMPLE_TEMPLATE,
        part_turns=40,
    ).orderBy("conv_id", "part")
    assert parts_df.select("conv_id", "prompt_turns").collect() == [
        (None, 40),
        (None, 40),
        (None, 20),
        (1, 3),
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, side, 0, "user", "same") for side in (*SIDES, "chosen")],
        (2, "chosen", 0, "assistant", "alone"),
        (3, "chosen", None, None, None),
        (3, "rejected", 0, "unknown", ""),
        (3, "chosen", 1, "user", "b"),
        (3, "chosen", 1, "user", "a"),
        (None, "chosen", 0, "assistant", long_text),
        (None, "rejected", 0, "assistant", ""),
        (4, None, 0, "user", "no side"),
    ]
    pairs = format_preferences(make_turns_df(spark, rows), SIMPLE_TEMPLATE).collect()
    assert {
        pair.conv_id: (pair.prompt, pair.chosen, pair.rejected, pair.trainable)
        for pair in pairs
    } == {
        1: ("[user]same$|", "", "", False),
        2: ("", "[assistant]alone$|", "", False),
        3: ("[unknown]$|", "[user]a$|[user]b$|", "", False),
        None: ("", f"[assistant]{long_text}$|", "[assistant]$|", True),
    }


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(make_turns_df(spark, [])).collect() == []
