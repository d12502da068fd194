"""Tests for preference pair formatting, using synthetic chat turns."""

from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns
from tillbook.llm.preferences import ChatTemplate, format_preferences

MINIMAL_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end="$", separator=" ", learned_role="a"
)


def make_turns(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    )


def test_renders_shared_prompt_once_and_loss_mask_selects_only_answers(spark, plan):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    pairs_df = format_preferences(
        *(
            make_turns(spark, [*prompt_turns, (1, 2, "assistant", answer)])
            for answer in ("4", "5😀")
        )
    )
    prompt = (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    completions = (
        "<|im_start|>assistant\n4<|im_end|>\n",
        "<|im_start|>assistant\n5😀<|im_end|>\n",
    )
    masks = "0" * 22 + "1" * 11 + "0", "0" * 22 + "1" * 12 + "0"
    assert_rows_equal(pairs_df, [(1, 0, 2, prompt, *completions, *masks, True)])
    assert "Python" not in plan(pairs_df)


def test_handles_edge_case_conversations(spark):
    shared_turns = [
        (1, 0, "u", "q"),
        (1, 1, "a", "x"),
        (3, None, None, None),
        (None, 0, "a", "x"),
    ]
    chosen = [
        *shared_turns,
        (2, 0, "a", "x"),
        (3, 5, "a", "y"),
        (3, 5, "a", "x"),
        (3, 5, "a", "x"),
        (4, 0, "u", "q"),
    ]
    rejected = [
        *shared_turns,
        (3, 5, "a", "x"),
        (4, 0, "u", "q"),
        (4, 1, "a", "z" * 100_000),
    ]
    assert_rows_equal(
        format_preferences(
            make_turns(spark, chosen), make_turns(spark, rejected), MINIMAL_TEMPLATE
        ),
        [
            (1, 0, 2, "[u]q$ [a]x$ ", "", "", "", "", False),
            (2, 0, 0, "", "[a]x$ ", "", "000110", "", False),
            (3, 0, 1, "[]$ ", "[a]x$ [a]y$ ", "[a]x$ ", "000110000110", "000110", True),
            (
                4,
                0,
                1,
                "[u]q$ ",
                "",
                f"[a]{'z' * 100_000}$ ",
                "",
                f"000{'1' * 100_001}0",
                False,
            ),
        ],
    )
    assert format_preferences(make_turns(spark, []), make_turns(spark, [])).isEmpty()


def test_splits_long_conversations_into_parts_losslessly(spark):
    rng = random.Random(3)
    rows = ([], [])
    expected = {}
    for conv_id in range(60):
        base_turns = [(rng.choice("ua"), "x" * rng.randrange(3)) for _ in range(14)]
        variants = [
            [
                ("a", "y") if rng.random() < 0.1 else turn
                for turn in base_turns[: rng.randint(9, 14)]
            ]
            for _ in rows
        ]
        for variant_rows, variant in zip(rows, variants):
            variant_rows += [
                (conv_id, turn_index, *turn) for turn_index, turn in enumerate(variant)
            ]
        prefix_length = len(commonprefix(variants))
        completions = [variant[prefix_length:] for variant in variants]
        texts = [
            "".join(f"[{role}]{text}$ " for role, text in turns)
            for turns in (variants[0][:prefix_length], *completions)
        ]
        masks = [
            "".join(
                f"000{'01'[role == 'a'] * (len(text) + 1)}0" for role, text in turns
            )
            for turns in completions
        ]
        expected[conv_id] = (
            prefix_length,
            *texts,
            *masks,
            {all("1" in mask for mask in masks)},
        )

    parts_by_conv_id = defaultdict(list)
    for part in sorted(
        format_preferences(
            make_turns(spark, rows[0]),
            make_turns(spark, rows[1]),
            MINIMAL_TEMPLATE,
            part_turns=4,
        ).collect()
    ):
        parts_by_conv_id[part.conv_id].append(part[2:])
    for conv_id, expected_pair in expected.items():
        counts, *texts, usable_flags = zip(*parts_by_conv_id[conv_id])
        assert (
            len(counts) > 2
            and (sum(counts), *map("".join, texts), set(usable_flags)) == expected_pair
        )
