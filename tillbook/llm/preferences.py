"""Preference pairs for training: one shared prompt, and two completions with loss masks.

Built-in expressions only. The point at which the two conversations part is found on digests of their
turns, so the texts are shuffled just once, to be rendered.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, ChatML by default, and whose turns the model is to learn."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    learned_role: str = "assistant"

    def render(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))
        return F.concat(header, turn["text"], F.lit(self.end + self.separator))

    def mask(self, turn: Column) -> Column:
        """One digit per code point of the rendered turn: 1 on a learned turn's text and end mark, else 0."""
        header = F.repeat(
            F.lit("0"), F.length(turn["role"]) + len(self.before_role + self.after_role)
        )
        digit = F.when(turn["role"] == self.learned_role, "1").otherwise("0")
        body = F.repeat(digit, F.length(turn["text"]) + len(self.end))
        return F.concat(header, body, F.lit("0" * len(self.separator)))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Pair the `chosen` and `rejected` conversations, each in rows of `conv_id`, `turn`, `role` and `text`.

    The `prompt` is the longest run of opening turns that agree in number, role and text; there are
    `prompt_turns` of them. `chosen` and `rejected` are what follows on each side, so prompt and
    completion together are the whole conversation. `chosen_mask` and `rejected_mask` mark the code
    points that count in the loss; no part of the prompt does. A pair is `usable` if both completions
    have a turn to learn.

    A pair makes one row, with `part` 0. Only one whose turn numbers reach `part_turns` continues in
    further parts, to be concatenated column by column, so that no row or task holds all of it.

    Equal conversations have empty completions, and one without a partner has an empty prompt; neither
    is usable. A null role or text is empty, and a null turn comes first. Repeated rows count once, and
    different rows with one turn number are ordered by role and text. Rows without `conv_id` belong to
    no pair. Other columns are ignored, and empty tables give no rows.
    """
    turns = _prepare_turns(chosen, "chosen", part_turns).unionByName(
        _prepare_turns(rejected, "rejected", part_turns)
    )
    parts = turns.groupBy("conv_id", "part").agg(
        *_collect_by_side(F.struct("turn", "role", "text"))
    )
    parts = parts.join(
        _find_divergence_points(turns, template.learned_role), ["conv_id", "part"]
    )

    def written(found: Column, form: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(found, form), "")

    shared = F.filter(
        "chosen", lambda turn: F.col("fork").isNull() | (turn["turn"] < F.col("fork"))
    )
    own = {
        side: F.filter(side, lambda turn: turn["turn"] >= F.col("fork"))
        for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        F.size(shared).alias("prompt_turns"),
        written(shared, template.render).alias("prompt"),
        *(written(own[side], template.render).alias(side) for side in _SIDES),
        *(written(own[side], template.mask).alias(f"{side}_mask") for side in _SIDES),
        "usable",
    )


def _prepare_turns(conversations: DataFrame, side: str, part_turns: int) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.expr(f"greatest(turn, 0) div {part_turns:d}").alias("part"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(side).alias("side"),
    )


def _collect_by_side(value: Column) -> list[Column]:
    return [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, value))).alias(side)
        for side in _SIDES
    ]


def _find_divergence_points(turns: DataFrame, learned_role: str) -> DataFrame:
    """For each part of a pair: the pair's first turn that differs, as `fork`, and whether it is `usable`."""
    digests = F.struct(
        "turn", "role", F.unhex(F.md5("text")).cast("string").alias("digest")
    )
    parts = turns.groupBy("conv_id", "part").agg(*_collect_by_side(digests))
    differing = F.zip_with(
        *_SIDES,
        lambda one, other: F.when(
            ~one.eqNullSafe(other), F.least(one.turn, other.turn)
        ),
    )

    pair = Window.partitionBy("conv_id")
    fork = F.min(F.array_min(differing)).over(pair)
    learned = [
        F.filter(side, lambda turn: turn["role"] == learned_role)["turn"]
        for side in _SIDES
    ]
    on_chosen, on_rejected = (
        F.max(F.array_max(numbers)).over(pair) >= fork for numbers in learned
    )
    usable = F.coalesce(on_chosen & on_rejected, F.lit(False))
    return parts.select("conv_id", "part", fork.alias("fork"), usable.alias("usable"))
