"""Format preference pairs as a prompt and two masked completions for preference training.

The common prefix of turns in the chosen and rejected conversations is rendered once, as the prompt. The remaining
turns of each form its completion, and its loss mask lists the character spans that contribute to the loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterflight.functions.sql import alias_exprs, quoted, aggregate_by, text
from afterflight.llm.corpus import let_expr

PREFERENCE_COLUMNS = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text and ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: str) -> str:
        return f"concat({text(self.opening)}, {turn}.role, {text(self.after_role)})"

    def rendered(self, turn: str) -> str:
        return f"concat({self.header(turn)}, {turn}.text, {text(self.closing)})"


def collect_conversations(
    turns: DataFrame, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` by ``keys`` into one ordered ``turns`` array per conversation.

    Each conversation becomes one training example, so it must fit in a single row. Duplicate rows are removed before
    the shuffle. Null turn numbers sort last, and ties are broken by role and text. Null keys are grouped like any
    other value.
    """
    sorted_turns = (
        "sort_array(collect_set(struct(turn IS NULL AS unnumbered, turn, role, text)))"
    )
    return aggregate_by(
        turns,
        keys,
        {
            "turns": f"transform({sorted_turns}, it -> struct(it.role AS role, it.text AS text))"
        },
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``chosen`` and ``rejected`` arrays of ``role`` and ``text`` with the chat template.

    The result has ``n_prompt_turns`` and the ``prompt``; the completions ``chosen`` and ``rejected``, each of which
    yields the full conversation when appended to the prompt; and ``chosen_mask`` and ``rejected_mask``. A mask lists
    the spans of the trained role's texts and closing markers as zero-based, end-exclusive code point offsets.
    ``usable`` is true if both masks are non-empty, which rules out identical conversations and pairs where one is a
    prefix of the other.

    Null conversations and null texts are treated as empty, and null roles become ``missing_role``. Texts are rendered
    verbatim without truncation. Masks are computed from lengths, so template markers inside a text cannot shift them.
    Duplicate rows are preserved. Other columns pass through unless they collide with an output column, and empty
    input returns no rows.
    """
    fields = {
        "n_prompt_turns": "shared",
        "prompt": _render_turns(template, "slice(sides.chosen, 1, shared)"),
    }
    completions = {
        side: f"slice(sides.{side}, shared + 1, size(sides.{side}))"
        for side in PREFERENCE_COLUMNS
    }
    for side, completion in completions.items():
        fields |= {
            side: _render_turns(template, completion),
            f"{side}_mask": _loss_mask_spans(template, completion),
        }
    has_trained_role = (
        f"exists({completion}, it -> it.role = {text(template.trained_role)})"
        for completion in completions.values()
    )
    fields["usable"] = " AND ".join(has_trained_role)

    turn_matches = (
        "zip_with(sides.chosen, sides.rejected, (one, other) -> one <=> other)"
    )
    prefix_length = (
        f"int(array_position(array_append({turn_matches}, false), false)) - 1"
    )
    sides = f"struct({', '.join(alias_exprs({side: _fill_turn_defaults(template, side) for side in PREFERENCE_COLUMNS}))})"
    example = let_expr(
        "sides",
        sides,
        let_expr(
            "shared", prefix_length, f"array(struct({', '.join(alias_exprs(fields))}))"
        ),
    )
    passthrough_columns = [
        quoted(name) for name in pairs.columns if name.lower() not in fields
    ]
    return pairs.selectExpr(*passthrough_columns, f"inline({example})")


def _fill_turn_defaults(template: ChatTemplate, turns: str) -> str:
    turn = f"struct(coalesce(it.role, {text(template.missing_role)}) AS role, coalesce(it.text, '') AS text)"
    return f"coalesce(transform({turns}, it -> {turn}), array())"


def _render_turns(template: ChatTemplate, turns: str) -> str:
    return f"concat_ws('', transform({turns}, it -> {template.rendered('it')}))"


def _loss_mask_spans(template: ChatTemplate, turns: str) -> str:
    start, end = (
        f"so_far.length + char_length({part})"
        for part in (template.header("it"), template.rendered("it"))
    )
    with_span = f"array_append(so_far.spans, struct({start} AS start, {end} AS end))"
    merge_expr = f"struct({end} AS length, IF(it.role = {text(template.trained_role)}, {with_span}, so_far.spans) AS spans)"
    initial_value = f"struct(0L AS length, CAST(array() AS {_SPANS_TYPE}) AS spans)"
    return f"aggregate({turns}, {initial_value}, (so_far, it) -> {merge_expr}).spans"
