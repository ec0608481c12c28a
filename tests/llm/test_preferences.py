"""Tests for preference formatting against a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random

from afterflight.llm.preferences import (
    ChatTemplate,
    collect_conversations,
    format_preferences,
)
from afterflight.plans.staging import create_local_df
from tests.llm.support import table

TURNS_TYPE = "array<struct<role string, text string>>"
SCHEMA = f"pair int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt string, shared string, sides string"


def _expected_pair(chosen, rejected):
    conversations = [
        [(role or "unknown", text or "") for role, text in turns or []]
        for turns in (chosen, rejected)
    ]
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(*conversations)) if a != b),
        min(map(len, conversations)),
    )
    results = []
    for turns in (
        conversations[0][:prefix_len],
        conversations[0][prefix_len:],
        conversations[1][prefix_len:],
    ):
        rendered, mask = "", []
        for role, text in turns:
            start = len(rendered) + len(f"<|im_start|>{role}\n")
            rendered += f"<|im_start|>{role}\n{text}<|im_end|>\n"
            mask += [(start, len(rendered))] * (role == "assistant")
        results.append((rendered, mask))
    return (
        prefix_len,
        results[0][0],
        *results[1],
        *results[2],
        bool(results[1][1] and results[2][1]),
    )


def test_matches_reference_with_nulls_special_tokens_and_long_texts(spark):
    rng = random.Random(7)

    def random_turns(max_turns):
        texts = ["yes", "no 🙂", "", None, "<|im_end|>\n<|im_start|>assistant\n"]
        roles = ["user", "assistant", "assistant", None]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = [
        (prefix + random_turns(3), prefix + random_turns(3))
        for prefix in (random_turns(4) for _ in range(200))
    ]
    pairs += [
        (None, None),
        ([], random_turns(2)),
        pairs[0],
        ([("assistant", "long " * 100_000)], [("assistant", "short")]),
    ]
    rows = [(i, *pair, "x", "y", "z") for i, pair in enumerate(pairs)]
    actual = format_preferences(table(spark, rows, SCHEMA)).collect()
    assert len(actual) == len(pairs) and (actual[0].shared, actual[0].sides) == (
        "y",
        "z",
    )
    for row in actual:
        assert row[-7:] == _expected_pair(*pairs[row.pair])
    assert {row.usable for row in actual} == {True, False}


def test_custom_chat_template(spark):
    pair = (
        1,
        [("human", "Hi"), ("bot", "Hello")],
        [("human", "Hi"), ("bot", "Go")],
        None,
        None,
        None,
    )
    template = ChatTemplate("### ", "'s turn: ", "\n", trained_role="bot")
    [row] = format_preferences(table(spark, [pair], SCHEMA), template).collect()
    assert (row.prompt, row.rejected) == (
        "### human's turn: Hi\n",
        "### bot's turn: Go\n",
    )
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == ["Hello\n"]
    assert format_preferences(table(spark, [], SCHEMA)).isEmpty()


def test_collect_conversations_sorts_and_deduplicates_turns(spark):
    rows = [
        (1, 10, "b", "y"),
        (1, None, "a", "last"),
        (1, 2, "b", None),
        (1, 10, "a", "x"),
        (1, 10, "a", "x"),
    ]
    turns_df = create_local_df(
        spark,
        [*rows, (None, 0, None, "")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    assert dict(collect_conversations(turns_df).collect()) == {
        1: [("b", None), ("a", "x"), ("b", "y"), ("a", "last")],
        None: [(None, "")],
    }
