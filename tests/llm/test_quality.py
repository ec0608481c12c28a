"""Tests for quality signals against a pure-Python reference, and for rule ordering and short-circuiting."""

from __future__ import annotations

import random
import re
from collections import Counter

from afterflight.llm.quality import (
    SAMPLE_SEED,
    drop_low_quality,
    profile_rules,
    evaluate_quality,
)
from afterflight.llm.queries import BASE_SIGNALS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_words,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_tuples


def _expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    fragments = ["a ", "b ", "🙂# ", "a\n", "\n", " \n", "a\r\n", "<|> "]
    rows = [
        *EDGE_CASE_ROWS,
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(120)),
        (120, "a a a"),
        (121, "a a a a"),
    ]
    actual = collect_tuples(
        evaluate_quality(table(spark, rows), reported=BASE_SIGNALS).drop(
            "kept", "rejected_by"
        )
    )
    assert Counter(actual) == Counter(
        (doc_id, *_expected_signals(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_words("junk", 100)
    # Synthetic texts, each deliberately corrupted to trigger one rule.
    bad_text_by_rule = {
        "too_short": generate_text("short", 49),
        "repeated_phrases": f"{generate_text('echo', 40)} " * 2,
        "odd_word_length": " ".join(word * 3 for word in words),
        "many_symbols": " | ".join(words),
        "repeated_lines": "".join(f"{word}\nagain\n" for word in words)
        + "again\nagain\nagain",
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(1000, 1100))),
    }
    rows = [
        *enumerate(bad_text_by_rule.values()),
        (10, generate_text("fine", 50)),
        (10, generate_text("fine", 50)),
        (None, generate_text("nameless", 99)),
    ]
    docs_df = table(spark, rows)
    expected = [(i, False, rule) for i, rule in enumerate(bad_text_by_rule)] + [
        (i, True, None) for i in (10, 10, None)
    ]
    assert Counter(collect_tuples(evaluate_quality(docs_df))) == Counter(expected)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and Counter(
        row[:2] for row in collect_tuples(filtered_df)
    ) == Counter(rows[-3:])


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = table(spark, [(i, generate_text(i, 60)) for i in range(200)])
    rules = {
        "never": "doc_id < 0",
        "dear": "length(sha2(repeat(text, 3000), 512)) > 0 AND doc_id < 180",
        "cheap": "doc_id < 100",
    }
    estimates = profile_rules(docs_df, rules)
    assert [(estimate.rule, estimate.rejected) for estimate in estimates] == [
        ("cheap", 0.5),
        ("dear", 0.9),
        ("never", 0.0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    docs_df = table(spark, [(i, "short") for i in range(200)])
    unsampled_id = min(
        set(range(200))
        - {
            row.doc_id
            for row in docs_df.sample(fraction=0.1, seed=SAMPLE_SEED).collect()
        }
    )
    rules = {
        "trap": f"IF(doc_id = {unsampled_id}, raise_error('reached'), false)",
        "too_short": "{n_words} < 50",
    }
    assert {
        row.rejected_by
        for row in evaluate_quality(docs_df, rules, sample_size=20).collect()
    } == {"too_short"}
