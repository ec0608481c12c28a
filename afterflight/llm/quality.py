"""Quality filtering rules evaluated as a short-circuit cascade.

Each rule's cost and rejection rate are profiled on a sample. The rules are then chained into one ``CASE`` expression
in descending order of rejections per second, so a signal is computed only for documents that reach its rule. The
order affects the run time and which rule a rejection is attributed to, but never whether a document is kept. The
cascade is row-wise SQL and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from afterflight.functions.sql import alias_exprs, array, aggregate_by, text
from afterflight.llm.corpus import WHITESPACE_CHARS, TEXT_EXPR, WORDS_EXPR, let_expr

SAMPLE_SIZE = 2000
SAMPLE_SEED = 1
_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"


def _filter_duplicate_keys(items: str, key_template: str) -> str:
    """Return a SQL expression for the array items whose key occurs more than once.

    ``key_template`` uses ``{}`` as the item placeholder, and its keys must sort in the same order as the items.
    """
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", "get(items, i - 1)", "get(items, i + 1)")
    )
    return let_expr(
        "items",
        f"sort_array({items})",
        f"filter(items, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})",
    )


def _repeated_words_expr() -> str:
    """Return a SQL expression that counts the words covered by repeated trigrams.

    Trigrams are sorted as integers, with the hash in the high bits and the position in the low bits. Only those with
    equal hashes are compared as text.
    """
    key = "shiftleft(bigint(hash(words[i], words[i + 1], words[i + 2])), 32) | i"
    candidates = _filter_duplicate_keys(
        f"transform(sequence(0, size(words) - 3), i -> {key})", "shiftright({}, 32)"
    )
    trigram = let_expr(
        "i",
        f"int(key & {2**31 - 1})",
        "struct(concat_ws(' ', slice(words, i + 1, 3)) AS phrase, i AS start)",
    )
    repeated = _filter_duplicate_keys(
        f"transform({candidates}, key -> {trigram})", "{}.phrase"
    )
    covered_positions = f"flatten(transform({repeated}, found -> sequence(found.start, found.start + 2)))"
    return f"IF(size(words) < 4, 0, size(array_distinct({covered_positions})))"


_NON_BLANK_LINES_EXPR = (
    rf"filter(split({TEXT_EXPR}, '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')"
)

# Counts that a rule can reference as ``{name}``; ``words`` is the array of words in the text.
SIGNALS = {
    "n_words": "size(words)",
    "word_chars": "char_length(concat_ws('', words))",
    "n_symbols": f"regexp_count({TEXT_EXPR}, '[#*$%&|<>]')",
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": let_expr(
        "lines", _NON_BLANK_LINES_EXPR, "size(lines) - size(array_distinct(lines))"
    ),
    # Words covered by trigrams that occur more than once in the text.
    "n_repeat_words": _repeated_words_expr(),
    "n_lines": f"size({_NON_BLANK_LINES_EXPR})",
    "n_capitals": rf"regexp_count({TEXT_EXPR}, r'\p{{Lu}}')",
    "n_non_letters": rf"regexp_count({TEXT_EXPR}, r'[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]')",
}

# Maps each rule name to its rejection condition.
BASE_RULES = {
    "too_short": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
}
RULES = {
    **BASE_RULES,
    "odd_word_length": "{word_chars} NOT BETWEEN 3 * {n_words} AND 10 * {n_words}",
    "many_symbols": "100 * {n_symbols} > 10 * {n_words}",
    "repeated_lines": "100 * {n_dup_lines} > 50 * {n_lines}",
    "mostly_capitals": "100 * {n_capitals} > 50 * {word_chars}",
    "few_letters": "100 * {n_non_letters} > 50 * {word_chars}",
}


class RuleProfile(NamedTuple):
    """A rule's rejection rate on the sample and its mean evaluation time per document, in seconds."""

    rule: str
    rejected: float
    seconds: float


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    reported: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleProfile]:
    """Profile every rule on about ``sample_size`` documents and sort by rejections per second, descending.

    Each rule is timed on the executor, so scheduling and scan time are excluded. The ``reported`` signals are also
    excluded because they are always computed. Rules that reject nothing come last, cheapest first.
    """
    sample = docs.sample(
        fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=SAMPLE_SEED
    )
    timed_rules = array(
        f"struct({text(name)} AS rule, {_NANO_TIME_EXPR} AS before, ({condition}) IS TRUE AS rejects, {_NANO_TIME_EXPR} AS after)"
        for name, condition in _build_rule_conditions(rules, reported).items()
    )
    measurements = sample.selectExpr(f"inline({_bind_signals(reported, timed_rules)})")
    seconds_expr = "avg(greatest(after - before, 1)) / 1e9"
    rule_stats = aggregate_by(
        measurements,
        ["rule"],
        {"rejected": "avg(int(rejects))", "seconds": seconds_expr},
    )
    profiles = [RuleProfile(*row) for row in rule_stats.collect()] or [
        RuleProfile(name, 0.0, 1.0) for name in rules
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejected / profile.seconds, profile.seconds),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    reported: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` signals, ``kept`` and the ``rejected_by`` rule for every input row.

    Each row is evaluated independently on its full text, so duplicate rows and null ids get no special handling. Null
    text is treated as empty, with all signals 0. A rule whose condition is null does not reject. Other columns are
    ignored unless a rule references them, and empty input returns no rows.
    """
    fields = {
        **{name: name for name in reported},
        "rejected_by": _build_cascade_expr(docs, rules, reported, sample_size),
    }
    result_expr = _bind_signals(
        reported, f"array(struct({', '.join(alias_exprs(fields))}))"
    )
    results = docs.selectExpr("doc_id", f"inline({result_expr})")
    return results.selectExpr(
        "doc_id", *reported, "rejected_by IS NULL AS kept", "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns."""
    return docs.filter(
        _bind_signals(
            (), f"{_build_cascade_expr(docs, rules, (), sample_size)} IS NULL"
        )
    )


def _build_rule_conditions(
    rules: Mapping[str, str], reported: Sequence[str]
) -> dict[str, str]:
    if not rules:
        raise ValueError("Name at least one rule")
    signals = {
        name: name if name in reported else f"bigint({expr})"
        for name, expr in SIGNALS.items()
    }
    return {name: condition.format_map(signals) for name, condition in rules.items()}


def _bind_signals(reported: Sequence[str], body: str) -> str:
    for name in reported:
        body = let_expr(name, f"bigint({SIGNALS[name]})", body)
    return let_expr("words", WORDS_EXPR, body)


def _build_cascade_expr(
    docs: DataFrame, rules: Mapping[str, str], reported: Sequence[str], sample_size: int
) -> str:
    conditions = _build_rule_conditions(rules, reported)
    profiles = profile_rules(docs, rules, reported, sample_size)
    return f"CASE {' '.join(f'WHEN {conditions[rule]} THEN {text(rule)}' for rule, _, _ in profiles)} END"
