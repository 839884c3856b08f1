"""Heuristic quality rules, evaluated as one short-circuiting SQL expression ordered by rejections per unit cost."""

import time
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hazecast.llm.columns import (
    WHITESPACE_CHARS,
    sql_let,
    restore_columns,
    sql_string_literal,
    stash_columns,
    text_column,
)
from hazecast.operators.frames import aggregate, evaluate_once_sql
from hazecast.storage.scratch import cached

SAMPLE_ROWS = 1000

# Timings below this many seconds are noise.
_MIN_RULE_COST = 0.005


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(text, {sql_string_literal(pattern)})"


def _duplicate_items_sql(items: str, key_template: str) -> str:
    """Build SQL that selects array items with duplicate keys. ``key_template`` formats an item into its key."""
    item_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", "get(sorted, n - 1)", "get(sorted, n + 1)")
    )
    return sql_let(
        "sorted",
        f"sort_array({items})",
        f"filter(sorted, (item, n) -> {item_key} = {prev_key} OR {item_key} = {next_key})",
    )


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by a repeated word trigram.

    A cheap first pass sorts integers that pack each trigram's hash (high bits) and position (low bits). Only the
    few trigrams with duplicate hashes are then sorted and compared by their words.
    """
    packed_key = (
        "shiftleft(bigint(hash(words[at], words[at + 1], words[at + 2])), 32) + at"
    )
    candidates = _duplicate_items_sql(
        f"transform(sequence(0, size(words) - 3), at -> {packed_key})",
        "shiftright({}, 32)",
    )
    positions = f"transform({candidates}, tag -> int(tag & 2147483647))"
    repeated_trigrams = _duplicate_items_sql(
        f"transform({positions}, at -> struct(slice(words, at + 1, 3) AS run, at))",
        "{}.run",
    )
    covered_positions = f"flatten(transform({repeated_trigrams}, found -> sequence(found.at, found.at + 2)))"
    return f"IF(size(words) < 4, 0, size(array_distinct({covered_positions})))"


_WORDS = f"regexp_extract_all(text, {sql_string_literal(f'[^{WHITESPACE_CHARS}]+')}, 0)"
_LINES = f"filter(split(text, '\\n'), line -> line RLIKE {sql_string_literal(f'[^{WHITESPACE_CHARS}]')})"
_WORD_MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_repeat_words": _repeated_word_count_sql(),
}

# Metrics over ``text`` that rules can reference. Line counts exclude blank lines.
MEASURES = {
    name: sql_let("words", _WORDS, expr) for name, expr in _WORD_MEASURES.items()
} | {
    "n_lines": f"size({_LINES})",
    "n_dup_lines": sql_let(
        "lines", _LINES, "size(lines) - size(array_distinct(lines))"
    ),
    "n_symbols": _match_count_sql("[#*$%&|<>]"),
    "n_letterless_words": _match_count_sql(
        rf"(?:^|[{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
    ),
    "n_capitals": _match_count_sql(r"\p{Lu}"),
    "n_cut_lines": _match_count_sql(r"(?m)[.\u2026](?<=\.\.\.|\u2026)$"),
    "n_broken_chars": _match_count_sql(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
}

# Each rule is a SQL condition that rejects ``text`` when true. Placeholders refer to ``MEASURES``.
RULES = {
    "too_short": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
    "repeated_lines": "100 * {n_dup_lines} > 50 * {n_lines}",
    "many_symbols": "100 * {n_symbols} > 10 * {n_words}",
    "few_letters": "100 * {n_letterless_words} > 30 * {n_words}",
    "odd_word_length": "try_divide({word_chars}, {n_words}) NOT BETWEEN 3 AND 12",
    "shouting": "100 * {n_capitals} > 50 * {word_chars}",
    "cut_off_lines": "100 * {n_cut_lines} > 50 * {n_lines}",
    "broken_encoding": "100 * {n_broken_chars} > length(text)",
    "filler_text": "contains(text, 'orem ipsum dolor')",
}


class CascadeStep(NamedTuple):
    """A rule, its runtime on the sample in seconds, and its rejection rate among rows that pass all earlier steps."""

    rule: str
    cost: float
    rejection: float


def measure(
    docs_df: DataFrame, names: Collection[str], text: str = "text"
) -> DataFrame:
    """Add the named ``MEASURES`` over each full text, replacing columns of the same name. Null is treated as empty."""
    working_df = stash_columns(docs_df, text=coalesce(text_column(text), lit("")))
    metric_exprs = {
        name: f"bigint({(MEASURES | _WORD_MEASURES)[name]})" for name in names
    }
    metrics_df = working_df.selectExpr("*", evaluate_once_sql(words=_WORDS)).selectExpr(
        "*", evaluate_once_sql(**metric_exprs)
    )
    return restore_columns(metrics_df, docs_df, *names)


def order_rules(
    costs: Mapping[str, float], failure_counts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Order rules greedily by rejections per unit cost, given the row count for each combination of failed rules.

    Each rule is scored only on rows that pass the earlier rules, so one that overlaps a cheaper rule runs later.
    Ties are broken by lower cost, then by rule name.
    """
    remaining, steps = dict(costs), []
    while remaining:
        rejections = {
            rule: sum(
                n_rows for failed, n_rows in failure_counts.items() if rule in failed
            )
            for rule in remaining
        }
        _, cost, best_rule = min(
            (-rejections[rule] / cost, cost, rule) for rule, cost in remaining.items()
        )
        steps.append(
            CascadeStep(
                best_rule,
                remaining.pop(best_rule),
                rejections[best_rule] / max(1, sum(failure_counts.values())),
            )
        )
        failure_counts = {
            failed: n_rows
            for failed, n_rows in failure_counts.items()
            if best_rule not in failed
        }
    return steps


def plan_cascade(
    docs_df: DataFrame,
    rules: Mapping[str, str] = RULES,
    report: Collection[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> list[CascadeStep]:
    """Profile and order the rules on about ``sample_rows`` texts. ``report`` metrics are precomputed and not timed."""
    fraction = min(1.0, sample_rows / max(1, docs_df.count()))
    texts_df = (
        docs_df.select(coalesce(text_column(text), lit("")).alias("text"))
        .sample(fraction, seed=0)
        .repartition(1)
    )
    conditions = _render_conditions(rules, report)
    with cached(measure(texts_df, report) if report else texts_df) as sample_df:

        def time_condition(condition: str) -> float:
            count_df = sample_df.selectExpr(f"count_if({condition})")
            start = time.perf_counter()
            count_df.collect()
            return time.perf_counter() - start

        failed_rules_sql = ", ".join(
            f"IF({condition}, {sql_string_literal(rule)}, NULL)"
            for rule, condition in conditions.items()
        )
        failure_counts = aggregate(
            sample_df, [f"array({failed_rules_sql})"], "count(*)"
        ).collect()
        overhead = min(time_condition("octet_length(text) < 0") for _ in range(2))
        costs = {
            rule: max(_MIN_RULE_COST, time_condition(condition) - overhead)
            for rule, condition in conditions.items()
        }
    return order_rules(
        costs, {frozenset(failed): n_rows for failed, n_rows in failure_counts}
    )


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Mapping[str, str] = RULES,
    report: Collection[str] = (),
    steps: list[CascadeStep] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule, or null) and the metrics named in ``report``.

    Evaluation stops at the first failed rule. The order comes from ``steps``, or from :func:`plan_cascade` by default.
    It affects the cost and ``rejected_by``, but never ``kept``. Evaluation needs no shuffle or Python UDF.

    Null text is treated as empty, and the default rules reject both. Texts are never truncated. Rows are evaluated
    independently, so duplicates get the same result and empty input produces empty output. Output columns replace
    existing columns of the same name.
    """
    steps = steps or plan_cascade(docs_df, rules, report, text=text)
    conditions = _render_conditions(rules, report)
    metrics_df = measure(docs_df, report, text) if report else docs_df
    working_df = stash_columns(
        metrics_df,
        text=coalesce(text_column(text), lit("")),
        **{name: col(name) for name in report},
    )
    when_clauses = " ".join(
        f"WHEN {conditions[step.rule]} THEN {sql_string_literal(step.rule)}"
        for step in steps
    )
    evaluated_df = working_df.selectExpr(
        "*", evaluate_once_sql(rejected_by=f"CASE {when_clauses} END")
    )
    return restore_columns(
        evaluated_df.selectExpr("*", "rejected_by IS NULL AS kept"),
        metrics_df,
        "kept",
        "rejected_by",
    )


def _render_conditions(
    rules: Mapping[str, str], precomputed: Collection[str]
) -> dict[str, str]:
    metric_exprs = {
        name: name if name in precomputed else f"bigint({expr})"
        for name, expr in MEASURES.items()
    }
    return {
        rule: condition.format_map(metric_exprs) for rule, condition in rules.items()
    }
