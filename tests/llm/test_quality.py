import random
import re
from collections import Counter

from hazecast.llm.quality import (
    RULES,
    CascadeStep,
    apply_quality_rules,
    measure,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic texts, keyed by the quality rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 20)} " * 4,
    "repeated_lines": "".join(
        f"{generate_text(seed, 12)}\nmore\nmore\nmore\n" for seed in range(9)
    ),
    "many_symbols": generate_text(3, 60).replace(" ", "$ ", 7),
    "few_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(generate_text(4, 40).split())
    ),
    "odd_word_length": " ".join(word * 4 for word in generate_text(5, 60).split()),
    "shouting": generate_text(6, 60).upper(),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 12)}..." for seed in range(6)),
    "broken_encoding": generate_text(7, 60).replace("e", "�"),
    "filler_text": f"Lorem ipsum dolor {generate_text(8, 60)}",
}


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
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


def test_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n x\nx\n \n \nx",
        "again and " * 30_000,
        generate_text(0, 60_000),
    ]
    texts += ["".join(rng.choices("ab#   \n", k=size)) for size in range(0, 400, 4)]
    metrics_df = measure(
        with_conflicting_columns(documents(spark, texts), "words", "N_WORDS"),
        COUNT_COLUMNS,
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_detects_its_violation_and_filtering_is_order_independent(
    spark, capsys
):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                None,
                "",
                generate_text(1, 50),
                generate_text(1, 50),
            ],
        ),
        "kept",
    )
    steps = [CascadeStep(rule, 1, 0) for rule in RULES]
    result_df = apply_quality_rules(docs, steps=steps)
    assert [
        rule for _, rule in collect_sorted_rows(result_df, "doc_id", "rejected_by")
    ] == [*LOW_QUALITY_TEXTS, *["too_short"] * 2, None, None]
    reversed_result_df = apply_quality_rules(
        docs, report=COUNT_COLUMNS, steps=steps[::-1]
    )
    assert collect_sorted_rows(
        reversed_result_df, "doc_id", "kept"
    ) == collect_sorted_rows(result_df, "doc_id", "kept")
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_rules_short_circuit_after_rejection(spark):
    rules = {
        "short": "{n_words} < 3",
        "costly": "IF({n_words} < 3, raise_error('reached'), false)",
    }
    result_df = apply_quality_rules(
        documents(spark, ["a", "a b c"]),
        rules,
        steps=[CascadeStep(rule, 1, 0) for rule in rules],
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    violation_counts = {
        frozenset({"cheap", "twin"}): 40,
        frozenset({"slow"}): 30,
        frozenset(): 30,
    }
    steps = order_rules({"twin": 2, "slow": 10, "cheap": 1}, violation_counts)
    assert steps == [
        CascadeStep("cheap", 1, 0.4),
        CascadeStep("slow", 10, 0.5),
        CascadeStep("twin", 2, 0),
    ]


def test_cascade_orders_selective_rule_first_and_handles_empty_sample(spark):
    rules = {name: RULES[name] for name in ("repeated_phrases", "too_short")}
    docs = documents(spark, [generate_text(seed, 30 + seed) for seed in range(40)])
    steps = plan_cascade(docs, rules)
    assert [(step.rule, step.rejection) for step in steps] == [
        ("too_short", 0.5),
        ("repeated_phrases", 0),
    ]
    assert not apply_quality_rules(docs.limit(0), rules).collect()
