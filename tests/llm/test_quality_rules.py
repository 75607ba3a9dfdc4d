"""Tests for rule-based quality filtering. All low-quality texts are synthetic."""

from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm.quality_rules import (
    BASE_POLICY,
    WEB_POLICY,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    measure,
)

CLEAN_TEXT = random_text("clean", 60)
EIGHT_WORDS = random_text("eight", 8)
TEXT_FRAGMENTS = st.sampled_from(
    ["a a a ", "A ", "é#", "😀", "\xa0", "\n", "\r\n", " ", "a\n"]
)

# (doc_id, text, failed rules, kept by BASE_POLICY, kept by WEB_POLICY)
CASES = [
    (1, CLEAN_TEXT, "", True, True),
    (1, CLEAN_TEXT, "", True, True),
    (None, random_text("long", 300_000), "", True, True),
    (2, random_text("twenty", 20), "", True, True),
    (3, random_text("nineteen", 19), "few_words", False, False),
    (4, None, "few_words", False, False),
    (5, "", "few_words", False, False),
    (6, f"{EIGHT_WORDS} {random_text('filler', 38)} {EIGHT_WORDS}", "", True, True),
    (
        7,
        f"{EIGHT_WORDS} {random_text('filler', 37)} {EIGHT_WORDS}",
        "repeated_words",
        False,
        False,
    ),
    (8, CLEAN_TEXT.replace(" ", " | "), "symbols", True, False),
    (9, CLEAN_TEXT + "\nbuy" * 5, "repeated_lines", True, False),
    (10, CLEAN_TEXT.upper(), "capitals", True, False),
    (11, CLEAN_TEXT.replace(" ", "! "), "exclamations", True, True),
    (
        12,
        " ".join(f"{1000 + n}!" for n in range(30)),
        "digits,exclamations",
        True,
        False,
    ),
    (
        13,
        " ".join(random_text(n, 5).replace(" ", "-") for n in range(30)),
        "word_length",
        True,
        True,
    ),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = with_conflicting_columns(
        table(spark, [case[:2] for case in CASES])
    ).selectExpr("*", "-1 AS n_words")
    path = str(tmp_path_factory.mktemp("ledger"))
    compute_quality_metrics(docs_df, path)
    return spark.read.parquet(path)


def brute_force_metrics(text: str | None) -> list[int]:
    words = support.words(text)
    lines = [line for line in (text or "").split("\n") if support.words(line)]
    windows = support.sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    ]


@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_metrics_match_brute_force(texts):
    actual = [
        list(row.values())[:6]
        for row in measure(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [brute_force_metrics(text) for text in texts]


@pytest.mark.parametrize(("policy", "column"), [(BASE_POLICY, 3), (WEB_POLICY, 4)])
def test_policies_apply_to_stored_metrics_without_source_text(ledger, policy, column):
    result_df = apply_policy(ledger, policy).select(
        "doc_id", "failed_rules", "kept", "policy_version"
    )
    assert_same_rows(
        result_df, [(case[0], case[2], case[column], policy.version) for case in CASES]
    )


def test_ablation_matches_applying_policy_without_each_rule(ledger):
    def count_retained(policy) -> tuple[int, int]:
        return (
            apply_policy(ledger, policy)
            .filter("kept")
            .selectExpr("count(*)", "sum(n_words)")
            .first()
        )

    doc_count, word_count = count_retained(WEB_POLICY)
    rows = ablate_rules(ledger, [WEB_POLICY]).collect()
    assert len(rows) == len(WEB_POLICY.fatal + WEB_POLICY.minor)
    for row in rows:
        fatal, minor = (
            tuple(set(rules) - {row.rule})
            for rules in (WEB_POLICY.fatal, WEB_POLICY.minor)
        )
        ablated_policy = replace(WEB_POLICY, fatal=fatal, minor=minor)
        assert count_retained(ablated_policy) == (
            doc_count + row.regained_docs,
            word_count + row.regained_words,
        )
        assert (row.kept_docs, row.failing_docs) == (
            doc_count,
            sum(row.rule in case[2] for case in CASES),
        )


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(table(spark, []))
    assert (
        apply_policy(metrics_df).collect() == ablate_rules(metrics_df).collect() == []
    )
