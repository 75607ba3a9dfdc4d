"""Heuristic quality rules, backed by a metrics table so that policies can change without rescanning the corpus.

``compute_quality_metrics`` measures every text once and records one failure bit per rule. A policy is a pair
of bitmasks over that table, and an ablation is an aggregation over its distinct bit patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tonemill.functions.sql import literal, struct
from tonemill.llm.arrays import (
    duplicate_mask,
    parent_indices,
    to_struct_array,
    segment_sums,
)
from tonemill.llm.corpus import apply_text_udf, materialize, with_struct_fields
from tonemill.llm.words import Words, is_between
from tonemill.operators.relational import aggregate, project
from tonemill.storage import write_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

MEASUREMENTS = {
    "n_words": "runs of anything but the space and U+0009 to U+000D",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation marks",
}

# Failure condition per rule. A rule's position is its bit index in stored metrics tables, so append new rules at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "digits": "100 * n_digits > 40 * word_chars",
    "exclamations": "100 * n_exclamations > 25 * n_words",
}
_RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class FilterPolicy:
    """Keeps a text that fails no ``fatal`` rules and at most ``tolerated`` of the ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, bits: str = "failure_bits") -> str:
        """Return a SQL predicate that is true when the given failure bits pass this policy."""
        minor_failures = f"bit_count(({bits}) & {rule_bitmask(self.minor)}L)"
        return f"((({bits}) & {rule_bitmask(self.fatal)}L) = 0 AND {minor_failures} <= {self.tolerated})"


BASE_POLICY = FilterPolicy("1", fatal=("few_words", "repeated_words"))
WEB_POLICY = FilterPolicy(
    "2",
    fatal=(*BASE_POLICY.fatal, "symbols", "repeated_lines", "capitals"),
    minor=("word_length", "digits", "exclamations"),
    tolerated=1,
)


def rule_bitmask(rules: Sequence[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum({_RULE_BITS[rule] for rule in rules})


def compute_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return ``doc_id``, all ``MEASUREMENTS`` and ``failure_bits`` per row, stored at ``path`` or in scratch space.

    Rows are measured independently on their full text, so null and duplicate ids pass through. A null or
    empty text has 0 for every metric and fails ``few_words``. Other columns are ignored, and empty
    input gives an empty result.
    """
    metrics_col = apply_text_udf(
        docs.sparkSession, measure, ", ".join(f"{name} BIGINT" for name in MEASUREMENTS)
    )
    bits_expr = " | ".join(
        f"IF({condition}, {_RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    metrics = project(
        with_struct_fields(docs.select("doc_id", "text"), metrics_col),
        "doc_id",
        *MEASUREMENTS,
        failure_bits=bits_expr,
    )
    return write_table(metrics, path) if path else materialize(metrics)


def apply_policy(metrics: DataFrame, policy: FilterPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` and the comma-separated names of the ``failed_rules``."""
    rule_name_exprs = ", ".join(
        f"IF((failure_bits & {bit}L) <> 0, '{rule}', NULL)"
        for rule, bit in _RULE_BITS.items()
    )
    return metrics.withColumns(
        {
            "kept": expr(policy.keeps()),
            "policy_version": lit(policy.version),
            "failed_rules": expr(f"concat_ws(',', {rule_name_exprs})"),
        }
    )


def ablate_rules(
    metrics: DataFrame, policies: Sequence[FilterPolicy] = (BASE_POLICY, WEB_POLICY)
) -> DataFrame:
    """Measure the effect of removing each rule from each policy.

    For each ``policy_version`` and ``rule``, counts the documents the policy keeps, the documents failing the rule,
    and the additional documents and words that would be kept without the rule. Empty input gives no rows.
    """
    pattern_counts = aggregate(
        metrics, ["failure_bits"], docs="count(*)", words="sum(n_words)"
    )
    ablation_structs = ", ".join(
        struct(
            policy_version=literal(policy.version),
            rule=literal(rule),
            fails=f"(failure_bits & {_RULE_BITS[rule]}L) <> 0",
            kept=policy.keeps(),
            kept_without=policy.keeps(f"failure_bits & ~{_RULE_BITS[rule]}L"),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    )
    return aggregate(
        pattern_counts.selectExpr(
            "docs", "words", f"inline(array({ablation_structs}))"
        ),
        ["policy_version", "rule"],
        kept_docs="sum(IF(kept, docs, 0))",
        failing_docs="sum(IF(fails, docs, 0))",
        regained_docs="sum(IF(kept_without AND NOT kept, docs, 0))",
        regained_words="sum(IF(kept_without AND NOT kept, words, 0))",
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``MEASUREMENTS`` for each text."""
    words = Words(texts, fold_case=False)
    data = words.data
    lines_per_text = [
        [line for line in text.tobytes().split(b"\n") if line.strip()]
        for text in np.split(data, words.byte_bounds[1:-1])
    ]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.byte_bounds)

    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=count_per_text(words.in_word & (data & 0xC0 != 0x80)),
        n_symbols=count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        n_repeat_words=_count_repeated_words(words),
        n_lines=np.array([len(lines) for lines in lines_per_text], np.int64),
        n_capitals=count_per_text(is_between(data, "A", "Z")),
        n_digits=count_per_text(is_between(data, "0", "9")),
        n_exclamations=count_per_text(data == ord("!")),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, offsets = words.window_starts(REPEAT_WINDOW)
    # Salt each hash with the text index so that identical windows in different texts do not match.
    window_hashes = words.hash_ranges(starts, starts + REPEAT_WINDOW) + parent_indices(
        offsets
    ).view(np.uint64)
    duplicate_starts = starts[duplicate_mask(window_hashes)]
    newly_covered = np.minimum(
        np.diff(duplicate_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return segment_sums(newly_covered, np.searchsorted(duplicate_starts, words.bounds))
