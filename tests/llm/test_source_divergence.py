"""Tests for the source divergence audit. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm.corpus import materialize
from tonemill.llm.source_divergence import AuditConfig, audit_sources
from tonemill.llm.transducer import Transducer, build_vocabulary

SCHEMA = "text STRING, lang STRING, source STRING"
WORDS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=6).map(bytes)


def corpus() -> list[tuple]:
    rng = random.Random(4)
    terms = [
        *random_text("terms", 40).split(),
        "É",
        "é",
        "ﬃ",
        "😀",
        "Z",
        "z",
        "x" * 300,
    ]
    rows = [
        (
            rng.choice(" 7_\n\0").join(rng.choices(terms[i % 7 :], k=12)),
            lang,
            f"source {i % 7}",
        )
        for i in range(40)
        for lang in ("en", "e", None)
    ]
    rows += [
        ("É é ﬃ 😀 z", "en", None),
        ("É é ﬃ 😀 z", "en", ""),
        ("z", "", "😀"),
        ("z", "", "ﬃ"),
    ] * 2
    rows += [
        (None, "en", "silent"),
        ("", "en", "silent"),
        ("123 unkept", "en", "numeric"),
    ]
    rows += [("z é " * 200_000, "e", "long")]
    return rows + [
        ("too rare", "small", "one"),
        ("too rare", "small", "two"),
        *[("all alone", "single", "only")] * 3,
    ]


def brute_force_divergence(rows: list[tuple], config: AuditConfig) -> list[tuple]:
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        ]
        term_freqs[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_smoothed_shares(
        counts: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    result = []
    for lang, sources in term_freqs.items():
        vocabulary = [
            term
            for term, count in doc_freqs[lang].items()
            if count >= config.min_documents
        ]
        q = compute_smoothed_shares(sum(sources.values(), Counter()), vocabulary)
        p = {
            name: compute_smoothed_shares(counts, vocabulary)
            for name, counts in sources.items()
        }
        for name, counts in sources.items():
            distances = {
                other: sum(abs(p[name][t] - p[other][t]) for t in vocabulary)
                for other in sources
                if other != name
            }
            terms = {
                t: p[name][t] - q[t]
                for t in vocabulary
                if counts[t] and p[name][t] > q[t]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, name, section, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return result


@settings(deadline=None)
@given(st.sets(WORDS, max_size=40), st.lists(WORDS, max_size=20))
def test_transducer_is_minimal_and_assigns_ordinals_in_sorted_order(
    words, lookup_words
):
    sorted_words = sorted(words)
    transducer = Transducer(sorted_words)
    expected = [
        sorted_words.index(word) if word in words else -1
        for word in sorted_words + lookup_words
    ]
    assert (
        transducer.ordinals(np.array(sorted_words + lookup_words, object)).tolist()
        == expected
    )
    assert [
        transducer.spell(ordinal) for ordinal in range(transducer.size)
    ] == sorted_words

    prefixes = {word[:end] for word in words for end in range(len(word) + 1)} | {b""}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert transducer.state_count == len(suffix_sets)


@pytest.mark.parametrize("words", [[b"b", b"a"], [b"a", b"a"]])
def test_transducer_rejects_unsorted_or_duplicate_words(words):
    with pytest.raises(ValueError, match="ascending"):
        Transducer(words)


def test_ordinals_are_contiguous_across_vocabulary_shards(spark):
    words = sorted(
        {word.encode() for word in random_text("words", 900).split()}
        | {"é".encode(), b"z\0"}
    )
    shuffled_df = table(
        spark,
        [(word,) for word in random.Random(0).sample(words, len(words))],
        "word BINARY",
    )
    vocabulary = build_vocabulary(materialize(shuffled_df), shard_bytes=3000)
    assert len(vocabulary.names) > 3
    assert vocabulary.ordinals(np.array([b"", *words, b"z"], object)).tolist() == [
        -1,
        *range(len(words)),
        -1,
    ]
    assert vocabulary.spell(np.arange(len(words))[::-1]).tolist() == words[::-1]


@pytest.mark.parametrize(
    ("session", "bounds"),
    [
        ("spark", {}),
        (
            "spark_without_memory",
            {"shard_bytes": 1500, "tile_sources": 3, "block_terms": 16},
        ),
    ],
)
def test_audit_matches_brute_force_regardless_of_partitioning(request, session, bounds):
    config = AuditConfig(min_documents=3, top_terms=4, **bounds)
    docs_df = with_conflicting_columns(
        table(request.getfixturevalue(session), corpus(), SCHEMA)
    )
    result_df = audit_sources(
        docs_df.selectExpr("*", "0 AS ordinal", "0 AS item"), config
    )
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(result_df, brute_force_divergence(corpus(), config))


@pytest.mark.parametrize("count", [0, 9_223_372_031, 9_223_372_032, 3 * 10**15 + 1])
def test_shares_are_exact_for_counts_of_any_size(spark, count):
    counts_df = spark.range(1).selectExpr(
        f"{count}L AS count", f"{3 * count + 11}L AS total", "7L AS terms"
    )
    assert counts_df.selectExpr(AuditConfig().share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 5) // (3 * count + 46)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, [], SCHEMA)).collect() == []
