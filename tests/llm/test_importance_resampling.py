"""Tests for importance resampling. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm import queries
from tonemill.llm.importance_resampling import (
    SamplingConfig,
    Features,
    ImportanceModel,
    fit_importance,
    ngram_buckets,
    rank_documents,
    resample,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ?! ",
    "One",
    "ÉCOLE école A_b\0c 😀 x9",
    "la " * 30,
    "la " * 30,
    random_text("long", 100_000),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def expected_buckets(text: str | None, features: Features) -> list[int]:
    ngrams = (
        ngram
        for length in range(features.max_words)
        for ngram in support.sliding_windows(tokenize(text), length + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]


def brute_force_ranking(
    docs: list[tuple], target: list[str], features: Features, config: SamplingConfig
) -> list[tuple]:
    doc_buckets = {doc_id: expected_buckets(text, features) for doc_id, text in docs}
    corpus_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in expected_buckets(text, features)
    )
    corpus_total = corpus_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    rows = []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in doc_buckets[doc_id]) // max(
            len(doc_buckets[doc_id]), 1
        )
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            (doc_id, len(doc_buckets[doc_id]), weight, score, len(tokenize(text)))
        )
    eligible = sorted((-row[3], row[0]) for row in rows if row[4] >= config.min_words)
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: config.percent * len(eligible) // 100], 1
        )
    }
    return [(*row[:4], ranks.get(row[0]), row[4]) for row in rows]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé 9_\n\0😀", max_size=25), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_ngram_buckets_match_brute_force(texts, max_words):
    features = Features(max_words, 1009)
    by_length = list(
        ngram_buckets(pa.array(["skipped", *texts], pa.string())[1:], features)
    )
    actual = [
        [
            b
            for buckets, offsets in by_length
            for b in buckets[offsets[n] : offsets[n + 1]]
        ]
        for n in range(len(texts))
    ]
    assert actual == [expected_buckets(text, features) for text in texts]


def test_ranking_matches_brute_force_on_edge_cases_and_ties(spark_without_memory):
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(n % 5, 18 + n % 5) for n in range(400))],
            -3,
        )
    )
    target = [random_text(2, 20), None, "la la école"]
    features = Features(3, 500)
    config = SamplingConfig(60, 20, seed=5)
    expected = brute_force_ranking(docs, target, features, config)
    sampled_scores = [row[3] for row in expected if row[4]]
    assert len(set(sampled_scores)) < len(sampled_scores)

    docs_df = with_conflicting_columns(table(spark_without_memory, docs)).selectExpr(
        "*", "0 AS weight", "0 AS rank"
    )
    model = fit_importance(
        docs_df, table(spark_without_memory, list(enumerate(target))), features
    )
    assert_same_rows(rank_documents(docs_df, model, config), expected)


def test_ranking_matches_brute_force_on_generated_corpus(spark, generated):
    sf_dir = generated / "sf0.01"
    docs, items = (
        pq.read_table(sf_dir / f"{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = brute_force_ranking(
        list(zip(docs["doc_id"], docs["text"])),
        items["text"],
        Features(),
        queries.RESAMPLING,
    )
    result_df = queries.benchmark_like_draw(spark, str(sf_dir))
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(result_df, expected)


def test_samples_documents_in_proportion_to_importance_weight(spark):
    features = Features(max_words=1)
    log_ratios = np.zeros(Features.buckets, np.int64)
    log_ratios[expected_buckets("wanted", features)] = round(1000 * math.log(3))
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'wanted', 'other') AS text"
    )
    counts_df = (
        resample(
            docs,
            ImportanceModel(features, log_ratios),
            SamplingConfig(percent=5, min_words=1),
        )
        .groupBy("text")
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {"wanted": 1490, "other": 510}, abs=60
    )


def test_treats_duplicate_rows_and_null_ids_as_regular_documents(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
        (None, "no id"),
        (None, "none either"),
        (2, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    model = fit_importance(docs, table(spark, []))
    sampled_rows = resample(
        docs.selectExpr("*", "'stale' AS rank"), model, SamplingConfig(100, 1)
    ).collect()
    assert_same_rows(
        [row[:-1] for row in sampled_rows],
        [(*row, *support.CONFLICTING_COLUMNS) for row in rows[:-1]],
    )
    assert sorted(row.rank for row in sampled_rows) == [1, 2, 3, 4, 5]
    assert (
        resample(table(spark, rows[:1] * 8), model, SamplingConfig(50, 1)).count() == 4
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert not model.gains.any() and rank_documents(empty_df, model).collect() == []
