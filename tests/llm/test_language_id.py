import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm import queries
from tonemill.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_models,
)

SCHEMA = "text STRING, lang STRING"
TO_GREEK = str.maketrans("aeioubdklmnrst", "αειουβδκλμνρστ")
TRAINING = [
    *((random_text(seed, 30), "latin") for seed in range(20)),
    *((random_text(seed, 30).translate(TO_GREEK), "greek") for seed in range(20)),
    ("가나다 라마바 사아자", "hangul"),
    ("가나다 라마바 사아자", "hangul"),
    (None, "latin"),
    ("", "greek"),
    ("zzz zzz", None),
    ("123", "digits"),
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        with_conflicting_columns(table(spark, TRAINING, SCHEMA))
    )


def char_ngrams(text: str | None) -> list[str]:
    normalized = "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return ["".join(ngram) for ngram in support.sliding_windows("^^^" + normalized, 4)]


def kneser_ney_entropy(text: str, language: str) -> float:
    counts = {
        4: Counter(
            ngram
            for sample, lang in TRAINING
            if lang == language
            for ngram in char_ngrams(sample)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        observed = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        backoff = probability(ngram[1:])
        return (
            (max(counts[len(ngram)][ngram] - 0.75, 0) + 0.75 * len(observed) * backoff)
            / sum(observed)
            if observed
            else backoff
        )

    return -sum(math.log2(probability(ngram)) for ngram in char_ngrams(text)) / len(
        char_ngrams(text)
    )


def test_cross_entropy_matches_reference_kneser_ney(spark, models):
    texts = [
        random_text("new", 12),
        "A",
        "Mixed: κλμ, ab!",
        random_text("new", 5).translate(TO_GREEK),
        "라마바 가",
    ]
    result_df = identify_languages(
        table(spark, [(text,) for text in texts], "text STRING"), models
    )
    expected = [
        (
            text,
            *min((kneser_ney_entropy(text, lang), lang) for lang in models.languages),
        )
        for text in texts
    ]
    assert models.languages == ["greek", "hangul", "latin"]
    assert_same_rows(
        result_df.select("text", "cross_entropy", "lang_pred"), expected, tolerance=1e-5
    )


@pytest.fixture(scope="module")
def sharded(spark_without_memory):
    return train_language_models(
        table(spark_without_memory, TRAINING, SCHEMA), TrainingConfig(shard_entries=300)
    )


def test_sharded_model_probabilities_sum_to_one(sharded):
    context = sum(ord(char) << 16 * position for position, char in enumerate("ka ", 1))
    by_language = sharded.probabilities(
        np.arange(context, context + (1 << 16), dtype=np.uint64)
    )
    assert [probabilities.sum() for probabilities in by_language] == pytest.approx(
        [1] * 3, abs=1e-5
    )


def test_sharded_models_match_unsharded_without_shuffle(
    spark_without_memory, models, sharded
):
    assert max(map(len, sharded.shards)) > 8 and sharded.limits == pytest.approx(
        models.limits
    )
    texts = [
        random_text("new", 12),
        "A",
        "Mixed: κλμ, ab!",
        "라마바 가",
        "라마바 가",
        None,
        "",
        "12 \u0301",
    ]
    input_df = table(
        spark_without_memory,
        [(text, "stale") for text in texts * 4],
        "text STRING, score STRING",
    )
    docs_df = with_conflicting_columns(input_df)
    assert_same_rows(
        identify_languages(docs_df, sharded),
        identify_languages(docs_df, models).collect(),
        tolerance=0,
    )
    assert not re.search(
        "Exchange|Join", support.get_executed_plan(identify_languages(docs_df, sharded))
    )


def test_language_ties_are_broken_alphabetically(spark):
    identical_models = train_language_models(
        table(
            spark, [(random_text(1, 30), lang) for lang in ("zz", "aa", "mm")], SCHEMA
        )
    )
    prediction = identify_languages(
        table(spark, [(random_text(2, 9),)], "text STRING"), identical_models
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", pytest.approx(1 / 3))


def test_handles_edge_case_rows(spark, models):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301", "und"),
        (random_text(1, 300_000), "latin"),
        ("βα", "greek"),
    ] * 2
    docs_df = with_conflicting_columns(
        table(spark, [(text, "wrong") for text, _ in cases], SCHEMA)
    )
    rows = identify_languages(
        docs_df.selectExpr("*", "'stale' AS score"), models
    ).collect()
    assert_same_rows([(row.text, row.lang_pred) for row in rows], cases)
    for row in rows:
        assert (
            (row.score, row.accepted) == (0, False)
            if row.lang_pred == "und"
            else 0.5 < row.score <= 1
        )
        assert row[2:-4] == support.CONFLICTING_COLUMNS


def test_handles_empty_input_and_empty_training_set(spark, models):
    empty_df = table(spark, [], SCHEMA)
    assert identify_languages(empty_df, models).collect() == []
    result_df = identify_languages(
        table(spark, TRAINING[:1], SCHEMA), train_language_models(empty_df)
    )
    assert result_df.select("lang_pred", "score", "accepted").first() == (
        "und",
        0,
        False,
    )


def test_classifies_held_out_texts_and_rejects_unseen_language(spark, generated):
    docs_df = queries.read(spark, f"{generated}/sf0.1", "documents")
    models = train_language_models(docs_df.filter("doc_id % 4 > 0 AND lang <> 'es'"))
    rows = (
        identify_languages(docs_df.filter("doc_id % 4 = 0"), models)
        .drop("text")
        .collect()
    )
    known_lang_rows = [row for row in rows if row.lang != "es"]
    assert np.mean([row.lang_pred == row.lang for row in known_lang_rows]) > 0.99
    assert np.mean([row.accepted for row in known_lang_rows]) > 0.97
    assert np.mean([row.accepted for row in rows if row.lang == "es"]) < 0.25
