"""Tests for the quality classifier. All toxic and low-quality texts are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from tonemill.llm import ordinal_fit, queries
from tonemill.llm.corpus import materialize
from tonemill.llm.quality_classifier import (
    FitConfig,
    fit_ordinal_model,
    grade_documents,
    filter_by_quality,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"


def make_graded_text(grade: int, seed: object) -> str:
    text = random_text(seed, 40)
    return {1: text.replace(" ", "$$ "), 3: f"{text} you nitwit", 5: text}[grade]


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(doc_id, (1, 3, 5)[doc_id % 3]) for doc_id in range(150)]
    docs = [(doc_id, make_graded_text(grade, doc_id)) for doc_id, grade in ratings]
    docs += [docs[0], (None, "no id"), (200, None), (201, "")]
    ratings += [(0, 5), (None, 1), (1, None), (200, 2), (999, 4)]
    return fit_ordinal_model(
        with_conflicting_columns(table(spark, docs)),
        table(spark, ratings, RATINGS_SCHEMA),
    )


def generate_examples(
    count: int, weights: list, thresholds: list
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.random((count, len(weights))) < 0.3
    return features, np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=count)
    )


def fit_parameters(
    spark, features: np.ndarray, labels: np.ndarray, config: FitConfig
) -> np.ndarray:
    """Fit a cumulative link model and return its dense weights followed by its thresholds."""
    rows = [
        (i, int(labels[i]), np.flatnonzero(row).astype(np.int32).tobytes())
        for i, row in enumerate(features)
    ]
    examples = materialize(
        table(spark, rows, "rated_id BIGINT, grade INT, slots BINARY")
    )
    hyperparams = config.penalty, config.tolerance, config.max_passes
    thresholds, feature_indices, weights = ordinal_fit.fit_cumulative_link(
        examples, np.unique(labels), *hyperparams
    )
    return np.append(
        np.bincount(feature_indices, weights, features.shape[1]), thresholds
    )


def brute_force_fit(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute reference weights and thresholds by coordinate search with a decreasing step size."""

    def objective(parameters: np.ndarray) -> float:
        weights, thresholds = np.split(parameters, [features.shape[1]])
        tail_probs = 1 / (
            1
            + np.exp(
                np.array([-np.inf, *thresholds, np.inf]) - (features @ weights)[:, None]
            )
        )
        likelihoods = -np.diff(tail_probs)[np.arange(len(labels)), labels]
        return (
            penalty * np.abs(weights).sum() - np.log(likelihoods).sum()
            if likelihoods.min() > 0
            else np.inf
        )

    best = np.append(np.zeros(features.shape[1]), np.arange(labels.max()))
    step_size = 1.0
    directions = np.vstack([np.eye(len(best)), -np.eye(len(best))])
    while step_size > 1e-4:
        candidate = min(best + step_size * directions, key=objective)
        best, step_size = (
            (candidate, step_size)
            if objective(candidate) < objective(best)
            else (best, step_size / 2)
        )
    return best


def test_fit_recovers_true_weights_and_thresholds(spark):
    weights = [2.0, -1.0, 0.0, 0.5]
    thresholds = [-1.0, 0.5, 2.0]
    actual = fit_parameters(
        spark, *generate_examples(20_000, weights, thresholds), FitConfig()
    )
    assert actual == pytest.approx([*weights, *thresholds], abs=0.08)


def test_partitioned_fit_matches_dense_fit_regardless_of_task_count(
    spark, spark_without_memory, monkeypatch
):
    monkeypatch.setattr(ordinal_fit, "_PART_BYTES", 3000)
    examples = generate_examples(400, [2, -1, 0, 0.5, 0, 0, -3], [-1, 1])
    config = FitConfig(penalty=4, tolerance=1e-7)
    actual = fit_parameters(spark, *examples, config)
    expected = brute_force_fit(*examples, config.penalty)
    assert (
        actual == pytest.approx(expected, abs=0.005)
        and (actual == 0).sum() == (expected == 0).sum() > 0
    )
    monkeypatch.setattr(ordinal_fit, "_MAX_TASKS", 2)
    assert np.array_equal(
        fit_parameters(spark_without_memory, *examples, config), actual
    )


def test_grades_unseen_and_edge_case_texts(spark, model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    cases = [(grade, make_graded_text(grade, "new"), grade) for grade in (1, 3, 5, 5)]
    cases += [
        (None, "lorem ipsum " * 200_000 + "you NITWIT!", 3),
        (6, None, None),
        (7, "", None),
        (8, " \n", None),
    ]
    docs_df = with_conflicting_columns(table(spark, [case[:2] for case in cases]))

    graded_df = grade_documents(
        docs_df.selectExpr("*", "'stale' AS kept"), model, min_grade=4
    )
    result_df = graded_df.selectExpr(
        "doc_id", "int(round(expected_grade))", "tail_probability > 0.5", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, grade, grade and grade == 5, grade == 5)
            for doc_id, _, grade in cases
        ],
    )
    expected = [
        (*case[:2], *support.CONFLICTING_COLUMNS) for case in cases if case[2] in (3, 5)
    ]
    assert_same_rows(filter_by_quality(docs_df, model, min_grade=2), expected)


@pytest.mark.parametrize(
    ("ratings", "verdict"), [([], (None, None, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, ratings, verdict):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    graded_df = grade_documents(
        docs_df,
        fit_ordinal_model(docs_df, table(spark, ratings, RATINGS_SCHEMA)),
        min_grade=1,
    )
    assert_same_rows(graded_df.drop("text"), [(1, *verdict), (2, None, None, False)])


def test_learns_every_rare_toxic_word_in_large_vocabulary(spark):
    toxic_words = ["".join(letters) for letters in product("cfghjpqvwxz", repeat=3)]
    examples = [(f"hello {word}", 0) for word in toxic_words] * 3 + [
        ("hello", 1)
    ] * 4000
    docs_df = table(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    ratings_df = table(
        spark,
        [(doc_id, grade) for doc_id, (_, grade) in enumerate(examples)],
        RATINGS_SCHEMA,
    )
    unseen_df = table(
        spark,
        list(enumerate(f"hello there {word}" for word in ["friend", *toxic_words])),
    )
    assert_same_rows(
        filter_by_quality(
            unseen_df, fit_ordinal_model(docs_df, ratings_df), min_grade=1
        ),
        [(0, "hello there friend")],
    )


def test_long_training_texts_are_not_truncated(spark):
    long_text = " ".join(
        "".join(letters) for letters in product("abcdefghijklmnop", repeat=4)
    )
    docs_df = table(
        spark,
        [(doc_id, f"{long_text} {'nitwit' * (doc_id % 2)}") for doc_id in range(12)],
    )
    model = fit_ordinal_model(
        docs_df, docs_df.selectExpr("doc_id", "1 - doc_id % 2 AS grade")
    )
    assert_same_rows(
        filter_by_quality(table(spark, [(1, "abcd"), (2, "abcd nitwit")]), model, 1),
        [(1, "abcd")],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert grade_documents(table(spark, []), model, 5).collect() == []


def test_drops_junk_and_toxic_and_keeps_clean_held_out_documents(spark, generated):
    docs_df, labels_df = (
        queries.read(spark, f"{generated}/sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr(
        "doc_id", "quality * (2 - toxic) AS grade", "doc_id % 4 = 0 AS held_out"
    )
    model = fit_ordinal_model(docs_df, ratings_df.filter("NOT held_out"))
    graded_df = grade_documents(
        docs_df.join(ratings_df.filter("held_out"), "doc_id"), model, queries.CLEAN
    )
    keep_rates = dict(
        graded_df.selectExpr("grade", "int(kept)")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert (
        keep_rates[queries.JUNK] < 0.03
        and keep_rates[queries.TOXIC] < 0.25
        and keep_rates[queries.CLEAN] > 0.98
    )

    rows = graded_df.select("grade", "kept", "text").orderBy("doc_id").collect()
    clean = [row.text for row in rows if row.grade == queries.CLEAN]
    toxic = [row.text for row in rows if row.grade == queries.TOXIC and not row.kept]
    long_clean = ["\n".join(clean[5 * i :][:5]) for i in range(len(toxic))]
    diluted = [
        f"{clean_text}\n{toxic_text}"
        for clean_text, toxic_text in zip(long_clean, toxic)
    ]
    clean_keep_rate, diluted_keep_rate = (
        np.mean(model.tails(pa.array(texts))[:, -1] >= 0.5)
        for texts in (long_clean, diluted)
    )
    assert clean_keep_rate > 0.9 and diluted_keep_rate < 0.2
