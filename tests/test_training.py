import math

import numpy as np
import pytest

from tests import brute_force, sample_data
from tests.support import (
    run_analysis_query,
    assert_same_rows,
    expected_rows,
    read_report,
)
from tonemill import Inputs, Model
from tonemill.plans import training
from tonemill.settings import BROADCAST_BYTES, INLINE_ENTRIES, MAX_FEATURES

TRAINING_CELLS_SQL = """
    SELECT id, label, feature_index, feature_value
    FROM features JOIN verdicts USING (origin, id)
    WHERE origin = 'rated train' AND stem_count > 0 AND feature_index < 18
    UNION
    SELECT id, label, 18 + term_index, 1 FROM terms JOIN vocabulary USING (term) WHERE origin = 'rated train'
"""
STATISTICS = "pos_count neg_count last_score pos_sum neg_sum total_score max_score last_pos_score".split()


def feature_names(folder: str) -> list[tuple[str, str]]:
    term_features = run_analysis_query(
        folder, "SELECT 'term', term FROM vocabulary ORDER BY term_index"
    )
    lexicon_features = [
        (block, name) for block in ("corpus", "translated") for name in STATISTICS
    ]
    return [
        ("emoticon", "positive_count"),
        ("emoticon", "negative_count"),
        *lexicon_features,
        *term_features,
    ]


def training_matrix(folder: str) -> np.ndarray:
    return brute_force.build_signed_matrix(
        run_analysis_query(folder, TRAINING_CELLS_SQL), len(feature_names(folder))
    )


def weight_vector(rows, num_features: int) -> np.ndarray:
    weights = np.zeros(num_features)
    for index, weight in rows:
        weights[index] = weight
    return weights


def collect_margins(model: Model, texts_df) -> list[tuple]:
    return (
        model.score(texts_df)
        .filter("stem_count > 0")
        .select(texts_df.columns[0], "margin")
        .collect()
    )


def test_classifier_meets_holdout_thresholds_and_saves_model_and_reports(
    spark, generated, tmp_path
):
    folder = str(generated / "sf0.01")
    rows = training.train_and_evaluate_classifier(
        spark, folder, str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        run_analysis_query(folder, "SELECT id, label FROM scored_tests"),
    )
    assert all(row.prediction == (row.margin > 0.5) for row in rows)
    assert brute_force.roc_auc(rows) >= 0.85 and brute_force.negative_f1(rows) >= 0.75

    reloaded_margins = collect_margins(
        Model.load(spark, f"{tmp_path}/model"),
        Inputs(spark, folder).rated_texts("test"),
    )
    assert_same_rows(
        reloaded_margins, [(row.example_id, row.margin) for row in rows], tolerance=0
    )

    (metrics,) = read_report(tmp_path / "quality")
    assert metrics["f1_score"] == pytest.approx(brute_force.negative_f1(rows))
    class_sizes = [entry.values() for entry in read_report(tmp_path / "class_sizes")]
    assert_same_rows(
        class_sizes, [row[:4] for row in expected_rows(folder, "class_balance")]
    )


XFAIL_SVC_CONVERGENCE = pytest.mark.xfail(
    strict=True,
    reason="LinearSVC stalls 0.01 to 0.03 above the minimum on the few kinks of a few hundred examples",
)


def test_training_raises_when_max_features_is_exceeded(spark, sample):
    session = spark.newSession()
    session.conf.set(MAX_FEATURES.key, 20)
    with pytest.raises(ValueError, match="train_fixed_width_classifier"):
        training.train_and_evaluate_classifier(session, sample)


def test_trains_and_evaluates_from_plain_text_files(spark, sample, tmp_path):
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a").write_text("5~отлично вино\n" * 6 + "\n4~\n", "utf-8")
    (tmp_path / "parts" / "b").write_text("1~ужасно вино\r\n" * 6, "utf-8")
    (tmp_path / "held out").write_text(
        '5~"отлично ~ ""да"""\n2~ ужасно~ "x\n3~и не', "utf-8"
    )
    files = {"training_file": f"{tmp_path}/parts", "test_file": f"{tmp_path}/held out"}
    predictions_df = training.train_from_plain_files(
        spark, sample, f"{tmp_path}/out", **files
    )

    expected = [
        ("train", 5, "отлично вино", 1, 1),
        ("train", 1, "ужасно вино", 0, 0),
    ] * 6
    expected += [("train", 4, "", None, None), ("test", 3, "и не", None, None)]
    expected += [("test", 5, 'отлично ~ "да"', 1, 1), ("test", 2, ' ужасно~ "x', 0, 0)]
    assert predictions_df.columns == [
        "dataset",
        "rating",
        "message",
        "label",
        "margin",
        "prediction",
    ]
    assert_same_rows(predictions_df.drop("margin"), expected)
    class_sizes = [
        entry.values() for entry in read_report(tmp_path / "out" / "class_sizes")
    ]
    assert_same_rows(class_sizes, [("train", 12, 6, 6), ("test", 2, 1, 1)])
    assert read_report(tmp_path / "out" / "quality")[0]["f1_score"] == 1
    assert Model.load(spark, f"{tmp_path}/out/model").width_check.is_consistent


def test_test_set_does_not_leak_into_training(spark, sample, tmp_path):
    train_rows = [row for row in sample_data.TABLES["rated_texts"] if row[1] == "train"]
    modified_folder = sample_data.write_tables(
        tmp_path / "in", rated_texts=train_rows + [(1, "test", 1, "ново " * 9)]
    )
    weights = []
    for folder in (sample, modified_folder):
        training.train_and_evaluate_classifier(spark, folder, str(tmp_path))
        weights.append(Model.load(spark, f"{tmp_path}/model").weights.collect())
    assert_same_rows(*weights)


@pytest.mark.parametrize("rating", [1, 5])
def test_fits_single_class_dataset(spark, tmp_path, rating):
    texts = [
        (example_id, "train" if example_id else "test", rating, "храната виното")
        for example_id in range(9)
    ]
    folder = sample_data.write_tables(tmp_path, rated_texts=texts)
    (row,) = training.train_and_evaluate_classifier(spark, folder).collect()
    assert row.margin == pytest.approx(2 * row.label - 1, abs=0.05)


@pytest.mark.parametrize(
    ("session", "steps"), [("spark", 100), ("spark_beyond_limits", 3)]
)
def test_gradient_descent_weights_match_brute_force(request, sample, session, steps):
    signed_matrix = training_matrix(sample)
    weights = np.zeros(signed_matrix.shape[1])
    weight_history = brute_force.descent(
        signed_matrix, weights, (1 / math.sqrt(t) for t in range(1, steps + 1))
    )
    for step, next_weights in enumerate(weight_history):
        update_norm, weights = np.linalg.norm(next_weights - weights), next_weights
        if step and update_norm < 0.001 * max(1, np.linalg.norm(weights)):
            break
    actual_df = training.svm_descent_weights(
        request.getfixturevalue(session), sample, steps=steps
    )
    expected = [
        (*name, weight) for name, weight in zip(feature_names(sample), weights.tolist())
    ]
    assert_same_rows(actual_df, expected)


def test_gradient_descent_stops_on_convergence(spark, tmp_path):
    texts = [
        (example_id, "train", 5 if example_id % 2 else 1, "ново")
        for example_id in range(2001)
    ]
    folder = sample_data.write_tables(tmp_path, rated_texts=texts)
    actual_df = training.svm_descent_weights(spark, folder).filter("weight <> 0")
    weight_after_two_steps = -(1 - 0.01 / math.sqrt(2) + 1 / math.sqrt(2)) / 2001
    assert_same_rows(actual_df, [("term", "ново", weight_after_two_steps)])


def test_continued_training_matches_brute_force(spark, sample, tmp_path):
    query = """SELECT id, label, feature_index, feature_value FROM features JOIN verdicts USING (origin, id)
        WHERE origin = 'reviews' AND stem_count > 0 AND label IS NOT NULL"""
    initial_weights = weight_vector(sample_data.TABLES["saved_weights"], 41)
    signed_matrix = brute_force.build_signed_matrix(
        run_analysis_query(sample, query), 41
    )
    weight_history = [
        initial_weights,
        *brute_force.descent(
            signed_matrix, initial_weights, (0.01 / math.sqrt(t) for t in range(1, 21))
        ),
    ]
    expected = []
    for step, weights in enumerate(weight_history):
        loss = brute_force.hinge_loss(signed_matrix, weights)
        norm = float(np.linalg.norm(weights))
        expected.append((step, loss, norm, loss + 0.005 * norm**2))

    assert_same_rows(
        training.continue_training_saved_model(spark, sample, str(tmp_path)), expected
    )
    saved_weights = Model.load(spark, f"{tmp_path}/model").weights.collect()
    assert weight_vector(saved_weights, 41) == pytest.approx(weight_history[-1])


def test_fixed_width_classifier_scores_without_vocabulary(spark, generated, tmp_path):
    folder = str(generated / "sf0.01")
    rows = training.train_fixed_width_classifier(spark, folder, str(tmp_path)).collect()
    query = "SELECT id, label, count(DISTINCT term) FROM terms WHERE origin = 'rated test' GROUP BY ALL"
    assert_same_rows([row[:3] for row in rows], run_analysis_query(folder, query))
    assert all(1 <= row.slot_count <= row.term_count for row in rows)
    assert sum(row.slot_count for row in rows) >= 0.99 * sum(
        row.term_count for row in rows
    )
    assert brute_force.roc_auc(rows) >= 0.8

    model = Model.load(spark, f"{tmp_path}/model")
    assert model.vocabulary is None and model.width_check.is_consistent
    reloaded_margins = collect_margins(model, Inputs(spark, folder).rated_texts("test"))
    assert_same_rows(reloaded_margins, [(row.example_id, row.margin) for row in rows])


def test_category_models_meet_holdout_auc_threshold(spark, generated, tmp_path):
    rows = training.train_category_classifiers(
        spark, str(generated / "sf0.01"), str(tmp_path)
    ).collect()
    test_rows = [row for row in rows if row.dataset == "test"]
    assert len(test_rows) == pytest.approx(
        len(rows) / 3, abs=4 * math.sqrt(len(rows) * 2 / 9)
    )
    assert (
        brute_force.roc_auc(row for row in test_rows if row.margin is not None) >= 0.75
    )
    reported_categories = {
        entry["category"] for entry in read_report(tmp_path / "quality")
    }
    assert reported_categories == {
        row.category for row in test_rows if row.margin is not None
    }


def test_each_category_uses_its_own_saved_model_or_gets_null_scores(spark, tmp_path):
    reviews = [
        row for row in sample_data.TABLES["reviews"] if row[3] != 3 or row[2] == 5
    ]
    folder = sample_data.write_tables(tmp_path / "in", reviews=reviews)
    rows = training.train_category_classifiers(spark, folder, str(tmp_path)).collect()

    listings = brute_force.get_latest_records(sample_data.TABLES["business_dump"])
    query = "SELECT review_id, business_id, label FROM scored_reviews WHERE stem_count > 0 AND label >= 0"
    expected = [
        (review_id, listings[business_id].category, label)
        for review_id, business_id, label in run_analysis_query(folder, query)
        if business_id in listings and listings[business_id].category
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        (row.margin is None) == (row.prediction is None) == (row.category == "007")
        for row in rows
    )

    model = Model.load(spark, f"{tmp_path}/models").member(category="care")
    care_reviews_df = (
        Inputs(spark, folder).categorised_reviews().filter("category = 'care'")
    )
    reloaded_margins = collect_margins(
        model, care_reviews_df.select("review_id", "message")
    )
    assert_same_rows(
        reloaded_margins,
        [(row.review_id, row.margin) for row in rows if row.category == "care"],
    )


def test_self_training_pseudo_labels_reviews_and_saves_best_generation(
    spark, generated, tmp_path
):
    folder = str(generated / "sf0.01")
    rows = training.self_train_on_unrated_reviews(
        spark, folder, str(tmp_path), generations=1
    ).collect()
    assert [(row.generation_no, row.adopted_count > 0) for row in rows] == [
        (0, False),
        (1, True),
    ]
    (selected,) = (row for row in rows if row.is_chosen)
    assert selected.validation_f1 == max(row.validation_f1 for row in rows)
    assert all(row.f1_score >= 0.75 for row in rows)

    scored_df = Model.load(spark, f"{tmp_path}/model").score(
        Inputs(spark, folder).rated_texts("test")
    )
    assert brute_force.negative_f1(
        scored_df.filter("stem_count > 0").collect()
    ) == pytest.approx(selected.f1_score)
