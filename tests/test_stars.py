"""Tests for star rating prediction. The reviews written here are synthetic test data."""

import math
from statistics import mean

import pytest

from tests import sample_data
from tests.support import run_analysis_query, assert_same_rows, read_report
from tonemill import Locations
from tonemill.plans.stars import predict_star_ratings


def write_tables_with_reviews(folder, reviews: list[tuple]) -> str:
    rows = [
        (index, index, rating, index % 3, message, None)
        for index, (rating, message) in enumerate(reviews)
    ]
    return sample_data.write_tables(folder, reviews=rows)


def test_predictions_beat_mean_baseline_and_saved_model_reproduces_them(
    spark, generated, tmp_path
):
    folder = str(generated / "sf0.01")
    rows = predict_star_ratings(spark, folder, str(tmp_path)).collect()
    query = """SELECT review_id, rating,
        CASE WHEN stem_count = 0 THEN 'excluded' WHEN rating BETWEEN 1 AND 5 THEN 'train' ELSE 'unrated' END
        FROM scored_reviews"""
    assert_same_rows(
        [(*row[:2], row.dataset.replace("test", "train")) for row in rows],
        run_analysis_query(folder, query),
    )
    assert all(
        (
            r.predicted_stars is None
            if r.dataset == "excluded"
            else 1 <= r.predicted_stars <= 5
        )
        for r in rows
    )

    train_rows, test_rows = (
        [row for row in rows if row.dataset == dataset] for dataset in ("train", "test")
    )
    rated_count = len(train_rows) + len(test_rows)
    mean_rating = mean(row.rating for row in train_rows)
    assert len(train_rows) == pytest.approx(
        2 * rated_count / 3, abs=2 * math.sqrt(rated_count)
    )
    mse = mean((row.rating - row.predicted_stars) ** 2 for row in test_rows)
    baseline_mse = mean((row.rating - mean_rating) ** 2 for row in test_rows)
    assert mse <= 0.8 * baseline_mse
    reported_metrics = [entry.values() for entry in read_report(tmp_path / "quality")]
    assert_same_rows(
        reported_metrics,
        [(len(train_rows), len(test_rows), mean_rating, mse, baseline_mse)],
    )

    inference_source = Locations(
        files={"reviews": f"{folder}/reviews.parquet"}, model=f"{tmp_path}/model"
    )
    assert_same_rows(predict_star_ratings(spark, inference_source), rows, tolerance=0)


def test_prediction_matches_mean_training_rating_per_text_without_label_leakage(
    spark, tmp_path
):
    reviews = [
        (5, "добро"),
        (4, "добро"),
        (1, "лошо"),
        (3, "лошо"),
        (2, "лошо"),
        (None, "лошо"),
        (10, "добро"),
    ] * 12
    rows = sorted(
        predict_star_ratings(
            spark, write_tables_with_reviews(tmp_path / "one", reviews), penalty=1e-5
        ).collect()
    )
    for message in ("добро", "лошо"):
        message_rows = [
            row for row, review in zip(rows, reviews) if review[1] == message
        ]
        (estimate,) = {row.predicted_stars for row in message_rows}
        assert estimate == pytest.approx(
            mean(row.rating for row in message_rows if row.dataset == "train"), abs=0.03
        )

    flipped = [
        (6 - rating if row.dataset == "test" else rating, text)
        for row, (rating, text) in zip(rows, reviews)
    ]
    retrained_df = predict_star_ratings(
        spark, write_tables_with_reviews(tmp_path / "other", flipped), penalty=1e-5
    )
    assert_same_rows(
        retrained_df.drop("rating"), [(row.review_id, *row[2:]) for row in rows]
    )


@pytest.mark.parametrize(("rating", "estimate"), [(5, 5.0), (2, 2.0), (-1, 3.0)])
def test_handles_constant_or_missing_training_ratings(
    spark, tmp_path, rating, estimate
):
    predictions_df = predict_star_ratings(
        spark, write_tables_with_reviews(tmp_path, [(rating, "вино")] * 9 + [(1, None)])
    )
    assert_same_rows(
        predictions_df.select("predicted_stars"), [(estimate,)] * 9 + [(None,)]
    )
