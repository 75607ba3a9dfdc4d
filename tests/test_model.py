import json
import logging
from dataclasses import replace

import pytest

from tests.support import assert_same_rows, expected_rows
from tonemill import Inputs, Locations, Model
from tonemill.plans import scoring
from tonemill.plans.features import assemble_feature_vectors
from tonemill.settings import BROADCAST_BYTES


def test_reloaded_bundle_is_self_contained_and_scores_identically(
    spark, generated, tmp_path
):
    folder = generated / "sf0.001"
    feature_count = scoring.save_and_reload_model(
        spark, str(folder), str(tmp_path)
    ).count()
    source = Locations(
        files={"comment_feed": f"{folder}/comment_feed.parquet"},
        model=f"{tmp_path}/model",
    )
    assert_same_rows(
        scoring.classify_comments(spark, source),
        expected_rows(folder, "classify_comments"),
        0,
    )

    metadata = json.loads((tmp_path / "model" / "metadata.json").read_text("utf-8"))
    assert [
        metadata[key] for key in ("format_version", "feature_count", "class_count")
    ] == [1, feature_count, 2]
    assert json.loads((tmp_path / "load_report.json").read_text())["is_consistent"]


def test_calibrated_bundle_reproduces_probabilities_in_downstream_jobs(
    spark, sample, tmp_path
):
    calibrated_rows = scoring.calibrate_margins(spark, sample, str(tmp_path)).collect()
    predictions_df = scoring.classify_comments(
        spark, Locations(sample, model=f"{tmp_path}/model")
    )
    assert_same_rows(
        predictions_df.select("comment_id", "positive_probability"), calibrated_rows
    )


def test_load_warns_on_weight_and_feature_count_mismatch(
    spark, sample, tmp_path, caplog
):
    model = Inputs(spark, sample).model
    replace(model, weights=model.weights.filter("feature_index < 20")).save(
        str(tmp_path)
    )
    with caplog.at_level(logging.WARNING):
        assert Model.load(spark, str(tmp_path)).width_check == (19, 27, False)
    assert "19 weights for 27 features" in caplog.text


def test_failed_save_leaves_no_loadable_bundle(spark, sample, tmp_path):
    model = Inputs(spark, sample).model
    model.save(str(tmp_path))
    failing_df = model.lexicons.filter(
        "assert_true(score > 100, 'made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        replace(model, lexicons=failing_df).save(str(tmp_path))
    with pytest.raises(ValueError, match="not saved to the end"):
        Model.load(spark, str(tmp_path))


def test_save_rejects_overwriting_source_bundle(spark, sample, tmp_path):
    saved_model = Inputs(spark, sample).model.save(str(tmp_path))
    with pytest.raises(ValueError, match="somewhere else"):
        saved_model.save(f"file://{tmp_path}/")
    assert Model.load(spark, str(tmp_path)).weights.count() == 26


def test_vocabulary_over_broadcast_limit_is_split_without_changing_results(
    spark, generated
):
    folder = generated / "sf0.001"
    session = spark.newSession()
    session.conf.set(
        BROADCAST_BYTES.key, (folder / "saved_vocabulary.parquet").stat().st_size // 10
    )
    term_weights = Inputs(session, str(folder)).model.scorer.term_weights
    assert 0 < term_weights.common.count() < term_weights.rare.count() / 10

    for job in (scoring.classify_comments, assemble_feature_vectors):
        assert_same_rows(job(session, str(folder)), expected_rows(folder, job.__name__))
