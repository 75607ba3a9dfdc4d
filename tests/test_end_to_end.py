from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    run_analysis_query,
    assert_same_rows,
    read_output_lines,
    read_report,
)
from tonemill import Model
from tonemill.plans import end_to_end


def modification_times(output_dir) -> dict:
    return {file: file.stat().st_mtime_ns for file in output_dir.rglob("part-*")}


def test_pipeline_trains_model_and_scores_every_review(spark, generated, tmp_path):
    data_dir = str(generated / "sf0.01")
    scored_df = end_to_end.dump_to_scored_reviews(spark, data_dir, str(tmp_path))
    rows = scored_df.selectExpr("*", "int(rating > 3) AS label").collect()

    reviews = brute_force.flatten_reviews(
        brute_force.parse_dump(run_analysis_query(data_dir, "FROM business_dump"))[0]
    )
    expected = [
        (r, p, rating, not text or rating == 3 or rating < 1)
        for r, p, _, rating, _, text in reviews
    ]
    assert_same_rows([(*row[:3], row.dataset == "excluded") for row in rows], expected)
    assert (
        brute_force.roc_auc(row for row in rows if row.dataset == "validation") >= 0.65
    )

    split_sizes = Counter(row.dataset for row in rows)
    for dataset in ("train", "validation"):
        assert (
            len(read_output_lines(tmp_path / "split" / "sets" / f"dataset={dataset}"))
            == split_sizes[dataset]
        )
    assert read_report(tmp_path / "train" / "quality")[0]["f1_score"] > 0

    lexicons_df = Model.load(spark, f"{tmp_path}/train/model").lexicons
    translated_rows = (
        lexicons_df.filter("lexicon = 'translated'").select("term", "score").collect()
    )
    assert any(set(term) & {'"', "\t"} for term, _ in translated_rows)
    min_score_query = """SELECT stem, min(score) FROM line_pairs JOIN word_stems ON word = lower(translated_text)
        WHERE status = 'ok' GROUP BY stem"""
    assert_same_rows(translated_rows, run_analysis_query(data_dir, min_score_query))
    induced_lines = read_output_lines(tmp_path / "induce" / "lexicon")
    assert lexicons_df.filter("lexicon = 'corpus'").count() == len(induced_lines)


def test_interrupted_run_resumes_unless_config_changes(
    spark, sample, tmp_path, monkeypatch
):
    def fail_training(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    def run_until_training(**options) -> dict:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(end_to_end, "train_and_evaluate_classifier", fail_training)
            end_to_end.dump_to_scored_reviews(spark, sample, str(tmp_path), **options)
        return modification_times(tmp_path)

    initial_mtimes = run_until_training()
    assert (
        end_to_end.dump_to_scored_reviews(spark, sample, str(tmp_path)).count() == 204
    )
    assert initial_mtimes.items() < modification_times(tmp_path).items()
    assert not initial_mtimes.items() & run_until_training(seed=1).items()
