import json

import numpy as np
import pytest

from tests import brute_force
from tests.support import run_analysis_query, assert_same_rows
from tonemill.operators import evaluation
from tonemill.operators.relational import literal_dataframe, project
from tonemill.plans.evaluation import bootstrap_metric_intervals
from tonemill.plans.scoring import calibrate_margins


def make_predictions(spark, confusion_counts: list[tuple[int, int, int]]):
    counts_df = literal_dataframe(
        spark, confusion_counts, "label INT, prediction INT, copies INT"
    )
    return project(
        counts_df, "label", "prediction", copy="explode(sequence(1, copies))"
    )


def test_metrics_match_known_confusion_matrix(spark):
    metrics_df = evaluation.quality(
        make_predictions(spark, [(0, 0, 2946), (1, 0, 586), (0, 1, 410), (1, 1, 2687)])
    )
    expected = (
        6629,
        3356,
        3532,
        2946,
        0.834088335220838,
        0.8778307508939214,
        0.8554006968641116,
    )
    assert_same_rows(metrics_df, [expected], tolerance=1e-14)


def test_undefined_metrics_are_null(spark):
    assert evaluation.quality(make_predictions(spark, [(0, 1, 3)])).first()[-3:] == (
        None,
        0,
        None,
    )
    assert evaluation.quality(make_predictions(spark, [(0, 1, 3), (1, 0, 1)])).first()[
        -3:
    ] == (0, 0, None)


def test_roc_auc_is_exact_with_ties_and_across_partitions(spark_beyond_limits):
    labelled_df = project(
        spark_beyond_limits.range(3000), "id", label="int(id % 3 = 0)", prediction="1"
    )
    scored_df = project(
        labelled_df,
        "*",
        margin="double(IF(id % 5 < 2, 0, hash(id) % 200 + 60 * label))",
    )
    expected = (1000, 2000, 1 / 3, brute_force.roc_auc(scored_df.collect()))
    assert_same_rows(evaluation.ranking_metrics(scored_df), [expected])


def test_bootstrap_intervals_match_explicit_resampling(spark, generated):
    data_dir = str(generated / "sf0.01")
    test_set = np.array(
        run_analysis_query(
            data_dir, "SELECT label = 0, prediction = 0 FROM scored_tests"
        )
    )
    resample_indexes = np.random.default_rng(5).integers(
        len(test_set), size=(20_000, len(test_set))
    )

    def compute_metrics(rows: np.ndarray) -> dict[str, np.ndarray]:
        actual = rows[..., 0].sum(-1)
        predicted = rows[..., 1].sum(-1)
        correct = rows.all(-1).sum(-1)
        f1 = 2 * correct / (actual + predicted)
        return {"precision": correct / predicted, "recall": correct / actual, "f1": f1}

    rows = bootstrap_metric_intervals(spark, data_dir).collect()
    assert rows == bootstrap_metric_intervals(spark, data_dir).collect()
    for row, (metric, resampled) in zip(
        rows, compute_metrics(test_set[resample_indexes]).items(), strict=True
    ):
        lower, upper = np.quantile(resampled, [0.025, 0.975])
        assert row[:2] == (metric, pytest.approx(compute_metrics(test_set)[metric]))
        assert row[2:] == pytest.approx((lower, upper), abs=0.05 * (upper - lower))


@pytest.mark.parametrize("data", ["sample", "generated"])
def test_calibration_matches_maximum_likelihood_estimate(
    spark, sample, generated, tmp_path, data
):
    data_dir = sample if data == "sample" else str(generated / "sf0.01")
    points = np.array(
        run_analysis_query(data_dir, "SELECT margin, 1, label FROM scored_tests")
    )
    design_matrix, labels, coefficients = points[:, :2], points[:, 2], np.zeros(2)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities)
        )

    comments = run_analysis_query(
        data_dir, "SELECT comment_id, margin FROM scored_comments"
    )
    expected = [
        (comment_id, float(1 / (1 + np.exp(-coefficients @ (margin, 1)))))
        for comment_id, margin in comments
    ]
    assert_same_rows(
        calibrate_margins(spark, data_dir, str(tmp_path)), expected, tolerance=1e-6
    )
    saved = json.loads((tmp_path / "calibration.json").read_text())
    assert (saved["a"], saved["b"]) == pytest.approx(coefficients, abs=1e-5)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1), (2.0, 1)],
        [(1.0, 0), (2.0, 1)],
        [(1.0, 1), (2.0, 1), (2.0, 0), (3.0, 0)],
        [(1.0, 0), (1.0, 1)],
    ],
    ids=["one class", "separated", "touching", "one margin"],
)
def test_calibration_requires_overlapping_classes(spark, points):
    assert (
        evaluation.fit_calibration(
            literal_dataframe(spark, points, "margin DOUBLE, label INT")
        )
        is None
    )
