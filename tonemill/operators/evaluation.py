"""Classifier evaluation on DataFrames with ``label``, ``margin`` and ``prediction`` columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tonemill.functions.metrics import confusion_counts, quality_scores
from tonemill.functions.sql import struct
from tonemill.operators.ranking import window_clause, range_partition
from tonemill.operators.relational import aggregate, literal_dataframe, project
from tonemill.storage import checkpoint

NEGATIVE, POSITIVE = 0, 1


def class_sizes(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the examples in each group, in total and per class."""
    return aggregate(
        examples,
        group_cols,
        example_count="count(*)",
        negative_count="count_if(label = 0)",
        positive_count="count_if(label = 1)",
    )


def quality(
    predictions: DataFrame, group_cols: Sequence[str] = (), target: int = NEGATIVE
) -> DataFrame:
    """Compute counts, precision, recall and F1 for one class. Defaults to negative, as complaints matter most."""
    counts = aggregate(
        predictions,
        group_cols,
        example_count="count(label)",
        **confusion_counts(target),
    )
    return project(counts, "*", **quality_scores())


def per_class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the ``quality`` metrics with one row per ``target_label``, even for empty input."""
    class_structs = []
    for target in (NEGATIVE, POSITIVE):
        counts = {
            "target_label": target,
            "example_count": "count(*)",
            **confusion_counts(target),
        }
        class_structs.append(struct(**counts))
    class_counts = aggregate(
        predictions, classes=f"array({', '.join(class_structs)})"
    ).selectExpr("inline(classes)")
    return project(class_counts, "*", **quality_scores())


def ranking_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ``accuracy`` and the exact ROC AUC for each group.

    AUC is the fraction of positive-negative pairs in which the positive has the higher margin, with
    ties counting half. Pairs are never materialized: counts are aggregated by margin, the distinct
    margins are range-partitioned, and cumulative counts are computed within and then across partitions.
    """
    by_margin = aggregate(
        scored,
        [*group_cols, "margin"],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
        correct="count_if(label = prediction)",
    )
    partition_key = [*group_cols, "slice_no"]
    negatives_below = (
        f"sum(negatives) {window_clause(partition_key, 'margin')} - negatives / 2"
    )
    by_partition = aggregate(
        project(
            range_partition(by_margin, [*group_cols, "margin"]),
            "*",
            beaten=negatives_below,
        ),
        partition_key,
        wins="sum(positives * beaten)",
        positives="sum(positives)",
        negatives="sum(negatives)",
        correct="sum(correct)",
    )
    negatives_below = (
        f"double(sum(negatives) {window_clause(group_cols, 'slice_no')} - negatives)"
    )
    return aggregate(
        project(by_partition, "*", beaten=negatives_below),
        group_cols,
        positive_count="sum(positives)",
        negative_count="sum(negatives)",
        accuracy="try_divide(sum(correct), sum(positives + negatives))",
        roc_auc="try_divide(sum(wins + positives * beaten), double(sum(positives)) * sum(negatives))",
    )


def paired_comparison(incumbent: DataFrame, candidate: DataFrame) -> DataFrame:
    """Compare two models' predictions on the same examples (joined on ``example_id``) in a single row.

    Only discordant pairs, where exactly one model is correct, affect the test. ``z_score`` is McNemar's
    statistic, and ``is_better`` indicates that the candidate's improvement is significant at the 5% level.
    """
    incumbent_results = project(incumbent, "example_id", was_right="prediction = label")
    candidate_results = project(candidate, "example_id", is_right="prediction = label")
    # Force a sort-merge join: both sides have a row per example, but compress so well that Spark would broadcast one.
    counts = aggregate(
        incumbent_results.join(candidate_results.hint("merge"), "example_id"),
        example_count="count(*)",
        incumbent_accuracy="avg(int(was_right))",
        candidate_accuracy="avg(int(is_right))",
        fixed_count="count_if(is_right AND NOT was_right)",
        broken_count="count_if(was_right AND NOT is_right)",
    )
    z_score = "try_divide(fixed_count - broken_count, sqrt(fixed_count + broken_count))"
    return project(
        counts, "*", z_score=z_score, is_better=f"nvl({z_score} > 1.96, false)"
    )


def sweep_thresholds(
    scored: DataFrame, last_step: int, steps_per_unit: int
) -> DataFrame:
    """Compute the negative class's metrics at each threshold ``step_no / steps_per_unit``.

    Each example is counted once, at the lowest threshold that classifies it as negative. Cumulative
    sums over that small histogram give the counts for every threshold.
    """
    first_negative_step = f"ceil(margin * {steps_per_unit})"
    clamped_step = (
        f"int(least(greatest({first_negative_step}, {-last_step}), {last_step + 1}))"
    )
    step_rows = [(step_no, None) for step_no in range(-last_step, last_step + 1)]
    all_steps = literal_dataframe(
        scored.sparkSession, step_rows, "step_no INT, label INT"
    )
    histogram = aggregate(
        project(scored, f"{clamped_step} AS step_no", "label").union(all_steps),
        ["step_no"],
        examples="count(label)",
        negatives="count_if(label = 0)",
    )
    counts = project(
        histogram,
        "step_no",
        threshold=f"step_no / {steps_per_unit}",
        predicted_count="sum(examples) OVER (ORDER BY step_no)",
        correct_count="sum(negatives) OVER (ORDER BY step_no)",
        actual_count="sum(negatives) OVER ()",
    )
    metrics = project(counts.filter(f"step_no <= {last_step}"), "*", **quality_scores())
    has_best_f1 = "row_number() OVER (ORDER BY round(f1_score, 9) DESC, step_no) = 1"
    return project(
        metrics, "*", is_best=f"f1_score IS NOT NULL AND {has_best_f1}"
    ).drop("actual_count")


def bootstrap_intervals(
    predictions: DataFrame,
    seed: int,
    num_resamples: int = 200_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the negative class's precision, recall and F1 with percentile bootstrap confidence intervals.

    The metrics depend only on the four cells of the confusion matrix. Resampling the examples with
    replacement is therefore exactly a multinomial draw over those cells, so one pass over the data is enough.
    """
    counts = quality(predictions).first()
    observed_tp = counts.correct_count
    cells = [
        observed_tp,
        counts.predicted_count - observed_tp,
        counts.actual_count - observed_tp,
    ]
    probabilities = np.array([*cells, counts.example_count - sum(cells)]) / max(
        counts.example_count, 1
    )
    draws = np.random.default_rng(seed).multinomial(
        counts.example_count, probabilities, num_resamples
    )
    tp, fp, fn, _ = draws.T
    tail = (1 - confidence) / 2

    def compute_interval(
        metric: str, denominator: np.ndarray, is_defined: np.ndarray
    ) -> tuple:
        estimate = counts[f"{metric}_score"]
        if estimate is None:
            return metric, None, None, None
        values = tp[is_defined] / denominator[is_defined]
        return (
            metric,
            estimate,
            *np.quantile(values, [tail, 1 - tail], method="inverted_cdf"),
        )

    rows = [
        compute_interval("precision", tp + fp, tp + fp > 0),
        compute_interval("recall", tp + fn, tp + fn > 0),
        compute_interval("f1", tp + (fp + fn) / 2, tp > 0),
    ]
    schema = "metric STRING, estimate DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"
    return literal_dataframe(predictions.sparkSession, rows, schema)


def fit_calibration(scored: DataFrame) -> tuple[float, float] | None:
    """Fit Platt scaling: return the maximum-likelihood a and b in ``P(label = 1) = 1 / (1 + exp(-(a * margin + b)))``.

    Return None if the classes' margins do not overlap, since no unique finite solution exists.
    """
    weighted_margins = checkpoint(
        aggregate(scored, ["margin", "label"], copies="double(count(*))")
    )
    positive_margin = "IF(label = 1, margin, NULL)"
    negative_margin = "IF(label = 0, margin, NULL)"
    overlap = f"min({positive_margin}) < max({negative_margin}) AND min({negative_margin}) < max({positive_margin})"
    if not aggregate(weighted_margins, overlap=overlap).first().overlap:
        return None
    examples = weighted_margins.withColumn("features", array_to_vector(array("margin")))
    model = LogisticRegression(weightCol="copies", tol=1e-12, maxIter=200).fit(examples)
    return float(model.coefficients[0]), model.intercept
