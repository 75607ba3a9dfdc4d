"""Predict star ratings from text using fractional logistic regression.

Each rating is normalized to y in [0, 1] and counts as a positive example with weight y and a negative one
with weight 1 - y (Papke and Wooldridge, "Econometric methods for fractional response variables", 1996).
The fitted probability estimates the mean normalized rating, so predictions stay within the scale even for
the extreme feature values of a very long review.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.features import Layout, encode
from tonemill.operators.language import Language
from tonemill.operators.model import Model
from tonemill.operators.relational import aggregate, project, row_count
from tonemill.operators.sliced_fits import fit_logistic
from tonemill.operators.svm import MAX_ITERATIONS, VARIANCE_FLOOR
from tonemill.operators.training import learn_resources
from tonemill.operators.vectors import Shape, TrainingVectors, weight_table
from tonemill.storage import checkpoint

LOWEST, HIGHEST = 1, 5
PENALTY = 0.003

_NORMALIZED_RATING = f"(rating - {LOWEST}) / {HIGHEST - LOWEST}"
_TOLERANCE = 1e-3
_SATURATION_MARGIN = 40.0


def train_star_model(
    examples: DataFrame,
    language: Language,
    lexicons: DataFrame,
    penalty: float = PENALTY,
    max_terms: int | None = None,
) -> Model:
    """Train a rating model on prepared examples with ``example_id`` and an in-range ``rating``.

    The intercept is stored in the model's calibration. If all examples have the same rating, the model always
    predicts it. With no examples, it predicts the midpoint of the scale.
    """
    examples = examples.select("example_id", "rating", "stems", "emoticons")
    vocabulary, lexicons = learn_resources(
        examples, language, lexicons, max_terms=max_terms
    )
    count, mean, has_variance = aggregate(
        examples,
        count="count(*)",
        mean=f"nvl(avg({_NORMALIZED_RATING}), 0.5D)",
        is_mixed="min(rating) < max(rating)",
    ).first()
    shape = Shape(count, Layout().term_offset + row_count(vocabulary), penalty)
    if has_variance:
        weighted_labels = f"stack(2, 1, {_NORMALIZED_RATING}, 0, 1 - {_NORMALIZED_RATING}) AS (label, importance)"
        weighted_examples = project(
            encode(examples, lexicons, vocabulary), "*", weighted_labels, fit_no="0"
        )
        vectors = TrainingVectors(
            weighted_examples.filter("importance > 0"), [shape], VARIANCE_FLOOR
        )
        weights, intercept = _fit(examples.sparkSession, vectors, shape)
    else:
        weights = checkpoint(
            project(
                examples.sparkSession.range(shape.width),
                feature_index="id",
                weight="0D",
            )
        )
        intercept = (
            math.log(mean / (1 - mean))
            if 0 < mean < 1
            else math.copysign(_SATURATION_MARGIN, mean - 0.5)
        )
    return Model(language, lexicons, vocabulary, weights, calibration=(1.0, intercept))


def predicted_stars(model: Model) -> str:
    """Return SQL for a scored text's unrounded predicted rating, which is null if the text has no stems."""
    return f"IF(stem_count > 0, {LOWEST} + {HIGHEST - LOWEST} * ({model.probability()}), NULL)"


def _fit(
    spark: SparkSession, vectors: TrainingVectors, shape: Shape
) -> tuple[DataFrame, float]:
    """Fit a logistic regression and return the checkpointed weights and the intercept."""
    if vectors.needs_slices():
        with vectors.sliced(0, shape.width + 1) as sliced:
            weights, intercept = fit_logistic(
                sliced, shape.penalty, MAX_ITERATIONS, _TOLERANCE
            )
            return checkpoint(sliced.weight_table(weights, shape.width)), intercept
    fitted = LogisticRegression(
        maxIter=MAX_ITERATIONS, tol=_TOLERANCE, **vectors.options(0)
    ).fit(vectors.rows(0))
    return (
        checkpoint(weight_table(spark, fitted.coefficients.toArray())),
        fitted.intercept,
    )
