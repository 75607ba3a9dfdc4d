"""Rating prediction on the full star scale, as opposed to binary polarity classification."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tonemill.inputs import Inputs, Source
from tonemill.operators import stars
from tonemill.operators.relational import aggregate, project
from tonemill.storage import (
    checkpoint,
    resolve_output_folder,
    write_report,
    write_table,
)


def predict_star_ratings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    penalty: float = stars.PENALTY,
    max_terms: int | None = None,
) -> DataFrame:
    """Train a model on review text and predict a rating of one to five stars for every review.

    Two thirds of the reviews with a valid rating form the 'train' set and the rest the 'test' set. Other
    reviews are 'unrated', and those with no stems are 'excluded' and get no prediction. Writes the bundle
    ``model``, the table ``estimates``, and the report ``quality``, which compares the test set's mean squared
    error with a baseline that always predicts the mean training rating. Passing that bundle as the model
    in a later run skips training and produces identical predictions.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    dataset_expr = f"""CASE
        WHEN size(stems) = 0 THEN 'excluded'
        WHEN nvl(rating, 0) NOT BETWEEN {stars.LOWEST} AND {stars.HIGHEST} THEN 'unrated'
        WHEN {deterministic_uniform("review_id", seed=seed)} < 2 / 3 THEN 'train'
        ELSE 'test' END"""
    reviews = checkpoint(
        project(
            inputs.language.analyse(inputs.reviews("rating")), "*", dataset=dataset_expr
        )
    )
    if inputs.locations.model:
        model = inputs.model
        if model.calibration is None:
            raise ValueError(
                f"The model at {inputs.locations.model} has no curve from margins to stars."
            )
    else:
        examples = reviews.filter("dataset = 'train'").withColumnRenamed(
            "review_id", "example_id"
        )
        trained_model = stars.train_star_model(
            examples, inputs.language, inputs.lexicons, penalty, max_terms
        )
        model = trained_model.save(f"{folder}/model")

    scored = model.scorer.score_analysed(reviews)
    predictions = project(
        scored,
        "review_id",
        "rating",
        "dataset",
        predicted_stars=stars.predicted_stars(model),
    )
    saved_predictions = write_table(predictions, f"{folder}/estimates")
    write_report(_error_metrics(saved_predictions), f"{folder}/quality")
    return saved_predictions


def _error_metrics(predictions: DataFrame) -> DataFrame:
    train_rating, test_rating = (
        f"IF(dataset = '{dataset}', rating, NULL)" for dataset in ("train", "test")
    )
    return aggregate(
        predictions,
        train_count=f"count({train_rating})",
        test_count=f"count({test_rating})",
        mean_training_rating=f"avg({train_rating})",
        mean_squared_error=f"avg(pow({test_rating} - predicted_stars, 2))",
        baseline_squared_error=f"var_pop({test_rating}) + pow(avg({test_rating}) - avg({train_rating}), 2)",
    )
