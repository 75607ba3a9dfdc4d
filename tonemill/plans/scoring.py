"""Model inference: predictions, calibrated probabilities and explanations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import polarity, text
from tonemill.inputs import Inputs, Source, deduplicate_deliveries
from tonemill.operators.evaluation import fit_calibration
from tonemill.operators.features import explode_features
from tonemill.operators.model import Model
from tonemill.operators.ranking import top_n_per_group
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.operators.scoring import weights_by_term
from tonemill.storage import HadoopPath, resolve_output_folder, write_table


def classify_comments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Classify every comment as positive (1) or negative (0), deduplicating redelivered comments.

    Writes the table ``predictions``. A bundle from ``calibrate_margins`` also adds ``positive_probability``.
    """
    inputs = Inputs(spark, source)
    predictions = inputs.scored_comments().drop("stem_count")
    if inputs.model.calibration:
        predictions = project(
            predictions, "*", positive_probability=inputs.model.probability()
        )
    return write_table(
        predictions, f"{resolve_output_folder(spark, output)}/predictions"
    )


def label_unrated_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Label each review from its rating if positive or negative, otherwise predict from its text.

    Writes the table ``labels``. Only the reviews that need the model are analysed.
    """
    inputs = Inputs(spark, source)
    has_polar_rating = f"nvl({polarity.is_polar()}, false)"
    needs_model = f"NOT {has_polar_rating} AND nvl(message, '') <> ''"
    rating_labels = project(
        inputs.table("reviews").filter(f"NOT ({needs_model})"),
        "review_id",
        polarity=f"IF({has_polar_rating}, {polarity.label()}, NULL)",
        label_source=f"IF({has_polar_rating}, 'rating', 'none')",
        margin="double(NULL)",
    )
    scored = inputs.model.score(inputs.reviews("rating").filter(needs_model))
    model_labels = scored.selectExpr("review_id", "prediction", "'model'", "margin")
    return write_table(
        rating_labels.union(model_labels),
        f"{resolve_output_folder(spark, output)}/labels",
    )


def calibrate_margins(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Calibrate the model's margins and return each comment's positive-class probability.

    A logistic curve is fitted on the test set. Its parameters are saved in the bundle ``model``, for
    ``classify_comments``, and as ``calibration.json``. If the fit fails, as with perfectly separated
    classes, the parameters and all probabilities are null.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    model = replace(inputs.model, calibration=fit_calibration(inputs.scored_test_set()))
    model.save(f"{folder}/model")
    slope, intercept = model.calibration or (None, None)
    HadoopPath(spark, f"{folder}/calibration.json").write_json(
        {"a": slope, "b": intercept}
    )
    return project(
        inputs.scored_comments(), "comment_id", positive_probability=model.probability()
    )


def least_certain_comments(
    spark: SparkSession, source: Source, *, per_day: int = 20
) -> DataFrame:
    """Select each day's comments closest to the decision threshold for manual labelling.

    Uncertainty sampling picks the most informative training examples. Comments with no stems are excluded.
    """
    inputs = Inputs(spark, source)
    scored = inputs.scored_comments("date(received_at) AS received_date")
    order_by = [f"abs(margin - {polarity.DECISION_THRESHOLD}D)", "comment_id"]
    most_uncertain = top_n_per_group(
        scored.filter("stem_count > 0"), ["received_date"], order_by, per_day
    )
    return most_uncertain.selectExpr(
        "received_date", "rank_no", "comment_id", "margin", "prediction"
    )


def explain_comment_predictions(
    spark: SparkSession, source: Source, *, per_comment: int = 5
) -> DataFrame:
    """Return the top features by absolute contribution to each comment's prediction."""
    inputs = Inputs(spark, source)
    model = inputs.model
    features = explode_features(
        model.encode(inputs.deliveries()), "comment_id", "delivery_no"
    )
    weighted = lookup_join(features, model.weights, ["feature_index"], "inner")
    contributions = project(
        weighted,
        "comment_id",
        "delivery_no",
        "feature_index",
        contribution="feature_value * weight",
    )
    order_by = ["abs(contribution) DESC", "feature_index"]
    ranked = top_n_per_group(
        contributions.filter("contribution <> 0"),
        ["comment_id", "delivery_no"],
        order_by,
        per_comment,
    )
    top_features = deduplicate_deliveries(ranked, "rank_no")
    with_terms = lookup_join(top_features, model.terms(), ["feature_index"])
    return with_terms.selectExpr(
        "comment_id", "rank_no", "feature_index", "term", "contribution"
    )


def most_influential_terms(
    spark: SparkSession, source: Source, *, per_side: int = 100
) -> DataFrame:
    """Rank positive and negative terms by influence (weight times review count) across all reviews."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.reviews())
    terms = project(analysed, term=f"explode({text.distinct_terms('stems')})")
    weights = weights_by_term(inputs.vocabulary, inputs.weights).filter("weight <> 0")
    influence = project(
        aggregate(terms, ["term"], review_count="count(*)").join(weights, "term"),
        "*",
        influence="weight * review_count",
        side="IF(weight > 0, 'positive', 'negative')",
    )
    top_terms = top_n_per_group(
        influence, ["side"], ["abs(influence) DESC", "term"], per_side
    )
    return top_terms.selectExpr(
        "side", "rank_no", "term", "weight", "review_count", "influence"
    )


def save_and_reload_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save weights, vocabulary and language resources as one bundle to keep them in sync.

    Writes the bundle ``model`` and ``load_report.json``, which reports whether the reloaded bundle has
    one weight per feature. Returns the reloaded features.
    """
    folder = resolve_output_folder(spark, output)
    Inputs(spark, source).model.save(f"{folder}/model")
    reloaded = Model.load(spark, f"{folder}/model")
    HadoopPath(spark, f"{folder}/load_report.json").write_json(
        reloaded.width_check.asDict()
    )
    features = reloaded.features()
    return features.selectExpr(
        "feature_index", "feature_block", "term", "term_count", "weight"
    )
