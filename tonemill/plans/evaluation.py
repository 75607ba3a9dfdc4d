"""Model evaluation and error analysis."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import polarity
from tonemill.functions.numbers import DEFAULT_SEED
from tonemill.inputs import Inputs, Source
from tonemill.operators import evaluation
from tonemill.operators.features import WORD_LEXICONS, statistics_of
from tonemill.operators.relational import aggregate, literal_dataframe
from tonemill.sources.dump import UNRATED

PERCENTILES = (5, 25, 50, 75, 95)

# percentile_approx accuracy (relative rank error is 1/N). Higher values would enlarge the shuffled sketches.
_RANK_PRECISION = 1000


def evaluate_saved_model(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the model's precision, recall and F1 for both classes on the test set."""
    return evaluation.per_class_metrics(Inputs(spark, source).scored_test_set())


def decision_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute negative-class metrics at thresholds from -3 to 3 and flag the best threshold."""
    scored = Inputs(spark, source).scored_test_set()
    return evaluation.sweep_thresholds(scored, last_step=24, steps_per_unit=8)


def bootstrap_metric_intervals(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the negative class's precision, recall and F1."""
    return evaluation.bootstrap_intervals(Inputs(spark, source).scored_test_set(), seed)


def compare_model_with_lexicons(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the model with untrained lexicon-sum baselines on accuracy and exact ROC AUC."""
    total_scores = {name: statistics_of(name)["total_score"] for name in WORD_LEXICONS}
    scorer_exprs = ["'model', margin, prediction"]
    scorer_exprs += [f"'{name}', {name}, int({name} >= 0)" for name in WORD_LEXICONS]
    by_scorer = (
        Inputs(spark, source)
        .scored_test_set(**total_scores)
        .selectExpr(
            "label",
            f"stack({len(scorer_exprs)}, {', '.join(scorer_exprs)}) AS (scorer, margin, prediction)",
        )
    )
    scorers = literal_dataframe(
        spark, [(name,) for name in ("model", *WORD_LEXICONS)], "scorer STRING"
    )
    report = scorers.join(
        evaluation.ranking_metrics(by_scorer, ["scorer"]), "scorer", "left"
    )
    return report.fillna(0, ["positive_count", "negative_count"])


def errors_by_rating_and_length(spark: SparkSession, source: Source) -> DataFrame:
    """Compute error rates by star rating and review length, bucketed by powers of two."""
    inputs = Inputs(spark, source)
    scored = inputs.model.score(inputs.reviews("rating").filter(polarity.is_polar()))
    error_count_expr = f"count_if(prediction <> {polarity.label()})"
    return aggregate(
        scored.filter("stem_count > 0"),
        ["rating", "shiftleft(1, length(bin(stem_count)) - 1) AS length_band"],
        review_count="count(*)",
        wrong_count=error_count_expr,
        error_rate=f"{error_count_expr} / count(*)",
        mean_margin="avg(margin)",
    )


def approx_margin_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate margin percentiles for each star rating using mergeable sketches."""
    inputs = Inputs(spark, source)
    scored = inputs.model.score(inputs.reviews(f"nvl(rating, {UNRATED}) AS rating"))
    probabilities = tuple(percentile / 100 for percentile in PERCENTILES)
    quantiles = aggregate(
        scored.filter("stem_count > 0"),
        ["rating"],
        review_count="count(*)",
        margins=f"percentile_approx(margin, array{probabilities}, {_RANK_PRECISION})",
    )
    explode_expr = (
        f"inline(arrays_zip(array{PERCENTILES}, margins)) AS (percent_point, margin)"
    )
    return quantiles.selectExpr("*", explode_expr).selectExpr(
        "rating", "percent_point", "review_count", "margin"
    )
