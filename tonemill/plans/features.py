"""Classifier feature tables and per-class feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.functions.sql import literal, struct
from tonemill.inputs import Inputs, Source
from tonemill.operators.features import (
    EMOTICON_LEXICON,
    Layout,
    encode,
    estimate_encoding_partitions,
    explode_features,
    statistics_of,
    aggregate_lexicon_statistics,
)
from tonemill.operators.language import Language
from tonemill.operators.relational import aggregate, fits_broadcast, project


def lexicon_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the eight word-polarity statistics of every review for each of the model's lexicons."""
    inputs = Inputs(spark, source)
    lexicon_names = [name for name in Layout().lexicons if name != EMOTICON_LEXICON]
    structs = [
        struct(lexicon=literal(name), **_report_columns(name)) for name in lexicon_names
    ]
    analysed = inputs.language.analyse(inputs.reviews())
    summary = aggregate_lexicon_statistics(
        analysed, inputs.lexicons, lexicon_names, blocks=f"array({', '.join(structs)})"
    )
    return summary.selectExpr("review_id", "inline_outer(blocks)")


def emoticon_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count the positive and negative emoticons in every review."""
    inputs = Inputs(spark, source)
    review_emoticons = project(
        inputs.reviews(),
        "review_id",
        stems="array()",
        emoticons=text.emoticons("message"),
    )
    count_exprs = _report_columns(EMOTICON_LEXICON)
    return aggregate_lexicon_statistics(
        review_emoticons, inputs.lexicons, [EMOTICON_LEXICON], **count_exprs
    )


def assemble_feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Build every review's sparse feature vector in the model's layout, one row per non-zero value."""
    inputs = Inputs(spark, source)
    reviews = inputs.reviews()
    lexicons = inputs.lexicons
    vocabulary = inputs.vocabulary
    # A non-broadcast lexicon join shuffles every stem, which would undo any partitioning of the reviews.
    num_partitions = (
        estimate_encoding_partitions(reviews) if fits_broadcast(lexicons) else None
    )
    if num_partitions and fits_broadcast(vocabulary):
        # Messages are cheaper to shuffle than stems, and a broadcast vocabulary preserves the partitioning.
        reviews = reviews.repartition(num_partitions, "review_id")
    encoded = encode(
        inputs.language.analyse(reviews),
        lexicons,
        vocabulary,
        partitions=num_partitions,
    )
    return explode_features(encoded, "review_id")


def feature_statistics_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Profile unscaled emoticon and lexicon features per class to compare class separation and scale."""
    inputs, layout = Inputs(spark, source), Layout()
    examples = inputs.language.analyse(inputs.rated_texts("train")).filter(
        "size(stems) > 0"
    )
    statistics_expr = (
        f"array({', '.join(statistic.sql for statistic in layout.statistics)})"
    )
    summary = aggregate_lexicon_statistics(
        examples, inputs.lexicons, layout.lexicons, statistics=statistics_expr
    )
    return aggregate(
        summary.selectExpr("label", "posexplode_outer(statistics) AS (place, value)"),
        ["label", "bigint(place) AS feature_index"],
        example_count="count(*)",
        nonzero_count="count_if(value <> 0)",
        mean_value="avg(value)",
        stddev_value="stddev_pop(value)",
        min_value="min(value)",
        max_value="max(value)",
    )


def class_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Count each dataset's usable positive and negative examples, and its rows with no content words."""
    inputs = Inputs(spark, source)
    words = Language.without_stemming(inputs.stop_words).content_words(
        inputs.rated_texts()
    )
    return aggregate(
        project(words, "dataset", label="IF(size(words) > 0, label, NULL)"),
        ["dataset"],
        example_count="count(label)",
        negative_count="count_if(label = 0)",
        positive_count="count_if(label = 1)",
        dropped_count="count_if(label IS NULL)",
    )


def _report_columns(lexicon: str) -> dict[str, str]:
    """Return SQL expressions for a lexicon's statistics by column name, with counts cast to int."""
    return {
        name: f"int({statistic.sql})" if name.endswith("_count") else statistic.sql
        for name, statistic in statistics_of(lexicon).items()
    }
