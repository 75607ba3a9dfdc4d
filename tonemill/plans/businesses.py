"""Review sentiment reports by business, location and reviewer.

Reviews may be heavily skewed towards one business or user. Every job here therefore computes partial
aggregates, or ranks rows in slices, before shuffling a key's rows to a single partition.
"""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import polarity, text
from tonemill.functions.dates import month_start
from tonemill.inputs import Inputs, Source
from tonemill.operators.ranking import exact_median, add_row_numbers, top_n_per_group
from tonemill.operators.relational import (
    aggregate,
    lookup_join,
    materialize_if_large,
    project,
)
from tonemill.sources import dump
from tonemill.storage import checkpoint


def business_polarity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise ratings and text polarity, with the exact median margin, for every reviewed business."""
    inputs = Inputs(spark, source)
    reviews = inputs.reviews("business_id", "user_id", "rating").filter(
        "business_id IS NOT NULL"
    )
    scored = checkpoint(inputs.model.score(reviews))
    summary = aggregate(
        scored,
        ["business_id"],
        review_count="count(*)",
        reviewer_count="count(DISTINCT user_id)",
        mean_rating="avg(IF(rating BETWEEN 1 AND 5, rating, NULL))",
        scored_count="count_if(stem_count > 0)",
        positive_share="avg(IF(stem_count > 0, prediction, NULL))",
    )
    medians = exact_median(
        scored.filter("stem_count > 0"), ["business_id"], "margin", "review_id"
    )
    listings = dump.latest_listings(inputs.texts("business_dump"))
    joined = summary.join(medians, "business_id", "left").join(
        listings, "business_id", "left"
    )
    metric_cols = summary.columns[1:]
    return project(
        joined, "business_id", "name", "category", *metric_cols, median_margin="median"
    )


def city_category_polarity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare text polarity across cities and business categories.

    Reviews are aggregated per business first, so exploding its cities does not duplicate review rows.
    """
    inputs = Inputs(spark, source)
    businesses = aggregate(
        _scored_reviews(inputs, "business_id"),
        ["business_id"],
        review_count="count(*)",
        positive_count="sum(prediction)",
    )
    cities = f"array_remove(array_distinct(transform(cities, city -> {text.strip('city')})), '')"
    with_listings = businesses.join(
        dump.latest_listings(inputs.texts("business_dump")), "business_id"
    )
    return aggregate(
        project(with_listings, "*", city=f"explode({cities})"),
        ["city", "category"],
        business_count="count(*)",
        review_count="sum(review_count)",
        positive_count="sum(positive_count)",
        positive_share="sum(positive_count) / sum(review_count)",
    )


def business_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Track each business's monthly share of positive texts to detect declines."""
    monthly_counts = aggregate(
        _scored_reviews(Inputs(spark, source), "business_id", "posted_at"),
        ["business_id", f"{month_start('posted_at')} AS month_start"],
        review_count="count(*)",
        positive_count="sum(prediction)",
    )

    def build_window_share_sql(frame: str) -> str:
        order_by = "ORDER BY 12 * year(month_start) + month(month_start)"
        window = f"OVER (PARTITION BY business_id {order_by} RANGE BETWEEN {frame})"
        return f"sum(positive_count) {window} / sum(review_count) {window}"

    return project(
        monthly_counts,
        "business_id",
        "month_start",
        "review_count",
        positive_share="positive_count / review_count",
        trailing_share=build_window_share_sql("2 PRECEDING AND CURRENT ROW"),
        share_change=f"positive_count / review_count - {build_window_share_sql('1 PRECEDING AND 1 PRECEDING')}",
    )


def business_praise_and_complaints(
    spark: SparkSession, source: Source, *, per_side: int = 5
) -> DataFrame:
    """List the highest-impact positive and negative opinion words for each business."""
    inputs = Inputs(spark, source)
    reviews = inputs.reviews("business_id").filter("business_id IS NOT NULL")
    analysed = inputs.language.analyse(reviews)
    stems = project(analysed, "business_id", term="explode(array_distinct(stems))")
    opinion_terms = inputs.lexicons.filter("lexicon = 'corpus' AND score <> 0")
    impacts = aggregate(
        lookup_join(stems, opinion_terms, ["term"], "inner"),
        ["business_id", "term", "score"],
        review_count="count(*)",
        impact="score * count(*)",
        side="IF(score > 0, 'praise', 'complaint')",
    )
    top_terms = top_n_per_group(
        impacts, ["business_id", "side"], ["abs(impact) DESC", "term"], per_side
    )
    return top_terms.selectExpr(
        "business_id", "side", "rank_no", "term", "review_count", "impact"
    )


def rating_text_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each business's reviews whose predicted polarity contradicts their rating, most confident first."""
    inputs = Inputs(spark, source)
    scored = inputs.model.score(
        inputs.reviews("business_id", "rating").filter(polarity.is_polar())
    )
    mismatched = scored.filter(f"stem_count > 0 AND prediction <> {polarity.label()}")
    disagreements = checkpoint(
        mismatched.selectExpr("review_id", "business_id", "rating", "margin")
    )
    order_by = [f"abs(margin - {polarity.DECISION_THRESHOLD}D) DESC", "review_id"]
    return project(
        add_row_numbers(disagreements, ["business_id"], order_by),
        *disagreements.columns,
        rank_no="row_no + 1",
    )


def reviewer_polarity_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each reviewer's sentiment bias relative to other reviewers of the same businesses.

    A review's gap is its margin minus the mean margin of other users' reviews of that business.
    That mean is derived from the business's totals minus the user's own, which avoids a self-join of reviews.
    """
    user_business_stats = checkpoint(
        aggregate(
            _scored_reviews(Inputs(spark, source), "user_id", "business_id"),
            ["user_id", "business_id"],
            own_count="count(*)",
            own_sum="sum(margin)",
            negative_count="count_if(prediction = 0)",
        )
    )
    totals = aggregate(
        user_business_stats,
        ["business_id"],
        all_count="sum(own_count)",
        all_sum="sum(own_sum)",
    )
    with_gaps = project(
        lookup_join(user_business_stats, materialize_if_large(totals), ["business_id"]),
        "*",
        gap_sum="own_sum - own_count * try_divide(all_sum - own_sum, all_count - own_count)",
        gap_count="IF(all_count > own_count, own_count, 0)",
    )
    return aggregate(
        with_gaps,
        ["user_id"],
        review_count="sum(own_count)",
        business_count="count(*)",
        negative_count="sum(negative_count)",
        compared_count="sum(gap_count)",
        mean_gap="try_divide(sum(gap_sum), sum(gap_count))",
    )


def _scored_reviews(inputs: Inputs, *required_cols: str) -> DataFrame:
    """Return scored reviews that have at least one stem and no nulls in the required columns."""
    reviews = inputs.reviews(*required_cols).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )
    return inputs.model.score(reviews).filter("stem_count > 0")
