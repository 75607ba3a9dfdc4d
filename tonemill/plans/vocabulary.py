"""Jobs that build a vocabulary, estimate its size and monitor vocabulary drift."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.functions.dates import month_start
from tonemill.inputs import Inputs, Source
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.operators.vocabulary import (
    MIN_TERM_COUNT,
    learn_vocabulary,
    mark_eligible,
)
from tonemill.storage import checkpoint, resolve_output_folder, write_table

MIN_COUNT_CUTOFFS = (1, 2, 3, 5, 10, 20, 50, 100)

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# Merge sketches per shard first, so that no single task receives a sketch from every input partition.
_SKETCH_SHARD = "spark_partition_id() DIV 256 AS shard_no"


def build_vocabulary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_count: int = MIN_TERM_COUNT,
    max_terms: int | None = None,
) -> DataFrame:
    """Count, prune and index the stems and bigrams of the training texts.

    Writes the ``vocabulary`` table and returns it reloaded. ``max_terms`` keeps only the most frequent terms.
    """
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.rated_texts("train"))
    vocabulary = learn_vocabulary(
        analysed, inputs.stop_words, min_count=min_count, max_terms=max_terms
    )
    return write_table(vocabulary, f"{resolve_output_folder(spark, output)}/vocabulary")


def term_presence_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Encode all rated texts as binary bags of terms over the training vocabulary."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.rated_texts())
    stems = checkpoint(analysed.selectExpr("example_id", "dataset", "stems"))
    vocabulary = checkpoint(
        learn_vocabulary(stems.filter("dataset = 'train'"), inputs.stop_words)
    )
    terms = project(
        stems, "example_id", "dataset", term=f"explode({text.distinct_terms('stems')})"
    )
    matched_terms = lookup_join(terms, vocabulary, ["term"], "inner")
    return matched_terms.selectExpr("example_id", "term", "dataset", "term_index")


def vocabulary_cutoff_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute vocabulary size and test set coverage for several minimum term counts."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.rated_texts("train", "test"))
    counts = aggregate(
        project(analysed, "dataset", term=f"explode({text.terms('stems')})"),
        ["term"],
        train_count="count_if(dataset = 'train')",
        test_count="count_if(dataset = 'test')",
    )
    cutoff_cases = " ".join(
        f"WHEN train_count >= {cutoff} THEN {cutoff}"
        for cutoff in reversed(MIN_COUNT_CUTOFFS)
    )
    terms = project(
        mark_eligible(counts, inputs.stop_words),
        "term",
        "test_count",
        min_count=f"CASE WHEN NOT is_eligible THEN 0 {cutoff_cases} ELSE 0 END",
    )

    # Count each term once, at the highest cutoff it meets; cumulative sums add it to the lower cutoffs.
    all_cutoffs = spark.sql(f"SELECT NULL, 0, explode(array{MIN_COUNT_CUTOFFS})")
    cutoff_counts = aggregate(
        terms.union(all_cutoffs),
        ["min_count"],
        terms="count(term)",
        bigrams=f"count_if({text.gram_size('term')} = 2)",
        covered="sum(test_count)",
    )
    cumulative_window = "OVER (ORDER BY min_count DESC)"
    curve = project(
        cutoff_counts,
        "min_count",
        vocabulary_size=f"sum(terms) {cumulative_window}",
        bigram_terms=f"sum(bigrams) {cumulative_window}",
        covered_count=f"sum(covered) {cumulative_window}",
        coverage=f"try_divide(sum(covered) {cumulative_window}, sum(covered) OVER ())",
    )
    return curve.filter("min_count > 0")


def vocabulary_drift_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count out-of-vocabulary terms per month, to help decide when to retrain the model."""
    inputs = Inputs(spark, source)
    known_terms = project(inputs.vocabulary, "term", is_known="true")
    terms = lookup_join(_terms_by_month(inputs), known_terms, ["term"])
    count_exprs = {
        "review_count": "count_if(nvl(term_pos, 0) = 0)",
        "stem_count": "count_if(gram_size = 1)",
        "unknown_stem_count": "count_if(gram_size = 1 AND is_known IS NULL)",
        "bigram_count": "count_if(gram_size = 2)",
        "unknown_bigram_count": "count_if(gram_size = 2 AND is_known IS NULL)",
    }
    unknown_stem = "IF(gram_size = 1 AND is_known IS NULL, term, NULL) AS unknown_stem"
    counts = checkpoint(aggregate(terms, ["month_start", unknown_stem], **count_exprs))

    monthly_counts = aggregate(
        counts, ["month_start"], **{name: f"sum({name})" for name in count_exprs}
    )
    first_seen = aggregate(counts, ["unknown_stem"], month_start="min(month_start)")
    new_stem_counts = aggregate(
        first_seen, ["month_start"], new_stem_count="count(unknown_stem)"
    )
    return monthly_counts.join(new_stem_counts, "month_start", "left").fillna(
        0, ["new_stem_count"]
    )


def approx_distinct_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of stems and bigrams, for vocabulary sizing.

    Only mergeable sketches are shuffled, never the terms.
    """
    terms = _terms_by_month(Inputs(spark, source)).filter("term IS NOT NULL")
    shard_sketches = aggregate(
        terms,
        ["month_start", "gram_size", _SKETCH_SHARD],
        occurrences="count(*)",
        sketch=f"hll_sketch_agg(term, {_REGISTER_BITS})",
    )
    sketches = aggregate(
        shard_sketches,
        ["month_start", "gram_size"],
        occurrences="sum(occurrences)",
        sketch="hll_union_agg(sketch)",
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY gram_size ORDER BY month_start)"
    )
    return project(
        sketches,
        "month_start",
        "gram_size",
        "occurrences",
        distinct_terms="hll_sketch_estimate(sketch)",
        cumulative_terms=f"hll_sketch_estimate({cumulative_sketch})",
    )


def approx_frequent_terms(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find the terms with a relative frequency of at least ``1 / one_in`` in either class.

    A frequent-items sketch with ``16 * one_in`` counters has an error below 25% of that threshold.
    Filtering at 75% of the threshold therefore returns every frequent term, and no term below
    half the threshold.
    """
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.polar_reviews())
    num_counters = 16 * one_in
    shard_sketches = aggregate(
        project(analysed, "label", term=f"explode({text.terms('stems')})"),
        ["label", _SKETCH_SHARD],
        total_count="count(*)",
        sketch=f"approx_top_k_accumulate(term, {num_counters})",
    )
    sketches = aggregate(
        shard_sketches,
        ["label"],
        total_count="sum(total_count)",
        leaders=f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})",
    )
    top_terms = sketches.selectExpr(
        "label", "inline(leaders) AS (term, approx_count)", "total_count"
    )
    return top_terms.filter(f"approx_count >= 0.75D * total_count / {one_in}")


def _terms_by_month(inputs: Inputs) -> DataFrame:
    """Return one row per term occurrence in dated reviews; a review without terms gets one null-term row."""
    dated_reviews = inputs.reviews(f"{month_start('posted_at')} AS month_start").filter(
        "month_start IS NOT NULL"
    )
    terms = inputs.language.analyse(dated_reviews).selectExpr(
        "month_start", f"posexplode_outer({text.terms('stems')}) AS (term_pos, term)"
    )
    return project(terms, "*", gram_size=text.gram_size("term"))
