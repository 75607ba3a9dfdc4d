"""Loading, inducing and updating polarity lexicons."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import text
from tonemill.functions.numbers import round_score
from tonemill.inputs import Inputs, Source
from tonemill.operators import lexicon
from tonemill.operators.ranking import top_n_per_group
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.sources import resources
from tonemill.sources.incremental import UpsertTable
from tonemill.storage import checkpoint, resolve_output_folder, write_table


def load_lexicons(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the word and emoticon lexicons, keeping the score from each term's last valid line.

    Writes ``quarantine``, a table of the invalid lines.
    """
    lines = Inputs(spark, source).lexicon_lines
    reason = r"IF(contains(line_text, '\t'), 'bad_score', 'no_score')"
    invalid = project(
        lines.filter("score IS NULL"), "lexicon", "line_no", "line_text", reason=reason
    )
    write_table(invalid, f"{resolve_output_folder(spark, output)}/quarantine")
    return resources.latest_valid_scores(lines)


def induce_polarity_lexicon(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_support: int = lexicon.MIN_SUPPORT,
) -> DataFrame:
    """Learn a polarity score for each stem from the ratings of the training texts.

    Writes ``lexicon`` (tab-separated term and score, highest score first).
    """
    inputs = Inputs(spark, source)
    training_texts = inputs.rated_texts("train")
    induced = lexicon.induce_lexicon(
        training_texts, inputs.language, min_support=min_support
    )
    resources.write_lexicon(
        induced.select("term", "score"),
        f"{resolve_output_folder(spark, output)}/lexicon",
    )
    return induced


def top_polar_words(
    spark: SparkSession, source: Source, *, per_side: int = 100
) -> DataFrame:
    """Return the top positive and negative words by polarity score. Requires no language resources."""
    words = lexicon.add_polarity_scores(
        lexicon.word_class_counts(Inputs(spark, source).polar_reviews())
    )
    polar_words = words.filter(f"{round_score('score')} <> 0")
    labelled = project(polar_words, "*", side="IF(score > 0, 'positive', 'negative')")
    order_by = [f"abs({round_score('score')}) DESC", "n_pos + n_neg DESC", "word"]
    top_words = top_n_per_group(labelled, ["side"], order_by, per_side)
    return top_words.selectExpr("side", "rank_no", "word", "n_pos", "n_neg", "score")


def bigram_polarity_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Return each bigram's polarity score along with the unigram scores of its two stems."""
    inputs = Inputs(spark, source)
    analysed = inputs.language.analyse(inputs.polar_reviews())
    terms = project(analysed, "label", term=f"explode({text.terms('stems')})")
    counts = project(
        lexicon.count_by_class(terms, ["term"]), "*", gram_size=text.gram_size("term")
    )
    scored = checkpoint(lexicon.score_terms(counts, ["gram_size"]))

    bigrams = project(
        scored.filter("gram_size = 2"),
        "*",
        first_stem="substring_index(term, ' ', 1)",
        second_stem="substring_index(term, ' ', -1)",
    )
    unigrams = scored.filter("gram_size = 1")
    for position in ("first", "second"):
        stem_scores = unigrams.selectExpr(
            f"term AS {position}_stem", f"score AS {position}_score"
        )
        bigrams = lookup_join(bigrams, stem_scores, [f"{position}_stem"])
    return bigrams.selectExpr(
        "term", "n_pos", "n_neg", "score", "first_score", "second_score"
    )


def category_polarity_lexicons(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Induce one lexicon per business category, since a word's polarity can vary by category.

    Writes ``lexicons``, a table partitioned by category.
    """
    inputs = Inputs(spark, source)
    induced = lexicon.induce_lexicon(
        inputs.categorised_reviews(), inputs.language, ["category"]
    )
    return write_table(
        induced, f"{resolve_output_folder(spark, output)}/lexicons", ["category"]
    )


def merge_lexicon_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update the induced lexicon with a batch of reviews, without reprocessing older texts.

    Maintains ``class_counts``, an incremental table of all stems, initialised from the training texts.
    Batches are identified by content: replaying the latest is a no-op, and an older one is rejected.
    """
    inputs = Inputs(spark, source)
    counts_table = class_count_table(
        spark, f"{resolve_output_folder(spark, output)}/class_counts"
    )
    if counts_table.is_empty():
        counts_table.apply(
            0, lexicon.stem_class_counts(inputs.rated_texts("train"), inputs.language)
        )
    batch_no = counts_table.number_for(inputs.table("reviews"), may_recur=False)
    counts_table.apply(
        batch_no, lexicon.stem_class_counts(inputs.polar_reviews(), inputs.language)
    )

    previous_counts = project(
        counts_table.read(before=batch_no), "term", old_count="n_pos + n_neg"
    )
    merged = lexicon.add_polarity_scores(counts_table.read()).filter(
        "score IS NOT NULL"
    )
    return project(
        merged.join(previous_counts, "term", "left"),
        *merged.columns,
        added_count="n_pos + n_neg - nvl(old_count, 0)",
        is_new=f"nvl(old_count, 0) < {lexicon.MIN_SUPPORT}",
    )


def refresh_corpus_lexicon(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert newly induced scores into the current corpus lexicon and report the changes.

    Maintains ``corpus_lexicon``, an incremental table initialised from the 'corpus' lexicon. Each
    refresh builds on the previous one; replaying the latest is a no-op.
    """
    inputs = Inputs(spark, source)
    lexicon_table = UpsertTable(
        spark,
        f"{resolve_output_folder(spark, output)}/corpus_lexicon",
        "term STRING, score DOUBLE, version INT",
        lambda df: aggregate(
            df, ["term"], score="max_by(score, version)", version="max(version)"
        ),
    )
    if lexicon_table.is_empty():
        current_lexicon = inputs.lexicons.filter("lexicon = 'corpus'")
        lexicon_table.apply(0, project(current_lexicon, "term", "score", version="0"))
    induced = checkpoint(
        lexicon.induce_lexicon(inputs.rated_texts("train"), inputs.language)
    )
    batch_no = lexicon_table.number_for(induced.drop("score"), may_recur=True)
    lexicon_table.apply(
        batch_no, project(induced, "term", "score", version=str(batch_no))
    )

    previous_scores = project(
        lexicon_table.read(before=batch_no), "term", old_score="score"
    )
    return project(
        lexicon_table.read().join(previous_scores, "term", "left"),
        "term",
        status=f"IF(version < {batch_no}, 'kept', IF(old_score IS NULL, 'inserted', 'updated'))",
        score="score",
        old_score="old_score",
        sign_flipped=f"nvl(({round_score('score')} < 0) <> ({round_score('old_score')} < 0), false)",
    )


def propagate_lexicon_scores(
    spark: SparkSession, source: Source, *, iterations: int = 10
) -> DataFrame:
    """Extend the corpus lexicon to unscored stems by propagating scores between neighbouring stems."""
    inputs = Inputs(spark, source)
    edges = lexicon.build_neighbour_edges(inputs.language.analyse(inputs.reviews()))
    return lexicon.propagate_scores(
        edges, inputs.lexicons.filter("lexicon = 'corpus'"), iterations
    )


def class_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that accumulates per-class stem counts across batches, including rare stems."""
    return UpsertTable(
        spark, path, "term STRING, n_pos BIGINT, n_neg BIGINT", lexicon.add_class_counts
    )
