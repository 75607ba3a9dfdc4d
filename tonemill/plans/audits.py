"""Audit the language resources against review texts and ratings."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import polarity, text
from tonemill.functions.numbers import round_score
from tonemill.functions.sql import literal, struct
from tonemill.inputs import Inputs, Source
from tonemill.operators import lexicon
from tonemill.operators.features import EMOTICON_LEXICON, WORD_LEXICONS
from tonemill.operators.relational import (
    aggregate,
    literal_dataframe,
    lookup_join,
    aliased_columns,
    project,
)
from tonemill.session import run_concurrently
from tonemill.storage import checkpoint


def lexicon_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of the review corpus each word lexicon can score."""
    inputs = Inputs(spark, source)
    flags = {f"in_{name}": f"max(int(lexicon = '{name}'))" for name in WORD_LEXICONS}
    lexicon_terms = aggregate(inputs.lexicons, ["term"], **flags)
    analysed = inputs.language.analyse(inputs.reviews())
    stems = lookup_join(
        project(analysed, "review_id", term="explode_outer(stems)"),
        lexicon_terms,
        ["term"],
    )

    # Two grouping sets count matches per review and per term in a single pass over the stems.
    match_exprs = {f"hits_{name}": f"count_if(in_{name} = 1)" for name in WORD_LEXICONS}
    grouped = stems.groupingSets([["review_id"], ["term"]], "review_id", "term")
    match_counts = grouped.agg(
        *aliased_columns(stem_count="count(term)", **match_exprs)
    )
    per_review = "FILTER (WHERE review_id IS NOT NULL)"
    metrics = [
        struct(
            lexicon=literal(name),
            term_count=f"count_if(in_{name} = 1)",
            used_term_count=f"count_if(review_id IS NULL AND hits_{name} > 0)",
            matched_count=f"nvl(sum(hits_{name}) {per_review}, 0)",
            covered_review_count=f"count_if(hits_{name} > 0 AND review_id IS NOT NULL)",
            coverage=f"try_divide(sum(hits_{name}) {per_review}, sum(stem_count) {per_review})",
        )
        for name in WORD_LEXICONS
    ]
    combined = match_counts.unionByName(lexicon_terms, allowMissingColumns=True)
    return aggregate(combined, figures=f"array({', '.join(metrics)})").selectExpr(
        "inline(figures)"
    )


def lexicon_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare existing and newly translated lexicons with polarity scores induced from ratings."""
    inputs = Inputs(spark, source)
    pairs, induced = run_concurrently(
        spark,
        inputs.translation_pairs,
        lambda: lexicon.induce_lexicon(inputs.rated_texts("train"), inputs.language),
    )
    translated = lexicon.apply_translations(pairs, inputs.language)
    new_lexicon = project(
        lexicon.min_score_per_term(translated), "*", lexicon="'new_translation'"
    )
    shared_terms = inputs.lexicons.unionByName(new_lexicon).join(
        project(induced, "term", observed=round_score("score")), "term"
    )
    both_have_variance = "min(score) < max(score) AND min(observed) < max(observed)"
    pearson = "try_divide(covar_pop(score, observed), stddev_pop(score) * stddev_pop(observed))"
    agreement = aggregate(
        shared_terms,
        ["lexicon"],
        shared_count="count(*)",
        same_sign_count="count_if((score < 0) = (observed < 0))",
        correlation=f"IF({both_have_variance}, {pearson}, NULL)",
    )
    lexicon_names = [(name,) for name in (*WORD_LEXICONS, "new_translation")]
    report = literal_dataframe(spark, lexicon_names, "lexicon STRING").join(
        agreement, "lexicon", "left"
    )
    return report.fillna(0, ["shared_count", "same_sign_count"])


def emoticon_rating_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each emoticon's lexicon score with its reviews' ratings, including emoticons not in the lexicon."""
    inputs = Inputs(spark, source)
    extracted = project(
        inputs.table("reviews"),
        "rating",
        found=f"sort_array({text.emoticons('message')})",
    )
    occurrences = extracted.selectExpr(
        "rating", f"inline({text.flag_first_occurrences('found')}) AS (term, is_first)"
    )
    profile = aggregate(
        project(
            occurrences,
            "*",
            label=f"IF({polarity.is_polar()}, {polarity.label()}, NULL)",
        ),
        ["term AS emoticon"],
        occurrences="count(*)",
        n_pos="count_if(label = 1)",
        n_neg="count_if(label = 0)",
        review_count="count_if(is_first)",
        mean_rating="avg(rating) FILTER (WHERE is_first AND rating >= 1 AND rating <= 5)",
    )
    emoticon_scores = inputs.lexicons.filter(f"lexicon = '{EMOTICON_LEXICON}'")
    return lookup_join(
        profile,
        project(emoticon_scores, emoticon="term", listed_score="score"),
        ["emoticon"],
    )


def stop_word_polarity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Score stop words by polarity to find those, such as negations, whose removal loses sentiment."""
    inputs = Inputs(spark, source)
    scored = lexicon.add_polarity_scores(
        checkpoint(lexicon.word_class_counts(inputs.polar_reviews()))
    )
    stop_words = project(inputs.stop_words, word=text.lower_case("word")).distinct()
    return stop_words.join(scored, "word", "left").fillna(0, ["n_pos", "n_neg"])


def polarity_reversing_words(spark: SparkSession, source: Source) -> DataFrame:
    """Find words, such as negations, that reverse the polarity of the following opinion word.

    The classifier misses this effect if the word is a stop word. For each word, ``occurrences`` counts
    how often it directly precedes a stem with an absolute corpus score of at least 1, and
    ``contrary_count`` counts how often the review's rating then has the opposite polarity to that score.
    """
    inputs = Inputs(spark, source)
    tokenized = project(inputs.polar_reviews(), "label", tokens=text.tokens("message"))
    bigrams = project(tokenized, "label", pair=f"explode({text.ngrams('tokens')})")
    bigram_counts = project(
        lexicon.count_by_class(bigrams, ["pair"]),
        "n_pos",
        "n_neg",
        leader="substring_index(pair, ' ', 1)",
        word="substring_index(pair, ' ', -1)",
    )
    opinion_terms = project(
        inputs.lexicons.filter("lexicon = 'corpus' AND abs(score) >= 1"),
        "score",
        stem="term",
    )
    reversal_count = "sum(IF(score > 0, n_neg, n_pos))"
    preceding_words = aggregate(
        lookup_join(
            inputs.language.stem_words(bigram_counts), opinion_terms, ["stem"], "inner"
        ),
        ["leader AS word"],
        occurrences="sum(n_pos + n_neg)",
        contrary_count=reversal_count,
        contrary_share=f"{reversal_count} / sum(n_pos + n_neg)",
    )
    frequent_words = preceding_words.filter(f"occurrences >= {lexicon.MIN_SUPPORT}")
    return inputs.language.mark_stop_words(frequent_words)
