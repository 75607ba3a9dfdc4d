"""A bag-of-words Naive Bayes baseline, fitted from counts alone."""

from pyspark.sql import DataFrame

from tonemill.functions import text
from tonemill.functions.numbers import round_score
from tonemill.operators.relational import (
    aggregate,
    columns_except,
    lookup_join,
    project,
    with_totals,
)
from tonemill.operators.vocabulary import MIN_TERM_COUNT, filter_eligible
from tonemill.storage import checkpoint


def naive_bayes(
    training: DataFrame, test: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Fit on ``training`` and return ``log_odds`` and ``prediction`` for each preprocessed test example.

    Likelihoods use each vocabulary term's document frequency per class, with add-one smoothing.
    The model stays in a distributed table of terms, so its size is not limited by any machine's memory.
    """
    doc_counts = checkpoint(_smoothed_document_counts(training, stop_words))
    key_cols = columns_except(test, "stems", "emoticons")
    terms = project(
        test, *key_cols, term=f"explode_outer({text.distinct_terms('stems')})"
    )
    scored_terms = lookup_join(
        terms,
        _term_log_likelihood_ratios(doc_counts),
        ["term"],
        no_larger_than=doc_counts,
    )
    doc_scores = aggregate(scored_terms, key_cols, evidence="nvl(sum(evidence), 0D)")
    prior = "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 1))"
    log_odds = project(
        with_totals(doc_scores, training, prior=prior),
        *key_cols,
        log_odds="prior + evidence",
    )
    return project(log_odds, "*", prediction=f"int({round_score('log_odds')} > 0)")


def _smoothed_document_counts(training: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the ``positives`` and ``negatives`` that contain each vocabulary term, with add-one smoothing."""
    occurrences = project(
        training, "label", terms=f"sort_array({text.terms('stems')})"
    ).selectExpr(
        "label", f"inline({text.flag_first_occurrences('terms')}) AS (term, is_first)"
    )
    counts = aggregate(
        occurrences,
        ["term"],
        term_count="count(*)",
        positives="count_if(is_first AND label = 1) + 1",
        negatives="count_if(is_first AND label = 0) + 1",
    )
    return filter_eligible(counts.filter(f"term_count >= {MIN_TERM_COUNT}"), stop_words)


def _term_log_likelihood_ratios(doc_counts: DataFrame) -> DataFrame:
    """Compute each term's log-likelihood ratio of the positive class to the negative class."""
    counts_with_totals = with_totals(
        doc_counts,
        doc_counts,
        all_positives="sum(positives)",
        all_negatives="sum(negatives)",
    )
    return project(
        counts_with_totals,
        "term",
        evidence="ln(positives / all_positives) - ln(negatives / all_negatives)",
    )
