"""Select and index the terms in a model's vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tonemill.functions import text
from tonemill.operators.ranking import add_row_numbers
from tonemill.operators.relational import (
    aggregate,
    columns_except,
    lookup_join,
    project,
)

MIN_TERM_COUNT = 3
MIN_TERM_LENGTH = 2


def mark_eligible(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``is_eligible``: whether the stemmed ``term`` meets the minimum length and is not a stop word."""
    stop_word_flags = project(stop_words, term="word", is_stop_word="true").distinct()
    is_eligible = f"length(term) >= {MIN_TERM_LENGTH} AND is_stop_word IS NULL"
    return project(
        lookup_join(terms, stop_word_flags, ["term"]),
        *columns_except(terms),
        is_eligible=is_eligible,
    )


def filter_eligible(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Keep rows whose ``term`` is eligible for a vocabulary, without checking its frequency."""
    return mark_eligible(terms, stop_words).filter("is_eligible").drop("is_eligible")


def learn_vocabulary(
    analysed: DataFrame,
    stop_words: DataFrame,
    groups: Sequence[str] = (),
    min_count: int = MIN_TERM_COUNT,
    max_terms: int | None = None,
) -> DataFrame:
    """Return ``term``, ``term_count`` and ``term_index`` for each group's frequent stems and bigrams.

    ``term_count`` is total occurrences, not document frequency. Indexes start at 0, ordered by descending count
    and then by code point, so they do not depend on input partitioning. ``max_terms`` caps each group's vocabulary.
    """
    terms = project(analysed, *groups, term=f"explode({text.terms('stems')})")
    counts = aggregate(terms, [*groups, "term"], term_count="count(*)")
    frequent = filter_eligible(counts.filter(f"term_count >= {min_count}"), stop_words)
    ranked = add_row_numbers(frequent, groups, ["term_count DESC", "term"])
    vocabulary = project(ranked, *groups, "term", "term_count", term_index="row_no")
    return (
        vocabulary
        if max_terms is None
        else vocabulary.filter(f"term_index < {max_terms}")
    )
