"""Build polarity lexicons by induction from ratings, translation, and score propagation between adjacent words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tonemill.functions import polarity, text
from tonemill.functions.numbers import parse_finite_decimal, parse_strict_integer
from tonemill.operators.language import Language
from tonemill.operators.ranking import add_row_numbers
from tonemill.operators.relational import (
    aggregate,
    columns_except,
    lookup_join,
    materialize_if_large,
    project,
    with_totals,
)
from tonemill.storage import checkpoint

# Minimum number of occurrences for a term's score to be meaningful.
MIN_SUPPORT = 6

_CLASS_TOTALS = {"total_pos": "sum(n_pos)", "total_neg": "sum(n_neg)"}
_PMI_SCORE = polarity.pmi_score("n_pos", "n_neg", "total_pos", "total_neg")
_ITERATIONS_PER_CHECKPOINT = 5


def count_by_class(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key with ``label`` 1 (``n_pos``) and ``label`` 0 (``n_neg``)."""
    return aggregate(
        occurrences, keys, n_pos="count_if(label = 1)", n_neg="count_if(label = 0)"
    )


def add_class_counts(counts: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Sum partial class counts into one row per key."""
    return aggregate(counts, keys, n_pos="sum(n_pos)", n_neg="sum(n_neg)")


def word_class_counts(texts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences per class of each token (``word``) in labelled messages."""
    words = project(texts, *groups, "label", word=f"explode({text.tokens('message')})")
    return count_by_class(words, [*groups, "word"])


def stem_class_counts(
    texts: DataFrame, language: Language, groups: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences per class of each stem (``term``) in labelled messages.

    Words are counted first, so each distinct word is stemmed once regardless of its frequency.
    """
    word_counts = language.drop_stop_words(word_class_counts(texts, groups))
    return add_class_counts(language.stem_words(word_counts), [*groups, "stem AS term"])


def add_polarity_scores(counts: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Add a PMI polarity ``score``, which is null for terms below ``min_support``.

    Class totals include only terms that meet ``min_support`` and require a second scan of ``counts``,
    so it should be materialized or come directly from a shuffle that Spark can reuse.
    """
    meets_support = f"n_pos + n_neg >= {min_support}"
    counts_with_totals = with_totals(
        counts, counts.filter(meets_support), **_CLASS_TOTALS
    )
    return project(
        counts_with_totals,
        *columns_except(counts),
        score=f"IF({meets_support}, {_PMI_SCORE}, NULL)",
    )


def score_terms(
    counts: DataFrame, groups: Sequence[str] = (), min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Filter to terms that meet ``min_support`` and score them independently within each group."""
    frequent_terms = checkpoint(counts.filter(f"n_pos + n_neg >= {min_support}"))
    if not groups:
        return add_polarity_scores(frequent_terms, min_support)
    counts_with_totals = lookup_join(
        frequent_terms,
        materialize_if_large(aggregate(frequent_terms, groups, **_CLASS_TOTALS)),
        groups,
    )
    return project(counts_with_totals, *columns_except(counts), score=_PMI_SCORE)


def induce_lexicon(
    texts: DataFrame,
    language: Language,
    groups: Sequence[str] = (),
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Learn a lexicon (``term``, ``n_pos``, ``n_neg``, ``score``) from messages with a ``label``."""
    return score_terms(stem_class_counts(texts, language, groups), groups, min_support)


def align_translations(
    source_lines: DataFrame, translation_lines: DataFrame
) -> DataFrame:
    """Join a source-language lexicon to its translations by line number and validate each pair.

    Both inputs have ``file_pos`` and ``line_text``. Lines are numbered before validation, so an
    invalid line never misaligns later pairs. Only pairs with ``status`` 'ok' are valid.
    """
    lines = project(source_lines, "file_pos", "line_text", is_source="true").union(
        project(translation_lines, "file_pos", "line_text", is_source="false")
    )
    numbered = add_row_numbers(lines, ["is_source"], ["file_pos"])
    sources = project(
        numbered.filter("is_source"), line_no="row_no", source_line="line_text"
    )
    targets = project(
        numbered.filter("NOT is_source"), line_no="row_no", translated_text="line_text"
    )
    pairs = project(
        sources.join(targets, "line_no", "full"), "*", field=r"split(source_line, '\t')"
    )
    parsed = project(
        pairs,
        "line_no",
        "source_line",
        "translated_text",
        source_word="get(field, 0)",
        score=parse_finite_decimal("get(field, 1)"),
        n_pos=parse_strict_integer("get(field, 2)"),
        n_neg=parse_strict_integer("get(field, 3)"),
    )
    status = f"""CASE
        WHEN source_line IS NULL THEN 'no_source'
        WHEN translated_text IS NULL THEN 'no_translation'
        WHEN score IS NULL OR n_pos IS NULL OR n_neg IS NULL THEN 'bad_source'
        WHEN {text.is_blank("translated_text")} THEN 'blank'
        ELSE 'ok' END"""
    return project(parsed, "*", status=status)


def apply_translations(aligned: DataFrame, language: Language) -> DataFrame:
    """Assign each valid pair's score and counts to its translation, stemmed as a single word."""
    valid_pairs = project(
        aligned.filter("status = 'ok'"), "*", word=text.lower_case("translated_text")
    )
    stemmed = language.stem_words(valid_pairs)
    return stemmed.selectExpr("line_no", "stem AS term", "score", "n_pos", "n_neg")


def min_score_per_term(lexicon: DataFrame) -> DataFrame:
    """Deduplicate terms by keeping the lowest score, which comes last in a lexicon file and so takes precedence."""
    return aggregate(lexicon, ["term"], score="min(score)")


def build_neighbour_edges(analysed: DataFrame) -> DataFrame:
    """Build symmetric edges (``term``, ``neighbour``) between distinct stems; ``weight`` is their adjacency count."""
    bigrams = project(analysed, bigram=f"explode({text.ngrams('stems')})")
    bigram_counts = project(
        aggregate(bigrams, ["bigram"], weight="count(*)"),
        "weight",
        head="substring_index(bigram, ' ', 1)",
        tail="substring_index(bigram, ' ', -1)",
    )
    symmetric_edges = bigram_counts.filter("head <> tail").selectExpr(
        "stack(2, head, tail, tail, head) AS (term, neighbour)", "weight"
    )
    return aggregate(symmetric_edges, ["term", "neighbour"], weight="sum(weight)")


def propagate_scores(edges: DataFrame, seeds: DataFrame, iterations: int) -> DataFrame:
    """Propagate seed scores along the edges and return one row per non-seed term in the graph.

    Non-seed terms start at 0. Each iteration updates all of them to the weighted mean of their
    neighbours' previous scores. Seed contributions are constant, so they are summed once and the
    iterations process only the edges between non-seed terms.
    """
    seed_scores = project(seeds, neighbour="term", seed_score="score")
    edges_from_non_seeds = lookup_join(
        edges, seeds.select("term"), ["term"], "left_anti"
    )
    edges = checkpoint(lookup_join(edges_from_non_seeds, seed_scores, ["neighbour"]))
    terms = checkpoint(
        aggregate(
            edges,
            ["term"],
            neighbour_count="count(*)",
            seed_count="count(seed_score)",
            total_weight="sum(weight)",
            pull="nvl(sum(weight * seed_score), 0D)",
        )
    )
    edges_between_non_seeds = edges.filter("seed_score IS NULL")

    scores = project(terms, "*", score="pull / total_weight" if iterations else "0D")
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        previous_scores = project(scores, "score", neighbour="term")
        scored_edges = lookup_join(
            edges_between_non_seeds,
            previous_scores,
            ["neighbour"],
            no_larger_than=terms,
            salt="hash(term)",
        )
        contributions = project(scored_edges, "term", pull="weight * score")
        scores = aggregate(
            terms.unionByName(contributions, allowMissingColumns=True),
            ["term"],
            neighbour_count="max(neighbour_count)",
            seed_count="max(seed_count)",
            score="sum(pull) / max(total_weight)",
        )
    return scores.selectExpr("term", "neighbour_count", "seed_count", "score")
