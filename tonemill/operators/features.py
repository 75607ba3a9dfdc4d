"""Feature extraction for the classifier: emoticon counts, lexicon statistics and term presence.

Inputs are *analysed* texts (see ``Language.analyse``) and lexicons with the columns
``lexicon``, ``term`` and ``score``. Each function runs one explode, one lookup join per resource
and one aggregation, so only a single narrow row per text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tonemill.functions import text
from tonemill.functions.sql import literal, literals
from tonemill.operators.relational import (
    aggregate,
    columns_except,
    fits_broadcast,
    lookup_join,
    project,
    row_count,
    salted_join,
    estimate_stored_bytes,
)
from tonemill.operators.term_table import TermTable
from tonemill.settings import ENCODE_BYTES
from tonemill.storage import checkpoint

EMOTICON_LEXICON = "emoticon"
WORD_LEXICONS = ("corpus", "translated", "curated")
TERM_BLOCK = "term"

# Terms are indexed by descending frequency, so this many leading weights cover most non-zero feature entries
# in any corpus. The limit is split equally among the models of a family.
_LEADING_WEIGHTS = 1 << 16

# Statistic name -> (aggregate function, arguments) over the matched items, in feature vector order.
EMOTICON_STATISTICS = {
    "positive_count": ("sum", "IF(score = 1, 1D, 0D)"),
    "negative_count": ("sum", "IF(score = -1, 1D, 0D)"),
}
WORD_STATISTICS = {
    "pos_count": ("sum", "IF(score >= 0, 1D, 0D)"),
    "neg_count": ("sum", "IF(score < 0, 1D, 0D)"),
    "last_score": ("sum", "IF(pos = stem_count - 1, score, 0D)"),
    "pos_sum": ("sum", "greatest(score, 0D)"),
    "neg_sum": ("sum", "least(score, 0D)"),
    "total_score": ("sum", "score"),
    "max_score": ("max", "score"),
    "last_pos_score": ("max_by", "score, IF(score >= 0, pos, NULL)"),
}


@dataclass(frozen=True)
class Statistic:
    """A numeric feature aggregated from a text's matches in one lexicon."""

    lexicon: str
    name: str
    function: str
    arguments: str

    @property
    def sql(self) -> str:
        """The SQL aggregate over a text's matches, defaulting to 0 when none apply."""
        lexicon_filter = f"FILTER (WHERE lexicon = {literal(self.lexicon)})"
        return f"coalesce({self.function}({self.arguments}) {lexicon_filter}, 0D)"


def statistics_of(lexicon: str) -> dict[str, Statistic]:
    """Return a lexicon's statistics keyed by name, in feature vector order."""
    definitions = (
        EMOTICON_STATISTICS if lexicon == EMOTICON_LEXICON else WORD_STATISTICS
    )
    return {
        name: Statistic(lexicon, name, *definition)
        for name, definition in definitions.items()
    }


@dataclass(frozen=True)
class Layout:
    """The feature vector layout: each lexicon's statistics, followed by one index per term.

    If ``term_slots`` is set, terms are hashed into that many buckets and no vocabulary is needed.
    """

    lexicons: tuple[str, ...] = (EMOTICON_LEXICON, "corpus", "translated")
    term_slots: int | None = None

    @cached_property
    def statistics(self) -> list[Statistic]:
        return [stat for name in self.lexicons for stat in statistics_of(name).values()]

    @property
    def term_offset(self) -> int:
        """The feature index of term 0."""
        return len(self.statistics)

    def block_of(self, feature_index: str) -> str:
        """Return SQL for a feature's block: its lexicon name, or 'term'."""
        return self._describe(
            feature_index, [s.lexicon for s in self.statistics], f"'{TERM_BLOCK}'"
        )

    def is_in(self, feature_index: str, blocks: Sequence[str]) -> str:
        """Return a SQL predicate for whether a feature is in one of ``blocks`` (lexicon names or 'term')."""
        indexes = [
            index
            for index, stat in enumerate(self.statistics)
            if stat.lexicon in blocks
        ]
        is_term = (
            f"{feature_index} >= {self.term_offset}"
            if TERM_BLOCK in blocks
            else "false"
        )
        return f"({is_term} OR {feature_index} IN ({literals(indexes or [-1])}))"

    def name_of(self, feature_index: str, term: str) -> str:
        """Return SQL for a feature's name: its statistic name, or its term."""
        return self._describe(feature_index, [s.name for s in self.statistics], term)

    def term_keys(self, stems: str) -> str:
        """Return SQL for a text's distinct terms, or its distinct hash bucket indexes as strings."""
        if self.term_slots:
            return f"CAST({text.term_slots(stems, self.term_slots)} AS ARRAY<STRING>)"
        return text.distinct_terms(stems)

    def _describe(self, index: str, names: list[str], otherwise: str) -> str:
        name_expr = f"array({literals(names)})[int(greatest({index}, 0))]"
        return f"IF({index} < {self.term_offset}, {name_expr}, {otherwise})"


def aggregate_lexicon_statistics(
    analysed: DataFrame,
    lexicons: DataFrame,
    lexicon_names: Sequence[str],
    /,
    **columns: str,
) -> DataFrame:
    """Return one row per text, with columns built from the ``Statistic.sql`` of the named lexicons."""
    return aggregate(
        match_lexicon_items(analysed, lexicons, lexicon_names),
        identity_columns(analysed),
        **columns,
    )


def estimate_encoding_partitions(texts: DataFrame) -> int:
    """Estimate how many partitions are needed to encode stored texts in memory, with at least one per core."""
    spark = texts.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_stored_bytes(texts) / ENCODE_BYTES.of(spark)),
    )


def encode(
    analysed: DataFrame,
    lexicons: DataFrame,
    vocabulary: DataFrame | None,
    layout: Layout = Layout(),
    groups: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Encode each text as one row with ``stem_count`` and a sparse ``features`` vector.

    The vector lists the non-zero ``feature_index`` and ``feature_value`` pairs in index order. With
    ``groups``, each text is encoded with the vocabulary rows of its own group.

    To build the vectors, a task sorts the matches of all its texts. Set ``partitions`` to limit memory per task:
    the texts are first hash-partitioned on their key columns, unless they are already partitioned that way.
    """
    terms = None if vocabulary is None else TermTable.of(vocabulary, vocabulary, groups)
    analysed = terms.prepare(analysed) if terms else analysed
    texts = (
        analysed.repartition(partitions, *identity_columns(analysed))
        if partitions
        else analysed
    )
    matches = match_lexicon_items(
        texts, lexicons, layout.lexicons, layout.term_keys("stems")
    )
    indexed = (
        terms.with_common(matches)
        if terms
        else project(matches, "*", term_index="bigint(term)")
    )
    aggregated = aggregate(
        indexed.filter(
            "nvl(pos, 0) = 0 OR score IS NOT NULL OR term_index IS NOT NULL"
        ),
        identity_columns(analysed),
        stem_count="max(stem_count)",
        statistics=f"array({', '.join(stat.sql for stat in layout.statistics)})",
        term_indexes="collect_list(term_index)",
    )
    indexes = "term_indexes"
    if terms and terms.rare is not None:
        aggregated = terms.with_rare(
            aggregated,
            explode_distinct_terms(analysed, layout),
            rare="collect_list(term_index)",
        )
        indexes = "concat(term_indexes, nvl(rare, array()))"
    feature_struct = (
        "named_struct('feature_index', bigint({}), 'feature_value', {})".format
    )
    features = f"""concat(
        filter(transform(statistics, (x, i) -> {feature_struct("i", "x")}), f -> f.feature_value <> 0),
        transform(sort_array({indexes}), i -> {feature_struct(f"{layout.term_offset} + i", "1D")}))"""
    return project(
        aggregated, *identity_columns(analysed), "stem_count", features=features
    )


def explode_features(encoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-zero feature, with ``feature_index``, ``feature_value`` and the given columns."""
    # With a plain ``inline``, Spark would add a non-empty filter that computes every vector a second time.
    return encoded.selectExpr(*passthrough_cols, "inline_outer(features)").filter(
        "feature_index IS NOT NULL"
    )


def compute_margins(
    encoded: DataFrame, weights: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with ``margin``, its dot product with the stored weights of the row's group.

    For a wide model, only the leading weights are broadcast. The remaining features use a shuffle join and
    their products are added in index order, so floating-point rounding matches that of a narrow model.
    """
    passthrough_cols = columns_except(encoded, "features")
    join_keys = [*groups, "feature_index"]
    entries = encoded.selectExpr(*passthrough_cols, "inline_outer(features)")

    def dot_product(weight_table: DataFrame) -> DataFrame:
        return aggregate(
            lookup_join(entries, weight_table, join_keys),
            passthrough_cols,
            margin="coalesce(sum(feature_value * weight), 0D)",
        )

    if row_count(weights) <= _LEADING_WEIGHTS:
        return dot_product(weights)
    model_count = weights.select(*groups).distinct().count() if groups else 1
    is_leading = f"feature_index < {_LEADING_WEIGHTS // model_count}"
    leading = project(
        dot_product(checkpoint(weights.filter(is_leading))),
        *passthrough_cols,
        feature_index="-1L",
        addend="margin",
    )
    remaining = salted_join(
        entries.filter(f"NOT {is_leading}"),
        weights.filter(f"NOT {is_leading}"),
        join_keys,
        "inner",
    )
    addends = leading.union(
        project(
            remaining,
            *passthrough_cols,
            "feature_index",
            addend="nvl(feature_value * weight, 0D)",
        )
    )
    sorted_addends = "sort_array(collect_list(struct(feature_index, addend)))"
    return aggregate(
        addends,
        passthrough_cols,
        margin=f"aggregate({sorted_addends}, 0D, (total, cell) -> total + cell.addend)",
    )


def identity_columns(analysed: DataFrame) -> list[str]:
    """Return the pass-through columns that together form an analysed text's unique key."""
    return columns_except(analysed, "stems", "emoticons")


def explode_distinct_terms(analysed: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return one row for each distinct ``term`` of each text."""
    return project(
        analysed,
        *identity_columns(analysed),
        term=f"explode({layout.term_keys('stems')})",
    )


def match_lexicon_items(
    analysed: DataFrame,
    lexicons: DataFrame,
    lexicon_names: Sequence[str],
    terms: str = "array()",
) -> DataFrame:
    """Explode each text's stems, emoticons and ``terms`` and join them to the named lexicons.

    Every text yields at least one row. A stem or emoticon gets the ``lexicon`` and ``score`` of each
    lexicon that contains it. The other rows have ``term`` set. ``pos`` is a stem's position in its text.
    """
    key_cols = identity_columns(analysed)
    emoticons = "emoticons" if EMOTICON_LEXICON in lexicon_names else "array()"
    item_arrays = project(
        analysed,
        *key_cols,
        stem_count="size(stems)",
        scorable_count=f"size(stems) + size({emoticons})",
        items=f"concat(stems, {emoticons}, {terms})",
    )
    items = project(
        item_arrays.selectExpr("*", "posexplode_outer(items) AS (pos, item)"),
        *key_cols,
        "stem_count",
        "pos",
        is_stem="pos < stem_count",
        entry="IF(pos < scorable_count, item, NULL)",
        term="IF(pos >= scorable_count, item, NULL)",
    )
    entries = project(
        lexicons.filter(f"lexicon IN ({literals(lexicon_names)})"),
        "lexicon",
        "score",
        is_stem=f"lexicon <> '{EMOTICON_LEXICON}'",
        entry="term",
    )
    return lookup_join(
        items,
        entries,
        ["entry", "is_stem"],
        no_larger_than=lexicons if fits_broadcast(lexicons) else None,
    )
