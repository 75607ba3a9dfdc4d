"""Join the terms of a large corpus to a vocabulary of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.operators.relational import (
    aggregate,
    columns_except,
    lookup_join,
    salted_join,
    in_memory_bytes,
)
from tonemill.settings import BROADCAST_BYTES
from tonemill.storage import checkpoint


@dataclass(frozen=True)
class TermTable:
    """Term lookup table, split into a broadcast ``common`` part and an optional ``rare`` part.

    A vocabulary grows with the corpus, but a small fraction of its terms account for most occurrences. Those
    use a broadcast join. Only the remaining occurrences are shuffled to join with the rare terms.
    """

    key: Sequence[str]
    common: DataFrame
    rare: DataFrame | None
    common_size_bound: DataFrame

    @staticmethod
    def of(
        terms: DataFrame, no_larger_than: DataFrame, groups: Sequence[str] = ()
    ) -> "TermTable":
        """Build a lookup table from ``term``, ``term_count`` and value columns.

        ``no_larger_than`` is a stored table that bounds the size of ``terms``.
        """
        join_keys = [*groups, "term"]
        lookup_cols = columns_except(terms, "term_count")
        limit = BROADCAST_BYTES.of(terms.sparkSession)
        size = in_memory_bytes(no_larger_than)
        if size <= limit:
            return TermTable(
                join_keys, terms.selectExpr(*lookup_cols), None, no_larger_than
            )
        rare_fraction = 1 - limit / (2 * size)
        threshold = (
            aggregate(
                terms, cut=f"nvl(percentile_approx(term_count, {rare_fraction}D), 0)"
            )
            .first()
            .cut
        )
        common = checkpoint(
            terms.filter(f"term_count > {threshold}").selectExpr(*lookup_cols)
        )
        rare = checkpoint(
            terms.filter(f"term_count <= {threshold}").selectExpr(*lookup_cols)
        )
        return TermTable(join_keys, common, rare, common)

    def pinned(self) -> "TermTable":
        """Return a checkpointed table. A split table is already checkpointed and is returned as is."""
        if self.rare is not None:
            return self
        common = checkpoint(self.common)
        return TermTable(self.key, common, None, common)

    def prepare(self, analysed: DataFrame) -> DataFrame:
        """Checkpoint the texts if rare terms require a second pass, to avoid stemming them twice."""
        return analysed if self.rare is None else checkpoint(analysed)

    def with_common(self, rows: DataFrame) -> DataFrame:
        """Left-join rows with a ``term`` column to the values of the common terms."""
        return lookup_join(
            rows, self.common, self.key, no_larger_than=self.common_size_bound
        )

    def with_rare(
        self, texts: DataFrame, terms: DataFrame, /, **aggregations: str
    ) -> DataFrame:
        """Add aggregates over the values of each text's rare terms; null for a text without any.

        ``terms`` holds every ``term`` of the texts, along with the texts' key columns.
        """
        text_key = f"struct({', '.join(columns_except(terms, 'term'))}) AS text_key"
        # An anti join reads fewer columns than the main lookup, so it could not reuse that broadcast.
        is_unmatched = " AND ".join(
            f"{column} IS NULL" for column in columns_except(self.common, *self.key)
        )
        unmatched = (
            self.with_common(terms)
            .filter(is_unmatched)
            .selectExpr(*self.key, *columns_except(terms, *self.key))
        )
        rare_matches = salted_join(
            unmatched, self.rare, self.key, "inner", in_one_plan=True
        )
        # Without the hint, Spark would auto-broadcast one row per text if the rows compress well.
        aggregated = aggregate(rare_matches, [text_key], **aggregations).hint("merge")
        return (
            texts.selectExpr("*", text_key)
            .join(aggregated, "text_key", "left")
            .drop("text_key")
        )
