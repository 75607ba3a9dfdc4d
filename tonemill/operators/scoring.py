"""Score texts with a linear model without materializing feature vectors."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tonemill.functions import polarity
from tonemill.functions.sql import literal
from tonemill.operators.features import (
    Layout,
    Statistic,
    identity_columns,
    explode_distinct_terms,
    match_lexicon_items,
)
from tonemill.operators.language import Language
from tonemill.operators.relational import aggregate, project, prevent_broadcast
from tonemill.operators.term_table import TermTable
from tonemill.session import run_concurrently
from tonemill.storage import checkpoint


def weights_by_term(
    vocabulary: DataFrame | None, weights: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return ``term``, ``term_count`` and ``weight`` per weighted term, or per hash slot without a vocabulary."""
    by_index = project(
        weights, "weight", term_index=f"feature_index - {layout.term_offset}"
    )
    if vocabulary is None:
        return project(
            by_index.filter("term_index >= 0"),
            "weight",
            term="string(term_index)",
            term_count="0",
        )
    return (
        prevent_broadcast(vocabulary)
        .join(by_index, "term_index")
        .selectExpr("term", "term_count", "weight")
    )


@dataclass(frozen=True)
class Scorer:
    """Linear scorer that inlines the few statistic weights as literals and joins term weights from a lookup table."""

    language: Language
    lexicons: DataFrame
    layout: Layout
    statistic_weights: Sequence[float]
    term_weights: TermTable

    def score(self, texts: DataFrame, **extra_stats: Statistic) -> DataFrame:
        """Replace ``message`` with ``stem_count``, ``margin`` and ``prediction``; no row is dropped.

        The other columns must form a unique key. ``extra_stats`` adds lexicon statistics that
        are computed in the same pass.
        """
        return self.score_analysed(self.language.analyse(texts), **extra_stats)

    def score_analysed(
        self, analysed: DataFrame, **extra_stats: Statistic
    ) -> DataFrame:
        """Score texts whose stems and emoticons are already extracted. See ``score``."""
        lexicon_names = sorted(
            {*self.layout.lexicons, *(stat.lexicon for stat in extra_stats.values())}
        )
        analysed = self.term_weights.prepare(analysed)
        items = match_lexicon_items(
            analysed, self.lexicons, lexicon_names, self.layout.term_keys("stems")
        )
        margins = aggregate(
            self.term_weights.with_common(items),
            identity_columns(analysed),
            stem_count="max(stem_count)",
            margin=self._margin(),
            **{name: stat.sql for name, stat in extra_stats.items()},
        )
        if self.term_weights.rare is not None:
            terms = explode_distinct_terms(analysed, self.layout)
            with_rare_weights = self.term_weights.with_rare(
                margins, terms, rare="sum(weight)"
            )
            margins = with_rare_weights.withColumn(
                "margin", expr("margin + nvl(rare, 0D)")
            ).drop("rare")
        return project(margins, "*", prediction=polarity.prediction())

    def pinned(self) -> "Scorer":
        """Return a scorer with checkpointed lookup tables for reuse across streaming micro-batches."""
        lexicons, terms = run_concurrently(
            self.lexicons.sparkSession,
            partial(checkpoint, self.lexicons),
            self.term_weights.pinned,
        )
        return replace(self, lexicons=lexicons, term_weights=terms)

    def _margin(self) -> str:
        """Return the SQL aggregate that computes the margin from a text's items.

        The margin is linear, so the terms and all sum statistics combine into one weighted sum. That
        keeps the row shuffled for each text small.
        """
        addends, non_sum_exprs = defaultdict(list), []
        for stat, weight in zip(
            self.layout.statistics, self.statistic_weights, strict=True
        ):
            if stat.function == "sum":
                addends[stat.lexicon].append(f"{literal(weight)} * {stat.arguments}")
            else:
                non_sum_exprs.append(f"{literal(weight)} * {stat.sql}")
        cases = [
            f"WHEN lexicon = {literal(name)} THEN {' + '.join(addends[name])}"
            for name in addends
        ]
        weighted_sum = f"coalesce(sum(CASE WHEN lexicon IS NULL THEN weight {' '.join(cases)} END), 0D)"
        return " + ".join([weighted_sum, *non_sum_exprs])
