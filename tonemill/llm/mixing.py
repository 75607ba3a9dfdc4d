"""Mix sources in target proportions using weighted fair queueing.

Each source is a queue of documents in seeded random order, repeated for a few epochs. A document's
virtual finish time is its source's cumulative word count, itself included, divided by the source's target. All
draws are range-sorted by that time and truncated at the budget. Every prefix of the result, not just the
full mix, then matches each source's proportion to within one of its documents.

Sizes are word counts; a null text has size zero. Running sums are computed over range partitions, so neither
a dominant source nor the list of sources has to fit in one task or be collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.functions.sql import literal, literals
from tonemill.llm.corpus import (
    ROW_KEY,
    join_materialized,
    select_one_row_per_key,
    materialize,
)
from tonemill.llm.words import WORD_PATTERN
from tonemill.operators.ranking import add_row_numbers, window_clause, range_partition
from tonemill.operators.relational import aggregate, lookup_join, project

# Rows with the same id and text are still distinct if their sources differ.
_SOURCE_ROW_KEY = ROW_KEY | {"source_hash": "xxhash64(string(source))"}

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_GROUP_KEY = "struct(source)"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: a budget of ``budget_share`` times the corpus word count, and up to ``max_epochs`` draws per document."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs a budget of zero or more, and at least one epoch."
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: per-row ``sizes``, per-source ``targets``, and the ``draws`` in training order.

    Plans depend only on the rows and the seed, not on row order or partitioning. Duplicate rows and
    rows with null ids are treated as ordinary documents, null is a valid source, and a document
    without words is never drawn. Documents are never truncated, regardless of length. Empty
    input gives an empty mix.
    """

    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        draw_counts = aggregate(self.draws, ["row_id"], copies="count(*)")
        joined = lookup_join(
            self.sizes.join(draw_counts, "row_id", "left"), self.targets, ["queue"]
        )
        return project(
            joined,
            "doc_id",
            "size",
            "source_size",
            "target",
            taken="size * nvl(copies, 0)",
            copies="nvl(copies, 0)",
            source="queue.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row of the measured ``docs`` per draw, with its ``epoch`` and ``mix_offset``.

        The offset is the number of words before the draw, so sorting by it gives the training order. These
        two columns overwrite existing columns with the same names; all others pass through.
        """
        keyed_draws = self.sizes.select("row_id", *_SOURCE_ROW_KEY).join(
            self.draws, "row_id", "left"
        )
        draw_counts = aggregate(
            keyed_draws,
            list(_SOURCE_ROW_KEY),
            row_count="count_if(nvl(epoch, 0) = 0)",
            copies="count(epoch)",
        )
        selected_docs = select_one_row_per_key(
            docs, materialize(draw_counts.filter("copies > 0")), _SOURCE_ROW_KEY
        )
        draws = materialize(
            project(
                keyed_draws.filter("epoch IS NOT NULL"),
                *_SOURCE_ROW_KEY,
                "epoch",
                "mix_offset",
            )
        )
        return join_materialized(selected_docs, draws, "inner", _SOURCE_ROW_KEY)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Materialize word counts for rows with ``doc_id``, ``source`` and ``text``, in the only pass over the texts."""
    sizes = project(
        docs,
        "doc_id",
        **_SOURCE_ROW_KEY,
        source="string(source)",
        size=f"bigint(nvl(regexp_count(text, {literal(WORD_PATTERN)}), 0))",
    )
    return materialize(
        project(
            sizes, "*", queue=_SOURCE_GROUP_KEY, row_id="monotonically_increasing_id()"
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = project(
        sizes.select("source").distinct(), "source", is_null="source IS NULL"
    )
    weight_expr = (
        f"array({literals(map(float, pattern))})[int(row_no % {len(pattern)})]"
    )
    return project(
        add_row_numbers(sources, [], ["is_null", "source"]),
        "source",
        weight=weight_expr,
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Schedule measured documents by the ``weight`` of each ``source``.

    Multiple weights for the same source are summed; sources without a positive weight are excluded.
    """
    targets, budget = _targets(sizes, weights, config)
    with_sort_key = project(
        sizes.filter("size > 0"),
        "queue",
        "row_id",
        "size",
        lot=f"xxhash64({config.seed}, {', '.join(_SOURCE_ROW_KEY)})",
    )
    queued = lookup_join(
        _with_cumulative_words(with_sort_key, ["queue"], ["lot", "row_id"]),
        targets,
        ["queue"],
        "inner",
    )
    draws = project(
        project(
            queued.filter("target > 0"),
            "*",
            epoch=f"explode(sequence(0, {config.max_epochs - 1}))",
        ),
        "row_id",
        "size",
        "lot",
        "epoch",
        finish="(epoch * source_size + words_so_far) / target",
    )
    within_budget = _with_cumulative_words(
        draws, [], ["finish", "lot", "row_id"]
    ).filter(f"words_so_far <= {budget}")
    return MixPlan(
        sizes,
        targets,
        project(within_budget, "row_id", "epoch", mix_offset="words_so_far - size"),
    )


def _targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each queue's ``source_size`` and ``target``, and the total word budget.

    A target is the source's weight times a common scale factor, capped at its word count over all epochs. The
    shortfall from exhausted sources is redistributed by raising the factor until no further source is exhausted.
    """
    source_weights = aggregate(
        project(weights, "weight", source="string(source)"),
        [f"{_SOURCE_GROUP_KEY} AS queue"],
        wish="sum(weight)",
    )
    sources = aggregate(sizes, ["queue"], source_size="sum(size)").join(
        source_weights, "queue", "left"
    )
    sources = materialize(
        project(
            sources,
            "queue",
            "source_size",
            weight="greatest(double(wish), 0D)",
            supply=f"{config.max_epochs} * source_size",
        )
    )
    scale, prev_exhausted_count = 0.0, None
    while True:
        is_exhausted = f"weight * {literal(scale)} > supply"
        total_words, exhausted_count, exhausted_words, remaining_weight = aggregate(
            sources,
            total="nvl(sum(source_size), 0)",
            exhausted=f"count_if({is_exhausted})",
            given=f"nvl(sum(IF({is_exhausted}, supply, 0)), 0)",
            open_weight=f"sum(IF({is_exhausted}, 0, weight))",
        ).first()
        budget = int(config.budget_share * total_words)
        if exhausted_count == prev_exhausted_count or not remaining_weight:
            target_expr = f"least(weight * {literal(scale)}, double(supply))"
            return project(sources, "queue", "source_size", target=target_expr), budget
        scale = max(scale, (budget - exhausted_words) / remaining_weight)
        prev_exhausted_count = exhausted_count


def _with_cumulative_words(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``words_so_far``, the running sum of ``size`` within each group.

    Rows are split into range partitions of similar size. Each computes a local running sum, so only the
    partition totals go through a window over the whole group.
    """
    partitioned = materialize(range_partition(df, [*group_cols, *order_cols]))
    with_partition_key = project(
        partitioned, "*", part=f"struct({', '.join([*group_cols, 'slice_no'])})"
    )
    partition_totals = aggregate(with_partition_key, ["part"], words="sum(size)")
    offset_expr = f"sum(words) {window_clause([f'part.{name}' for name in group_cols], 'part.slice_no')} - words"
    with_offsets = lookup_join(
        with_partition_key,
        materialize(project(partition_totals, "part", earlier=offset_expr)),
        ["part"],
        "inner",
    )
    return project(
        with_offsets,
        *df.columns,
        words_so_far=f"earlier + sum(size) {window_clause(['part'], ', '.join(order_cols))}",
    )
