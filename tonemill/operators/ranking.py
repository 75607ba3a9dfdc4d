"""Exact ranks, medians and top-N queries that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tonemill.operators.relational import (
    aggregate,
    columns_except,
    fits_broadcast,
    coalesce_if_tiny,
    lookup_join,
    project,
)
from tonemill.storage import checkpoint


def window_clause(groups: Sequence[str], order_by: str = "") -> str:
    """Build a SQL window clause partitioned by ``groups`` and ordered by ``order_by``."""
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the window group limit within each input partition before the shuffle, so a large
    group contributes at most ``limit`` rows per partition.
    """
    ranked = project(
        df, "*", rank_no=f"row_number() {window_clause(groups, ', '.join(order_by))}"
    )
    return ranked.filter(f"rank_no <= {limit}")


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split rows into sorted range partitions of similar size; the partition ID ``slice_no`` follows sort order."""
    sort_keys = [_sort_key(key) for key in order_by]
    partitioned = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return project(partitioned, "*", slice_no="spark_partition_id()")


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 0-based ``row_no`` within each group, and ``group_size``.

    A plain window would sort each group, or the whole table, in one task. Instead, the rows are
    range-partitioned so that a large group spans many partitions, and the window runs only over their
    row counts. ``order_by`` must be unique within a group. Null keys form their own group.
    """
    partitioned = range_partition(df, [*groups, *order_by])
    checkpointed = checkpoint(
        project(partitioned, "*", place="monotonically_increasing_id()")
    )
    keyed = project(
        checkpointed, "*", piece=f"struct({', '.join([*groups, 'slice_no'])})"
    )

    partition_counts = aggregate(
        coalesce_if_tiny(keyed),
        ["piece"],
        row_count="count(*)",
        first_place="min(place)",
    )
    group_keys = [f"piece.{name}" for name in groups]
    offsets = project(
        partition_counts,
        "piece",
        shift=f"sum(row_count) {window_clause(group_keys, 'piece.slice_no')} - row_count - first_place",
        group_size=f"sum(row_count) {window_clause(group_keys)}",
    )
    if fits_broadcast(checkpointed):
        with_offsets = lookup_join(
            keyed, offsets, ["piece"], no_larger_than=checkpointed
        )
    else:
        with_offsets = lookup_join(keyed, checkpoint(offsets), ["piece"])
    return project(
        with_offsets, *columns_except(df), "place + shift AS row_no", "group_size"
    )


def exact_median(
    df: DataFrame, groups: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute each group's exact ``median``; ``id_col`` breaks ties so repeated values can span partitions."""
    numbered = add_row_numbers(
        df.selectExpr(*groups, value_col, id_col), groups, [value_col, id_col]
    )
    middle_rows = numbered.filter(
        "row_no IN ((group_size - 1) DIV 2, group_size DIV 2)"
    )
    return aggregate(middle_rows, groups, median=f"avg({value_col})")


def _sort_key(key: str) -> Column:
    expression = key.removesuffix(" DESC")
    return expr(expression) if expression == key else expr(expression).desc()
