"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import DataFrame

from tonemill.llm.corpus import materialize
from tonemill.operators.relational import aggregate, lookup_join, project
from tonemill.storage import get_write_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given (``node``, ``other``) edges.

    Roots themselves are omitted. In each iteration, every node takes its smallest neighbour as its
    parent and points to its grandparent (pointer jumping), while its other edges are reattached to the
    parents. Trees halve in height as they merge, so even a long chain converges in a few iterations. Each
    iteration is checkpointed, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = _materialize_edges(input_edges, "node", "other", has_moved="true")
    while get_write_metrics(edges)["moves"]:
        parents = aggregate(edges, ["node"], parent="min(other)")
        joined_df = lookup_join(edges, parents, ["node"], no_larger_than=edges)
        joined_df = lookup_join(
            joined_df, parents.toDF("other", "above"), ["other"], no_larger_than=edges
        )
        src_expr = "IF(other = parent, node, parent)"
        dst_expr = "nvl(above, other)"
        edges = _materialize_edges(
            joined_df,
            src_expr,
            dst_expr,
            has_moved="other <> parent OR above IS NOT NULL",
        )
    return project(edges, "node", root="other")


def _materialize_edges(
    df: DataFrame, src_expr: str, dst_expr: str, has_moved: str
) -> DataFrame:
    """Materialize deduplicated edges, larger endpoint first, and count changed edges in the ``moves`` metric."""
    endpoints = {
        "node": f"greatest({src_expr}, {dst_expr})",
        "other": f"least({src_expr}, {dst_expr})",
    }
    edges = project(df, **endpoints, has_moved=has_moved).filter("node <> other")
    return materialize(
        aggregate(edges, list(endpoints), has_moved="max(has_moved)"),
        moves="count_if(has_moved)",
    )
