"""Compute exact connected components of a Jaccard graph from blocking keys, without enumerating all pairs.

Two sets are candidates if they share a key: a prefix shingle or a MinHash band. Sets with the same
size and keys form a group; pairs are filtered at the group level and only then expanded to members.

A class of thousands of near-duplicates has millions of edges, but few are needed to connect it. The first
pass therefore compares each set with one hub set for each of its keys. The second pass checks every
candidate pair that is still in different components. No edge that could change a component is
skipped, and the number of candidates per key is not capped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.llm.components import connected_components
from tonemill.llm.corpus import materialize
from tonemill.llm.words import SKETCH_LONGS
from tonemill.operators.relational import aggregate, lookup_join, project, row_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when the Jaccard similarity of their word shingles is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage lies between 1 and 100."
            )

    def is_reached_by(self, overlap: str) -> str:
        """Return a SQL predicate for whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
        return f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * (size + other_size)"


def link_sets(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_id`` and ``root``, the smallest set id in its component, for each non-root set.

    Both inputs must be materialized. ``sets`` has ``set_id``, ``shingles`` and ``sketch``. ``members`` has
    ``set_id``, ``size``, ``group_id`` and ``keys``: structs of a ``key`` and its ``reach``, the maximum
    possible overlap if this is the first key that two sets share.
    """
    initial_components = connected_components(
        _verified(_pair_with_group_leaders(members, similarity), sets, similarity)
    )
    labelled_members = project(
        lookup_join(members, initial_components.toDF("set_id", "root"), ["set_id"]),
        *members.columns,
        node="nvl(root, set_id)",
    )
    cross_component_keys = materialize(_find_cross_component_keys(labelled_members))
    if not row_count(cross_component_keys):
        return initial_components.toDF("set_id", "root")

    pairs = _find_cross_component_pairs(
        labelled_members, cross_component_keys, sets, similarity
    )
    merged_components = connected_components(_verified(pairs, sets, similarity))
    relabelled = project(
        lookup_join(
            initial_components, merged_components.toDF("root", "above"), ["root"]
        ),
        "node",
        root="nvl(above, root)",
    )
    return materialize(relabelled.union(merged_components).toDF("set_id", "root"))


def _pair_with_group_leaders(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with its own group's leader and with the leader of the hub group for each of its keys."""
    groups = aggregate(members, ["group_id", "size", "keys"], leader="min(set_id)")
    postings = groups.selectExpr(
        "group_id", "leader", "size", "size(keys) AS key_count", "inline(keys)"
    )
    # The hub is the group with the fewest unique shingles, then the most keys, as it resembles most of the others.
    hubs = aggregate(
        postings,
        ["key"],
        hub="min(struct(size - reach, -key_count, leader, size, reach))",
        holders="count(*)",
    )
    hubs = project(
        hubs.filter("holders > 1"),
        "key",
        other_set_id="hub.leader",
        other_size="hub.size",
        other_reach="hub.reach",
    )
    hub_candidates = postings.join(materialize(hubs), "key").filter(
        similarity.is_reached_by("least(reach, other_reach)")
    )
    candidate_leaders = (
        hub_candidates.select("group_id", "other_set_id")
        .union(groups.select("group_id", "leader"))
        .distinct()
    )
    pairs = members.join(candidate_leaders, "group_id").filter("set_id <> other_set_id")
    return project(pairs, "set_id", "other_set_id", node="set_id", other="other_set_id")


def _find_cross_component_keys(labelled_members: DataFrame) -> DataFrame:
    """Return the keys that occur in multiple components, each with the component where it is most frequent."""
    set_counts = aggregate(
        labelled_members.selectExpr("explode(keys.key) AS key", "node"),
        ["key", "node"],
        sets="count(*)",
    )
    keys = aggregate(
        set_counts, ["key"], main_node="max_by(node, sets)", nodes="count(*)"
    )
    return keys.filter("nodes > 1").drop("nodes")


def _find_cross_component_pairs(
    labelled_members: DataFrame,
    cross_component_keys: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return all cross-component pairs that share a key and pass the size, position and sketch filters.

    A cell is the subset of a group within one component. Cells in a key's main component are never
    paired with each other, so the cost of a very large class depends on the number of cells outside it.
    """
    postings = lookup_join(
        labelled_members.selectExpr("set_id", "explode(keys.key) AS key"),
        cross_component_keys,
        ["key"],
        "left_semi",
    )
    candidates = labelled_members.join(postings, "set_id", "left_semi").join(
        sets.select("set_id", "sketch"), "set_id"
    )
    candidates = materialize(project(candidates, "*", cell="struct(group_id, node)"))

    cells = aggregate(
        candidates,
        ["cell", "size", "keys"],
        sketch="IF(count(*) = 1, first(sketch), NULL)",
    )
    cell_postings = lookup_join(
        cells.selectExpr("cell", "size", "sketch", "inline(keys)"),
        cross_component_keys,
        ["key"],
        "inner",
    )
    cell_postings = materialize(cell_postings.hint("rebalance", "cell"))
    non_main_postings = _add_other_prefix(
        cell_postings.filter("cell.node <> main_node").drop("main_node"), "key"
    )
    sketch_filter = f"nvl({similarity.is_reached_by(_OVERLAP_UPPER_BOUND)}, true)"
    cell_pairs = (
        lookup_join(
            cell_postings,
            non_main_postings,
            ["key"],
            "inner",
            no_larger_than=cell_postings,
            salt="hash(cell)",
        )
        .filter("cell.node = main_node OR cell.node < other_cell.node")
        .filter(similarity.is_reached_by("least(reach, other_reach)"))
        .filter(sketch_filter)
    )
    cell_pairs = materialize(cell_pairs.select("cell", "other_cell").distinct())

    cell_members = candidates.select("cell", "set_id", "size", "sketch")
    left_expanded = lookup_join(
        cell_members, cell_pairs, ["cell"], "inner", salt="hash(set_id)"
    )
    pairs = lookup_join(
        left_expanded,
        _add_other_prefix(cell_members),
        ["other_cell"],
        "inner",
        no_larger_than=candidates,
        salt="hash(set_id)",
    )
    return project(
        pairs.filter(sketch_filter),
        "set_id",
        "other_set_id",
        node="cell.node",
        other="other_cell.node",
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``other`` for the pairs whose full shingle sets meet the similarity threshold.

    Both joins are plain shuffle joins, so AQE can split the skewed partitions of a high-degree hub.
    """
    shingle_sets = project(sets, "set_id", "shingles", size="size(shingles)")
    pairs_with_shingles = pairs.join(shingle_sets, "set_id").join(
        _add_other_prefix(shingle_sets), "other_set_id"
    )
    overlap = "size(array_intersect(shingles, other_shingles))"
    return pairs_with_shingles.filter(similarity.is_reached_by(overlap)).select(
        "node", "other"
    )


def _add_other_prefix(df: DataFrame, *shared: str) -> DataFrame:
    return df.toDF(
        *(name if name in shared else f"other_{name}" for name in df.columns)
    )


_DIFFERING_BITS = " + ".join(
    f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH_LONGS)
)
_OVERLAP_UPPER_BOUND = f"(size + other_size - ({_DIFFERING_BITS})) DIV 2"
