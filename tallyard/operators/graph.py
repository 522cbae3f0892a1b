"""Hierarchy roots and connected components, in O(log n) iterations for paths of length n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import skew_join, union_by_name
from tallyard.scratch import materialize, materialize_and_count


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each unique ``id`` by following its ``parent`` links.

    Returns ``id``, ``root``, ``depth`` and ``missing_parent`` (the root's parent, if it references
    a nonexistent node). The last three are null for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each iteration doubles the path length covered by every unresolved node.
    The shallowest node with a root is always resolved, so if an iteration resolves nothing, only
    cycles remain.
    """
    paths = nodes.select(
        "id",
        F.col("id").alias("root"),
        F.lit(0).cast("bigint").alias("depth"),
        "parent",
        F.col("parent").isNotNull().alias("climbing"),
    )
    resolved_dfs, previous_count = [], None
    while True:
        paths, unresolved_count = materialize_and_count(paths, "climbing")
        resolved_dfs.append(paths.filter("NOT climbing"))
        unresolved_df = paths.filter("climbing")
        if unresolved_count in (0, previous_count):
            break
        previous_count = unresolved_count
        paths = _jump_pointers(
            unresolved_df, union_by_name([*resolved_dfs, unresolved_df])
        )
    rooted_df = union_by_name(resolved_dfs).select(
        "id", "root", "depth", F.col("parent").alias("missing_parent")
    )
    return union_by_name([rooted_df, unresolved_df.select("id")])


def _jump_pointers(unresolved_df: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unresolved node's path with the path of its next ancestor."""
    ancestor_paths = all_paths.select(
        F.col("id").alias("parent"),
        F.struct("root", "depth", "parent", "climbing").alias("above"),
    )
    has_ancestor = F.col("above").isNotNull()
    return skew_join(unresolved_df, ancestor_paths, "parent", "left").select(
        "id",
        F.coalesce("above.root", "root").alias("root"),
        F.coalesce(F.col("depth") + F.col("above.depth") + 1, "depth").alias("depth"),
        F.when(has_ancestor, F.col("above.parent"))
        .otherwise(F.col("parent"))
        .alias("parent"),
        (has_ancestor & F.col("above.climbing")).alias("climbing"),
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, a label identifying each node's connected component.

    ``edges`` is undirected and has two non-null columns. An isolated node is its own label.

    Each iteration contracts every node into a low-ranked leader at most two hops away. Only edges
    between different leaders are kept, so paths shrink geometrically and stars collapse in one
    step. Nodes are ranked by a hash reseeded on each iteration, so convergence doesn't depend on
    the pattern of ids. High-degree nodes are only aggregated over or joined on; their neighbours
    are never collected into a list.
    """
    leader_maps = []
    edges, edge_count = materialize_and_count(_normalize_edges(edges))
    while edge_count:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        contracted_edges = _relabel(_relabel(edges, "low", leaders), "high", leaders)
        edges, edge_count = materialize_and_count(_normalize_edges(contracted_edges))

    labelled_df = df.withColumn("component", F.col(node_col))
    if not leader_maps:
        return labelled_df
    # Compose the mappings in reverse, smallest first, so that each large table is joined once.
    final_leaders = leader_maps.pop()
    for leaders in reversed(leader_maps):
        final_leaders = _relabel(leaders, "leader", final_leaders)
    return materialize(_relabel(labelled_df, "component", final_leaders))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges as (``low``, ``high``) pairs, dropping self-loops."""
    endpoints = edges.columns
    ordered = edges.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return ordered.filter("low <> high").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``member`` to the ``leader`` it is contracted into.

    Finds the member's lowest-ranked neighbour, then picks the lowest-ranked node among that
    neighbour and its own neighbours.
    """

    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )

    min_neighbours = (
        edges.selectExpr("stack(2, low, high, high, low) AS (member, neighbour)")
        .groupBy("member")
        .agg(F.min(build_sort_key("neighbour")).alias("lowest"))
    )
    first_hop = min_neighbours.select("member", F.col("lowest.node").alias("leader"))
    second_hop = min_neighbours.select(
        "member", F.least(build_sort_key("member"), "lowest")["node"].alias("leader")
    )
    return _relabel(first_hop, "leader", second_hop)


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    new_labels = leaders.select(
        F.col("member").alias(column), F.col("leader").alias("new_label")
    )
    return (
        skew_join(df, new_labels, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )
