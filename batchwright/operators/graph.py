"""Graph algorithms over group memberships, where nodes are neighbours if they share a group.

Neighbour pairs are never enumerated, so a group of any size needs only one row per member. Each
iteration is staged on shared storage, which truncates lineage and limits recomputation after an
executor is lost.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.storage.staging import stage

LEVELS_PER_STAGE = 16


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node that has a neighbour.

    `memberships` has the non-null columns `node` and `group`. Each component is identified by an
    arbitrary member node. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node
    merges into the neighbour with the smallest hash. This shrinks a graph of any shape by a
    constant factor per iteration, so even a long chain converges in O(log n) iterations.
    """
    group_min_nodes = memberships.groupBy("group").agg(F.min("node").alias("other"))
    edges = stage(_normalize_edges(lookup_join(memberships, group_min_nodes, "group")))
    components = edges.select("node", F.col("other").alias("component")).limit(0)

    contractions = []
    while not edges.isEmpty():
        merges, edges = contract_graph(edges, iteration=len(contractions))
        contractions.append(merges)

    for depth, merges in enumerate(reversed(contractions), start=1):
        components = expand_components(merges, components)
        if depth % LEVELS_PER_STAGE == 0:
            components = stage(components)
    return components


def contract_graph(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Return the `node`-to-`target` merge mapping and the remaining edges between targets.

    Edges have the columns `node` and `other`.
    """
    merges = stage(_select_merge_targets(edges, iteration))
    for endpoint in ("node", "other"):
        edges = lookup_join(edges, merges.withColumnRenamed("node", endpoint), endpoint)
        edges = edges.withColumn(endpoint, F.col("target")).drop("target")
    return merges, stage(_normalize_edges(edges))


def expand_components(merges: DataFrame, components: DataFrame) -> DataFrame:
    """Reverse one contraction by assigning each merged `node` its target's `component`."""
    target_components = components.withColumnRenamed("node", "target")
    return lookup_join(merges, target_components, "target", "left").select(
        "node", F.coalesce("component", "target").alias("component")
    )


def find_nearest_labels(memberships: DataFrame) -> DataFrame:
    """Return `node`, `label` and `hops` for every unlabelled node that can reach a labelled one.

    `memberships` has the columns `node`, `group` and the node's own nullable `label`. Runs a
    multi-source breadth-first search from all labelled nodes. Each node gets the nearest label,
    with ties going to the maximum label. Each level writes only the nodes it reaches, and small
    levels are broadcast to avoid shuffling the memberships.
    """
    label = F.col("label")
    max_label = F.max(label).alias("label")
    memberships = stage(memberships)
    unlabelled = memberships.where(label.isNull()).drop("label")
    frontier = memberships.where(label.isNotNull())
    visited = level = prev_level = memberships.select(
        "node", label, F.lit(0).alias("hops")
    ).limit(0)
    for hops in itertools.count(1):
        group_labels = broadcast_if_small(
            stage(frontier.groupBy("group").agg(max_label))
        )
        neighbours = (
            lookup_join(unlabelled, group_labels, "group")
            .groupBy("node")
            .agg(max_label)
        )
        # Any already visited neighbour of the frontier must be in one of the last two levels.
        unvisited = neighbours.join(level.union(prev_level), "node", "left_anti")
        prev_level = level
        level = stage(unvisited.withColumn("hops", F.lit(hops)))
        if level.isEmpty():
            return visited
        frontier = lookup_join(unlabelled, broadcast_if_small(level), "node")
        visited = visited.union(level)
        if hops % LEVELS_PER_STAGE == 0:
            visited = stage(visited)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    return (
        edges.where(F.col("node") != F.col("other"))
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
        )
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's merge `target`: itself or a neighbour, whichever has the lowest sort key.

    The first iteration orders by id, which collapses each group into its minimum node. Later
    iterations order by hash and use each seed twice, since a node that has just absorbed many
    others will immediately be selected again.
    """

    def sort_key(endpoint: Column) -> Column:
        return (
            F.xxhash64(F.lit((iteration + 1) // 2), endpoint) if iteration else endpoint
        )

    node, other = F.col("node"), F.col("other")
    min_endpoint = F.when(sort_key(node) < sort_key(other), node).otherwise(other)
    return (
        edges.select(
            F.explode(F.array(node, other)).alias("node"), min_endpoint.alias("target")
        )
        .groupBy("node")
        .agg(F.min_by("target", sort_key(F.col("target"))).alias("target"))
    )
