"""Connected components and spanning forests for graphs of links between duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchwright.llm.scratch import settle
from batchwright.operators.graph import contract_graph, expand_components

LINKS_PER_TASK = 1_000_000


def find_link_components(
    links: DataFrame, max_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for both endpoints of every link.

    `links` must be materialized and have the non-null long columns `node` and `other`. Each
    component is identified by an arbitrary one of its nodes.

    The graph is contracted on the cluster until at most `max_links` links remain. Further shuffles
    would be almost all fixed overhead, so a single task processes the remainder. The components do
    not depend on `max_links`.
    """
    contractions = []
    while links.count() > max_links:
        merges, links = contract_graph(links, iteration=len(contractions))
        contractions.append(merges)
    components = settle(
        links.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )
    for merges in reversed(contractions):
        components = settle(expand_components(merges, components))
    return components


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between `src` and `dst`.

    Nodes are numbered from 0 to `n_nodes - 1`.
    """
    roots = np.arange(n_nodes)
    while (is_cross_edge := src != dst).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def find_spanning_forest(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask of spanning forest edges, preferring earlier edges (Boruvka's algorithm)."""
    in_forest = np.zeros(len(src), bool)
    edge_ids = np.arange(len(src))
    while (is_cross_edge := src != dst).any():
        src = src[is_cross_edge]
        dst = dst[is_cross_edge]
        edge_ids = edge_ids[is_cross_edge]
        first_edge = np.full(n_nodes, len(edge_ids))
        for endpoints in (src, dst):
            np.minimum.at(first_edge, endpoints, np.arange(len(edge_ids)))
        selected = first_edge[first_edge < len(edge_ids)]
        in_forest[edge_ids[selected]] = True
        roots = find_component_roots(n_nodes, src[selected], dst[selected])
        src, dst = roots[src], roots[dst]
    return in_forest


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        links = pa.concat_batches(all_batches)
        endpoints = np.concatenate([links["node"], links["other"]])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
