"""Tests for connected components and spanning forests, using a simple union-find as the reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchwright.llm.components import (
    find_component_roots,
    find_link_components,
    find_spanning_forest,
)
from batchwright.llm.scratch import settle
from tests.llm.corpora import reference_components
from tests.support import rows

N_NODES = 25
EDGES = st.lists(st.tuples(*[st.integers(0, N_NODES - 1)] * 2), max_size=60)


@given(EDGES)
@settings(deadline=None, database=None)
def test_spanning_forest_selects_exactly_the_edges_that_merge_components(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_component_roots(N_NODES, src, dst).tolist() == reference_components(
        N_NODES, edges
    )
    roots_before_edge = [
        reference_components(N_NODES, edges[:n]) for n in range(len(edges))
    ]
    expected = [roots[u] != roots[v] for roots, (u, v) in zip(roots_before_edge, edges)]
    assert find_spanning_forest(N_NODES, src, dst).tolist() == expected


@pytest.mark.parametrize("max_links", [40, 10_000])
def test_components_are_independent_of_graph_contraction_depth(spark, max_links):
    path = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((n, 200) for n in range(150, 300)),
        (300, 301),
        (301, 300),
    ]
    edges_df = settle(spark.createDataFrame(edges, "node long, other long"))
    component_by_node = dict(rows(find_link_components(edges_df, max_links)))
    assert sorted(component_by_node) == list(range(302))
    assert reference_components(302, component_by_node.items()) == reference_components(
        302, edges
    )
    assert len(set(component_by_node.values())) == 3
