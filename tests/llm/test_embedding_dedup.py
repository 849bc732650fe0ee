"""Tests for embedding near-deduplication, using brute-force pairwise comparison as the reference."""

import math

import numpy as np

from batchwright.llm.embedding_dedup import find_similar_vectors
from tests.llm.corpora import reference_components, make_df
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_similar_vectors(spark, vectors: np.ndarray, **options) -> list[tuple]:
    input_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return rows(find_similar_vectors(input_df, **options))


def test_dense_cluster_split_into_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.33 * rng.normal(size=(120, 32))
    vectors = np.concatenate(
        [rng.normal(size=(200, 32)), cluster, cluster[:20], 3 * cluster[:5]]
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    assert 0.1 < adjacency[200:, 200:].mean() < 0.9
    assert group_similar_vectors(spark, vectors, recall=1 - 1e-8, block_size=40) == [
        (n, neighbor_mask.sum(), root, n == root)
        for n, (neighbor_mask, root) in enumerate(zip(adjacency, roots))
    ]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9001, 0.8999], [2000, 1000])[:, None]
    rotated = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    n_links = np.array(
        [
            row[1]
            for row in group_similar_vectors(spark, np.concatenate([base, rotated]))
        ]
    )
    assert n_links[:2000].mean() >= 0.97
    assert n_links.max() == 1
    assert not n_links[2000:3000].any()


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [3.0, 1.0, 0.0]),
        (23, [3.0, 0.0, 1.0]),
        (None, [-1.0, 0.0]),
    ]
    assert rows(
        find_similar_vectors(
            make_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA)
        )
    ) == [
        *[(n, 0, n, True) for n in range(12)],
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (None, 0, None, True),
        (None, 3, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_df(spark, [], SCHEMA)).count() == 0
