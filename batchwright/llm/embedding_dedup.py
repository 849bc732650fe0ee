"""Group near-duplicate vectors using p-stable LSH, verified by exact cosine similarity.

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash
table projects the vectors onto random Gaussian directions and quantizes the projections into
segments (Datar et al., 2004). Vectors that match on every segment share a bucket. Identical vectors
are deduplicated into one node. Large buckets are split into blocks, and each pair of blocks (a
tile) is processed separately, so no task has to hold a large bucket in memory. A tile emits each
node's link count and a spanning forest of the links, never the full list of pairs.

Each vector is shuffled once per table, and a large corpus needs hundreds of tables. Tables are
searched a few at a time, so disk usage does not grow with the number of tables.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.arrays import to_list_array, mix, find_run_bounds
from batchwright.llm.components import find_link_components
from batchwright.llm.scratch import scratch, settle
from batchwright.operators.joins import broadcast_if_small, lookup_join

VECTORS_PER_BLOCK = 768
TABLES_PER_PASS = 8

_UNRELATED_VECTORS_PER_BUCKET = 128
_SEGMENT_WIDTH_IN_RADII = 4.0
_MIN_RADIUS = 1e-3
_ROUNDING_TOLERANCE = 1e-9
_TILE_KEY_COLUMNS = ["key", "low", "high"]


@dataclass(frozen=True)
class StableHashes:
    """`n_tables` p-stable LSH tables of `n_lines` projections each, with bin width `segment`."""

    n_tables: int
    n_lines: int
    segment: float
    _lines: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(cls, n_vectors: int, min_cosine: float, recall: float) -> "StableHashes":
        """Choose parameters that find a pair at exactly `min_cosine` with probability `recall`.

        Larger inputs get more projections, to limit collisions between unrelated vectors, and more
        tables to compensate. Recall is the same at every input size.
        """
        segment = _SEGMENT_WIDTH_IN_RADII * max(
            math.sqrt(2 - 2 * min_cosine), _MIN_RADIUS
        )
        p_near = _collision_probability(_SEGMENT_WIDTH_IN_RADII)
        p_unrelated = _collision_probability(segment / math.sqrt(2))
        n_lines = max(
            1,
            math.ceil(
                math.log(_UNRELATED_VECTORS_PER_BUCKET / max(n_vectors, 1), p_unrelated)
            ),
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**n_lines)), n_lines, segment
        )

    def passes(self) -> list[range]:
        """Split the table indices into ranges, one per search pass."""
        tables = range(self.n_tables)
        return [
            tables[start : start + TABLES_PER_PASS]
            for start in tables[::TABLES_PER_PASS]
        ]

    def keys(self, unit_vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket key of each unit vector in each of `tables`.

        Keys are not shared across tables or across vector dimensions.
        """
        dim = unit_vectors.shape[1]
        if dim not in self._lines:
            rng = np.random.default_rng(dim)
            shape = (self.n_lines, dim, self.n_tables)
            self._lines[dim] = rng.standard_normal(shape), rng.random(shape[::2])
        keys = mix(np.array(tables, np.uint64) + (dim << 32))
        table_slice = slice(tables.start, tables.stop)
        for directions, offsets in zip(*self._lines[dim]):
            segments = np.floor(
                unit_vectors @ directions[:, table_slice] / self.segment
                + offsets[table_slice]
            )
            keys = mix(keys + segments.astype(np.int64).view(np.uint64))
        return keys.view(np.int64)


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Group rows of `vec_id` and `embedding` into connected components by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for every input row.

    Two rows are linked if they share a bucket and their double-precision cosine similarity is at
    least `min_cosine`. Pairs above that threshold are found with probability greater than `recall`.
    `n_links` counts the other rows that are directly linked, including duplicates. `component_id`
    is the smallest id in the component, and is null only if all of its ids are null. `kept` is true
    if `component_id` equals the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise InputError("min_cosine and recall must lie between 0 and 1")
    with scratch(vectors.sparkSession) as keep_result:
        digest = F.arrow_udf(_hash_embeddings, "binary")("embedding").alias("digest")
        rows = settle(vectors.select(F.col("vec_id").cast("long"), "embedding", digest))
        nodes = settle(
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        hashes = StableHashes.tuned(nodes.count(), min_cosine, recall)
        links_per_pass = [
            _find_links(nodes, hashes, tables, min_cosine, block_size)
            for tables in hashes.passes()
        ]
        links = reduce(DataFrame.union, links_per_pass)

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = find_link_components(
            links.select("node", F.col("group").alias("other"))
        )
        node_components = settle(
            nodes.join(degrees, "node", "left")
            .join(components, "node", "left")
            .select(
                "digest",
                "least_id",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component", "node").alias("component"),
            )
        )
        min_ids = node_components.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        assignments = lookup_join(node_components, min_ids, "component")
        component_id = F.coalesce("component_id", "vec_id")
        return keep_result(
            lookup_join(rows, assignments, "digest", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a segment of `ratio` times their distance."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _hash_embeddings(embeddings: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each vector, or null if the vector cannot be linked."""
    values = embeddings.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    offsets = embeddings.offsets.to_pylist()
    digests = []
    for start, end, is_not_null in zip(
        offsets, offsets[1:], embeddings.is_valid().to_pylist()
    ):
        vector = values[start:end]
        is_linkable = is_not_null and vector.any() and np.isfinite(vector).all()
        digests.append(hashlib.sha256(vector).digest() if is_linkable else None)
    return pa.array(digests, pa.binary())


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension as rows, scaled so that squaring cannot overflow.

    Each row is scaled by a power of two, which is exact in floating point.
    """
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_links(
    nodes: DataFrame,
    hashes: StableHashes,
    tables: range,
    min_cosine: float,
    block_size: int,
) -> DataFrame:
    """Run `_find_links_in_tile` on every tile of `tables`."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_complete_tiles(batches):
            if len(tile) > 1:
                yield from _find_links_in_tile(tile, hashes, min_cosine)

    with scratch(nodes.sparkSession) as keep_result:
        tiles = _build_tiles(nodes, hashes, tables, block_size)
        return keep_result(
            tiles.mapInArrow(search_tiles, "node long, n_links long, group long")
        )


def _build_tiles(
    nodes: DataFrame, hashes: StableHashes, tables: range, block_size: int
) -> DataFrame:
    """Assign nodes to tiles, partitioned and sorted so that each tile's rows are contiguous.

    A tile is identified by its bucket `key` and its blocks `low` and `high`.
    """

    def compute_bucket_keys(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(dims), len(tables)), np.int64)
        for dim in np.unique(dims):
            mask = dims == dim
            keys[mask] = hashes.keys(
                _l2_normalize(_to_scaled_matrix(embeddings.filter(mask))), tables
            )
        return to_list_array(keys.ravel(), [len(tables)] * len(dims))

    keyed_nodes = settle(
        nodes.withColumn(
            "keys", F.arrow_udf(compute_bucket_keys, "array<long>")("embedding")
        )
    )
    buckets = F.posexplode("keys").alias("table", "key")
    entries = keyed_nodes.select("node", "copies", "embedding", buckets).withColumn(
        "table", F.col("table") + tables.start
    )
    n_blocks = F.ceil(F.count("*") / block_size).alias("n_blocks")
    large_buckets = settle(entries.groupBy("key").agg(n_blocks).where("n_blocks > 1"))
    return (
        lookup_join(entries, broadcast_if_small(large_buckets), "key", "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
        .withColumn(
            "facing",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)),
        )
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .drop("n_blocks", "facing")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS)
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = find_run_bounds(
            *[rows[name].to_numpy() for name in _TILE_KEY_COLUMNS]
        ).tolist()
        tiles = [rows[start:end] for start, end in zip(bounds, bounds[1:])]
        yield from tiles[:-1]
        pending = tiles[-1:]
    yield from pending


def _find_links_in_tile(
    tile: pa.RecordBatch, hashes: StableHashes, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node with its link count and `group`, its component's root in this tile.

    To avoid double counting, a pair is counted only in the first table where it shares a bucket.
    """
    matrix = _to_scaled_matrix(tile["embedding"])
    block = tile["block"].to_numpy()
    unit_vectors = _l2_normalize(matrix)
    is_candidate = unit_vectors @ unit_vectors.T >= min_cosine - _ROUNDING_TOLERANCE
    np.fill_diagonal(is_candidate, False)
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block[:, None] != block
    candidate_rows = is_candidate.any(axis=1).nonzero()[0]
    if not len(candidate_rows):
        return

    adjacency = is_candidate[np.ix_(candidate_rows, candidate_rows)]
    for keys in hashes.keys(
        unit_vectors[candidate_rows], range(tile["table"][0].as_py())
    ).T:
        adjacency &= keys[:, None] != keys
    dot_products = matrix[candidate_rows] @ matrix[candidate_rows].T
    squared_norms = dot_products.diagonal()
    adjacency &= (
        dot_products / np.sqrt(squared_norms[:, None] * squared_norms) >= min_cosine
    )
    adjacency |= adjacency.T

    nodes, row_counts = (
        tile[name].to_numpy()[candidate_rows] for name in ("node", "copies")
    )
    columns = {
        "node": nodes,
        "n_links": adjacency @ row_counts,
        "group": nodes[_find_component_roots(adjacency)],
    }
    yield pa.record_batch(columns).filter(adjacency.any(axis=1))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in unvisited.nonzero()[0]:
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = (adjacency[frontier].any(axis=0) & unvisited).nonzero()[0]
    return roots
