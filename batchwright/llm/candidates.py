"""Generate candidate pairs from MinHash buckets for exact verification.

Hash tables whose keys share a left half form a band. Their buckets are searched together, so each
node is shuffled once per band rather than once per table. Nodes with the same left half are
hash-partitioned into blocks, and a task compares one pair of blocks (a tile) at a time. A pair is
emitted only if its nodes share a key, belong to different components and pass the sketch filter.

Both searches take nodes with their MinHash profile, `bands` and `component`, and return rows of
`node`, `other`, `component` and `other_component`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import lengths_to_offsets, concat_ranges, chunk_by_size
from batchwright.llm.components import find_spanning_forest
from batchwright.llm.minhash import MinHash
from batchwright.llm.scratch import settle
from batchwright.operators.joins import broadcast_if_small, lookup_join

MEMBERS_PER_BLOCK = 512

_PAIRS_SCHEMA = "node long, other long, component long, other_component long"
_MEMBER_COLUMNS = ["node", "component", "band", "n_shingles", "halves", "sketch"]
_PROMISING_BANDS = 3
_PROMISING_BLOCK_SHARE = 1 / 4
_PAIRS_PER_CHUNK = 1 << 16
# Longer texts count as several members, which limits a block's sketches to a few megabytes.
_SHINGLES_PER_MEMBER = 8192


def promising_pairs(nodes: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    """Return a maximum-similarity spanning forest for each block of the nodes' first few bands.

    This yields only a few pairs per node. Each band partitions its nodes differently, so the
    forests of a large cluster of near duplicates overlap and connect.
    """
    members = _build_bucket_members(nodes, F.slice("bands", 1, _PROMISING_BANDS))
    n_blocks = F.ceil(F.sum("load") / (block_size * _PROMISING_BLOCK_SHARE)).alias(
        "n_blocks"
    )
    large_buckets = settle(members.groupBy("half").agg(n_blocks).where("n_blocks > 1"))
    block = _assign_block(F.coalesce("n_blocks", F.lit(1)))
    tile_members = lookup_join(
        members, broadcast_if_small(large_buckets), "half", "left"
    ).withColumns(dict.fromkeys(["block", "low", "high"], block))
    return _find_candidate_pairs(tile_members, minhash, forests_only=True).distinct()


def open_pairs(nodes: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    """Return every candidate pair that could still link two components, without duplicates.

    For each left half, the largest component gets dedicated blocks, which are never compared with
    each other.
    """
    members = _build_bucket_members(nodes, F.col("bands"))
    mixed_buckets = settle(
        members.groupBy("half", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("half")
        .agg(
            F.max_by("component", "load").alias("largest"),
            F.ceil(F.max("load") / block_size).alias("n_main"),
            F.ceil((F.sum("load") - F.max("load")) / block_size).alias("n_stray"),
        )
        .where("n_stray > 0")
    )
    n_main = F.col("n_main")
    n_minor = F.col("n_stray")
    is_minor = F.col("component") != F.col("largest")
    n_partner_blocks = F.when(is_minor, n_minor + n_main).otherwise(n_minor)
    tile_members = (
        lookup_join(members, broadcast_if_small(mixed_buckets), "half")
        .withColumn(
            "block",
            F.when(is_minor, _assign_block(n_minor)).otherwise(
                n_minor + _assign_block(n_main)
            ),
        )
        .withColumn(
            "faced", F.explode(F.sequence(F.lit(0).cast("long"), n_partner_blocks - 1))
        )
        .withColumns(
            {"low": F.least("block", "faced"), "high": F.greatest("block", "faced")}
        )
    )
    return _find_candidate_pairs(tile_members, minhash, forests_only=False)


def _build_bucket_members(nodes: DataFrame, bands: Column) -> DataFrame:
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER)
    members = nodes.withColumn("band", F.explode(bands))
    return members.withColumns({"half": F.col("halves")[F.col("band")], "load": weight})


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "half"), n_blocks)


def _find_candidate_pairs(
    tile_members: DataFrame, minhash: MinHash, forests_only: bool
) -> DataFrame:
    """Group members by tile, with block `low` first, and find each tile's candidate pairs."""
    is_high = F.col("block") != F.col("low")
    tiles = tile_members.groupBy("half", "low", "high").agg(
        F.collect_list(F.when(~is_high, F.struct(*_MEMBER_COLUMNS))).alias("lows"),
        F.collect_list(F.when(is_high, F.struct(*_MEMBER_COLUMNS))).alias("highs"),
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for chunk in chunk_by_size(sizes**2 // 2, _PAIRS_PER_CHUNK):
                yield _find_pairs_in_tiles(batch[chunk], minhash, forests_only)

    is_single_block = F.col("low") == F.col("high")
    n_lows = F.size("lows")
    n_partners = F.when(is_single_block, n_lows - 1).otherwise(F.size("highs"))
    split = F.when(is_single_block, 0).otherwise(n_lows)
    return (
        tiles.where((n_lows > 0) & (n_partners > 0))
        .select(F.concat("lows", "highs").alias("members"), split.alias("split"))
        .mapInArrow(search_tiles, _PAIRS_SCHEMA)
    )


def _find_pairs_in_tiles(
    tiles: pa.RecordBatch, minhash: MinHash, forests_only: bool
) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    node, component, band = (
        members.field(name).to_numpy() for name in _MEMBER_COLUMNS[:3]
    )
    half_keys = members.field("halves").flatten().to_numpy().reshape(len(members), -1)
    left_keys, right_keys = np.split(half_keys, 2, axis=1)

    pairs = _enumerate_pair_indices(
        tiles["members"].value_lengths().to_numpy(), tiles["split"].to_numpy()
    )
    pairs = pairs[:, np.not_equal(*component[pairs])]
    if not forests_only:
        first_shared_band = np.equal(*left_keys[pairs]).argmax(axis=1)
        pairs = pairs[:, first_shared_band == band[pairs[0]]]
    pairs = pairs[:, np.equal(*right_keys[pairs]).any(axis=1)]

    upper_bounds = minhash.ceilings(members, *pairs)
    is_candidate = upper_bounds >= minhash.min_percent
    pairs = pairs[:, is_candidate]
    pairs = np.where(np.greater(*node[pairs]), pairs, pairs[::-1])
    if forests_only:
        pairs = pairs[:, np.lexsort([*node[pairs], -upper_bounds[is_candidate]])]
        pairs = pairs[:, find_spanning_forest(len(members), *pairs)]
    column_names = ["node", "other", "component", "other_component"]
    return pa.record_batch([*node[pairs], *component[pairs]], column_names)


def _enumerate_pair_indices(sizes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the indices of all member pairs to compare, as an array of shape (2, n_pairs).

    Within a tile, members before the split are paired with those after it. A split of 0 means the
    tile is a single block, and each member is paired with every later member.
    """
    position = concat_ranges(0, sizes)
    split = splits.repeat(sizes)
    first_partner = np.maximum(position + 1, split)
    n_partners = np.where(
        (split > 0) & (position >= split), 0, sizes.repeat(sizes) - first_partner
    )
    tile_start = lengths_to_offsets(sizes)[:-1].repeat(sizes)
    return np.stack(
        [
            (tile_start + position).repeat(n_partners),
            concat_ranges(tile_start + first_partner, n_partners),
        ]
    )
