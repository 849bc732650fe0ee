"""Assign documents to shards by weighted rendezvous hashing on a tree of regions, racks and shards.

At each level, every child draws an exponential waiting time from a hash of the document id and its
own name, divided by its weight, and the child with the lowest value is selected. This is the straw
algorithm of CRUSH (Weil et al., 2006). A child's draw is independent of its siblings, so changing
a weight only moves documents into, out of or within the subtrees whose weight changed.

A tree may reserve slots for shards that do not exist yet. If a subtree would select such a slot,
its waiting time is extended to that of its first active shard. The exponential distribution is
memoryless, so active shards keep their exact shares, and activating a slot only moves documents to
that shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.errors import InputError
from batchwright.llm.corpus import doc_id, text_bytes, deterministic_uniform
from batchwright.llm.scratch import settle
from batchwright.operators.ordered import (
    POSITION,
    SLICE,
    add_row_numbers_from_slices,
    sort_by_keys,
)

_NODE_FIELDS = "name: string, weight: double, full: boolean"
_SHARDS_SCHEMA = f"array<struct<{_NODE_FIELDS}, number: int>>"
_RACKS_SCHEMA = f"array<struct<{_NODE_FIELDS}, children: {_SHARDS_SCHEMA}>>"
_REGIONS_SCHEMA = f"array<struct<{_NODE_FIELDS}, children: {_RACKS_SCHEMA}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. An inactive shard is a reserved slot and receives no documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    active: bool = True


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards 0 to `n_shards - 1`, reserving the rest of the last region.

    Increasing `n_shards` by one only moves documents to the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region {n // shards_per_region}",
            f"rack {n // shards_per_rack}",
            active=n < n_shards,
        )
        for n in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def assign_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is treated as a regular key.

    Raises:
        InputError: no shard is active, a shard number is duplicated or a weight is not positive.
    """
    if not any(shard.active for shard in tree):
        raise InputError("a shard tree needs an active shard")
    if len({shard.number for shard in tree}) < len(tree):
        raise InputError("shard numbers must be unique")
    if not all(0 < shard.weight < math.inf for shard in tree):
        raise InputError("shard weights must be positive and finite")

    regions = F.from_json(
        F.lit(json.dumps(_build_subtrees(tree, ("region", "rack"), ""))),
        _REGIONS_SCHEMA,
    )
    region = _select_node(key, regions, height=2)
    rack = _select_node(key, region["children"], height=1)
    return _select_node(key, rack["children"], height=0)["number"]


def shard_documents(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by `doc_id`, nulls last. Rows with the same id, including null, go to the same
    shard and get distinct slots. The text may be null. Sorting and numbering use range
    partitioning, so a shard does not have to fit in a single task.
    """
    assigned = docs.select(
        F.struct("*").alias("row"),
        assign_shard(doc_id(), tree).alias("shard"),
        doc_id(),
        F.xxhash64(text_bytes()).alias("text_hash"),
        # Tiebreaker that lets range partitioning split duplicate rows; stable across task retries.
        F.spark_partition_id().alias("origin"),
    )
    sorted_docs = sort_by_keys(
        assigned, ["shard", "doc_id", "text_hash", "origin"]
    ).select(
        "row",
        "shard",
        F.spark_partition_id().alias(SLICE),
        F.monotonically_increasing_id().alias(POSITION),
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("row_no") - 1)
    )
    numbered = add_row_numbers_from_slices(settle(sorted_docs), ["shard"], hold=settle)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write the `shard_documents` output to a new Parquet directory, partitioned by `shard`."""
    sharded = shard_documents(docs, tree).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_name: str
) -> list[dict]:
    """Group `shards` into nested subtrees. A subtree is `full` if it has no reserved slots."""
    if not levels:
        return [
            {
                "name": str(s.number),
                "weight": s.weight,
                "full": s.active,
                "number": s.number,
            }
            for s in shards
        ]
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[f"{parent_name}/{getattr(shard, levels[0])!r}"].append(shard)
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in node_shards),
            "full": all(shard.active for shard in node_shards),
            "children": _build_subtrees(node_shards, levels[1:], name),
        }
        for name, node_shards in shards_by_node.items()
    ]


def _exponential_draw(key: Column, node: Column) -> Column:
    return -F.log(deterministic_uniform(key, node["name"])) / node["weight"]


def _rendezvous_score(key: Column, node: Column, height: int) -> Column:
    """Return the node's draw plus the waiting time from its first shard to its first active one."""
    delay = F.lit(math.inf)
    if height:
        min_draw = F.array_min(
            F.transform(node["children"], lambda child: _exponential_draw(key, child))
        )
        child_scores = F.transform(
            node["children"], lambda child: _rendezvous_score(key, child, height - 1)
        )
        delay = F.array_min(child_scores) - min_draw
    return _exponential_draw(key, node) + F.when(node["full"], 0.0).otherwise(delay)


def _select_node(key: Column, nodes: Column, height: int) -> Column:
    scored_nodes = F.transform(
        nodes,
        lambda node: F.struct(_rendezvous_score(key, node, height), node.alias("node")),
    )
    return F.array_min(scored_nodes)["node"]
