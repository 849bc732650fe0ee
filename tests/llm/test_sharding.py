"""Tests for weighted hash tree sharding: distribution, rebalancing and slot assignment."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from batchwright import InputError
from batchwright.llm.sharding import (
    Shard,
    build_uniform_tree,
    shard_documents,
    assign_shard,
    write_shards,
)
from tests.llm.corpora import make_edge_case_docs, make_df
from tests.support import configured, nulls_last, rows

N_KEYS = 40_000


def compute_shard_assignments(spark, *trees) -> list[tuple]:
    shard_cols = [
        assign_shard(F.col("id"), tree).alias(f"tree_{n}")
        for n, tree in enumerate(trees)
    ]
    return rows(spark.range(N_KEYS).select(shard_cols))


@pytest.mark.parametrize("n_shards", [1, 4, 7, 16, 17, 21])
def test_adding_shard_rebalances_evenly_and_only_moves_keys_to_new_shard(
    spark, n_shards
):
    assignments = compute_shard_assignments(
        spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
    )
    assert all(after in (before, n_shards) for before, after in assignments)
    expected_counts = dict.fromkeys(range(n_shards + 1), N_KEYS / (n_shards + 1))
    assert Counter(after for _, after in assignments) == pytest.approx(
        expected_counts, rel=0.1
    )


def test_increasing_weight_rebalances_proportionally_without_moves_within_other_subtrees(
    spark,
):
    tree = build_uniform_tree(24)
    assignments = compute_shard_assignments(
        spark, tree, [replace(tree[0], weight=5.0), *tree[1:]]
    )
    expected_counts = dict.fromkeys(range(24), N_KEYS / 28) | {0: N_KEYS * 5 / 28}
    assert Counter(after for _, after in assignments) == pytest.approx(
        expected_counts, rel=0.1
    )
    for before, after in ((tree[a], tree[b]) for a, b in set(assignments) if a != b):
        assert after.region == tree[0].region
        assert before.region != after.region or after.rack == tree[0].rack
        assert before.rack != after.rack or after == tree[0]


def test_slots_are_contiguous_and_ordered_across_partitions_and_duplicate_rows(
    spark, tmp_path
):
    docs = [
        *make_edge_case_docs(),
        *[(n, f"text {n}") for n in range(400)],
        *[(7, "again")] * 200,
    ]
    input_df = make_df(spark, docs)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(input_df, build_uniform_tree(3), str(tmp_path / "shards"))
    sharded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(sharded_df.columns) == sorted(input_df.columns)
    assert rows(sharded_df, "doc_id", "text") == sorted(docs, key=nulls_last)
    assignments = rows(sharded_df, "shard", "slot", "doc_id")
    for shard in range(3):
        slots, ids = zip(
            *[
                (slot, (doc_id,))
                for shard_id, slot, doc_id in assignments
                if shard_id == shard
            ]
        )
        assert list(slots) == list(range(len(slots)))
        assert list(ids) == sorted(ids, key=nulls_last)


def test_sharding_plan_has_no_python_udfs_or_rdds(spark, capsys):
    shard_documents(
        make_df(spark, make_edge_case_docs()), build_uniform_tree(5)
    ).explain()
    spark.range(9).select(assign_shard(F.col("id"), build_uniform_tree(5))).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_df(spark, []), build_uniform_tree(16)).count() == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", 0.0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(InputError):
        assign_shard(F.lit(1), tree)
