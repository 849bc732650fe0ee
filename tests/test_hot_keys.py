"""Tests that operators match brute-force results on skewed data and balance work across tasks."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchwright.operators import graph, partitions
from batchwright.operators.graph import connected_components, find_nearest_labels
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.ordered import (
    SLICE,
    top_n_per_group,
    add_row_numbers,
    order_groups,
)
from batchwright.operators.timelines import max_as_of, merge_intervals
from tests.support import configured, nulls_last, rows, get_partition_sizes

# Make a few thousand rows behave like a table too large to broadcast or fit in one partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}

SKEWED_KEYS = st.sampled_from(["hot", "hot", "hot", "cold", None])
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", autouse=True)
def like_large_data(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def frequent_staging(monkeypatch):
    """Lower the staging interval so that even a few iterations trigger lineage truncation."""
    monkeypatch.setattr(graph, "LEVELS_PER_STAGE", 2)


def create_skewed_df(spark, num_rows=60_000):
    """Create a DataFrame in which every third row has key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("n")
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_skewed_partition_between_aggregations(spark, how):
    lookup = create_skewed_df(spark, 3000).groupBy("key").count()

    def get_join_plan(join_fn) -> str:
        joined = join_fn(create_skewed_df(spark), lookup, "key", how)
        return get_executed_plan(joined.groupBy("key").agg(F.max("n"), F.sum("count")))

    assert "skew=true" not in get_join_plan(lambda left, *args: left.join(*args))
    assert "skew=true" in get_join_plan(lookup_join)


def test_broadcast_if_small_respects_size_threshold(spark):
    lookup = spark.range(1000).toDF("key")
    for max_bytes, is_broadcast in ((100_000, True), (100, False)):
        joined = create_skewed_df(spark, 100).join(
            broadcast_if_small(lookup, max_bytes), "key"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(create_skewed_df(spark), ["key"], [F.col("n")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_large_group_of_identical_rows_is_sliced_evenly(spark):
    tied_df = create_skewed_df(spark).withColumn("n", F.lit(1))
    groups = order_groups(tied_df, ["key"], ["n"], max_rows=5000)
    combined_df = groups.ordinary.unionByName(groups.sliced, allowMissingColumns=True)
    sizes = [size for size, in rows(combined_df.groupBy("key", SLICE).count(), "count")]
    assert sum(sizes) == 60_000
    assert max(sizes) < 5000


@pytest.mark.parametrize("size", [15_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1500)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        groups = order_groups(
            create_skewed_df(spark, size), ["key"], ["n"], max_rows=1000
        )
        sizes = get_partition_sizes(
            groups.with_max_before("previous", F.col("n")).rows()
        )
    assert sum(sizes) == size
    assert max(sizes) < 4500


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(SKEWED_KEYS, st.none() | st.integers(0, 9)), min_size=40, max_size=80
    )
)
def test_row_numbers(spark, values):
    numbered = add_row_numbers(
        spark.createDataFrame(values, "key string, n int"), ["key"], ["n"]
    )
    counts, expected = defaultdict(int), []
    for key, n in sorted(values, key=nulls_last):
        counts[key] += 1
        expected.append((key, n, counts[key]))
    assert rows(numbered) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            SKEWED_KEYS, st.integers(0, 200), st.sampled_from([0, 1, 1, 2, 3, 70])
        ),
        min_size=50,
        max_size=90,
    ),
    st.integers(0, 2),
)
def test_intervals_merge_across_slices(spark, spans, max_gap):
    intervals = [(key, start, start + length, 1) for key, start, length in spans]
    expected = []
    for key, start, end, _ in sorted(intervals, key=nulls_last):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + max_gap:
            _, start, prev_end, weight = expected.pop()
            expected.append((key, start, max(end, prev_end), weight + 1))
        else:
            expected.append((key, start, end, 1))
    df = spark.createDataFrame(
        intervals, "key string, start long, end long, weight long"
    )
    assert rows(merge_intervals(df, ["key"], max_gap, max_rows=15)) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(SKEWED_KEYS, st.integers(0, 20)), min_size=20, max_size=40),
    st.lists(
        st.tuples(SKEWED_KEYS, st.integers(0, 20), st.integers(0, 99)),
        min_size=5,
        max_size=30,
    ),
)
def test_as_of_lookups_across_slices(spark, probes, events):
    matched = max_as_of(
        spark.createDataFrame(probes, "key string, at long"),
        spark.createDataFrame(events, "key string, at long, value long"),
        ["key"],
        max_rows=10,
    )
    assert rows(matched) == [
        (
            key,
            as_of,
            max((v for k, t, v in events if k == key and t <= as_of), default=None),
        )
        for key, as_of in sorted(probes, key=nulls_last)
    ]


def test_connected_components_with_long_chain_and_large_group(spark, frequent_staging):
    chain = [
        (node, f"link {node - offset}") for node in range(300) for offset in (0, 1)
    ]
    large_group = [(node, "crowd") for node in range(1000, 3000)]
    memberships = [*chain, *large_group, (-5, "pair"), (5000, "pair"), (6000, "alone")]
    random.Random(0).shuffle(memberships)
    nodes_by_component = defaultdict(list)
    df = spark.createDataFrame(memberships, "node long, group string")
    for node, component in rows(connected_components(df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-5, 5000],
        list(range(300)),
        list(range(1000, 3000)),
    ]


def test_assigns_nearest_label_and_breaks_ties_by_max_label(spark, frequent_staging):
    labels = {0: "a", 6: "z"}
    chain = [
        (node, node - offset, labels.get(node))
        for node in range(8)
        for offset in (0, 1)
    ]
    unlabeled_component = [(20, 20, None), (21, 20, None)]
    df = spark.createDataFrame(
        chain + unlabeled_component, "node long, group long, label string"
    )
    assert rows(find_nearest_labels(df)) == [
        (1, "a", 1),
        (2, "a", 2),
        (3, "z", 3),
        (4, "z", 2),
        (5, "z", 1),
        (7, "z", 1),
    ]


def test_label_propagation_matches_breadth_first_search(spark):
    rng = random.Random(5)
    memberships = {(node, rng.randrange(220)) for node in range(200) for _ in range(2)}
    seed_labels = {node: rng.choice("abc") for node in range(0, 200, 25)}
    visited, frontier, expected, hops = set(seed_labels), seed_labels, [], 0
    while frontier:
        hops += 1
        candidates = [
            (frontier[node], group) for node, group in memberships if node in frontier
        ]
        frontier = {
            node: label
            for label, target_group in sorted(candidates)
            for node, group in memberships
            if group == target_group and node not in visited
        }
        visited |= frontier.keys()
        expected += [(node, label, hops) for node, label in frontier.items()]

    input_rows = [(node, group, seed_labels.get(node)) for node, group in memberships]
    df = spark.createDataFrame(input_rows, "node long, group long, label string")
    assert hops > 4
    assert rows(find_nearest_labels(df)) == sorted(expected)
