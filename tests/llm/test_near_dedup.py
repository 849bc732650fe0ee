"""Tests for MinHash near-deduplication, using brute-force pairwise comparison as the reference."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright.llm.candidates import open_pairs, promising_pairs
from batchwright.llm.corpus import text_bytes
from batchwright.llm.minhash import MinHash
from batchwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from batchwright.llm.scratch import settle
from tests.llm.corpora import (
    make_edge_case_docs,
    reference_components,
    replace_random_words,
    make_df,
    min_ids_by_group,
    make_text,
)
from tests.support import nulls_last, rows


def make_shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def is_near_duplicate(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))


def assert_equals_brute_force(spark, docs: list[tuple], minhash: MinHash) -> None:
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [make_shingles(text, minhash.shingle_words) for _, text in docs]
    pairs = itertools.combinations(range(len(docs)), 2)
    edges = [
        (a, b) for a, b in pairs if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    min_ids = min_ids_by_group(ids, reference_components(len(docs), edges))
    expected = [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]
    expected.sort(key=nulls_last)
    result_df = find_near_duplicates(make_df(spark, docs), minhash, block_size=8)
    assert rows(result_df, "doc_id", "n_shingles", "component_id", "kept") == expected


def make_profiled_nodes(spark, texts: list[str]):
    """Build one node per text, each in its own component and searched in all LSH bands."""
    profile = MinHash().profile(text_bytes()).alias("profile")
    nodes_df = make_df(spark, list(enumerate(texts))).select(
        F.col("doc_id").alias("node"), profile
    )
    bands = F.sequence(F.lit(0), F.lit(MinHash().n_halves - 1)).alias("bands")
    return settle(
        nodes_df.select("node", F.col("node").alias("component"), "profile.*", bands)
    )


def test_components_match_brute_force(spark):
    cluster = [
        replace_random_words(make_text(1, 120), seed, seed % 6) for seed in range(90)
    ]
    chain = [make_text(2, 120)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 2))
    at_threshold = [
        make_text(3, 83),
        make_text(3, 103),
        make_text(4, 82),
        make_text(4, 103),
    ]
    short_texts = ["a b", "A\tB", "a b c", "a b c d", "a b c d a b c d", "É", "é"]
    docs = [
        *enumerate(cluster + chain + at_threshold + short_texts),
        (None, chain[3]),
        *make_edge_case_docs(),
    ]
    assert_equals_brute_force(spark, docs, MinHash(shingle_words=4))


def test_finds_near_duplicates_in_buckets_skewed_by_common_passage(spark):
    # The first text is a substring of all the others, so it lands in nearly every bucket they share.
    passage = make_text(5, 100)
    variants = [f"{passage} {make_text(seed, 9)}" for seed in range(100, 140)]
    texts = [make_text(5, 86), *variants]
    assert_equals_brute_force(
        spark, list(enumerate(texts)), MinHash(n_halves=3, hashes_per_half=1)
    )


def test_sketch_upper_bounds_keep_all_matches_and_prune_dissimilar_pairs(spark):
    cases = itertools.product(
        [20, 60, 66, 125, 131, 250, 500], [0, 5, 12, 25], [0, 1, 3, 8, 20]
    )
    pairs = [
        (
            make_text(n, n),
            replace_random_words(make_text(n, n + n_extra), n_extra, n_edits),
        )
        for n, n_extra, n_edits in cases
    ]
    minhash = MinHash()
    docs_df = make_df(spark, list(enumerate(itertools.chain(*pairs))))
    profile_table = docs_df.select(
        "doc_id", minhash.profile(text_bytes()).alias("profile")
    ).toArrow()
    profiles = profile_table.sort_by("doc_id")["profile"].combine_chunks()
    left_indices = 2 * np.arange(len(pairs))
    for pair, upper_bound in zip(
        pairs, minhash.ceilings(profiles, left_indices, left_indices + 1), strict=True
    ):
        a, b = (make_shingles(text, 5) for text in pair)
        assert upper_bound >= 100 * len(a & b) / len(a | b)
        assert upper_bound < 80 or len(a & b) / len(a | b) > 0.6


def test_large_cluster_needs_few_candidate_pairs_and_none_once_merged(spark):
    nodes_df = make_profiled_nodes(
        spark, [replace_random_words(make_text(8, 300), seed, 1) for seed in range(400)]
    )
    pairs = rows(promising_pairs(nodes_df, MinHash(), block_size=64), "node", "other")
    assert len(pairs) < 3 * 400
    assert Counter(reference_components(400, pairs)).most_common(1)[0][1] >= 398
    assert open_pairs(
        nodes_df.withColumn("component", F.lit(0).cast("long")), MinHash(), 64
    ).isEmpty()


def test_candidates_include_each_cross_component_edge_once_regardless_of_block_size(
    spark,
):
    texts = [
        replace_random_words(make_text(9, 200), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    nodes_df = make_profiled_nodes(spark, texts).withColumn(
        "component", F.least("node", F.lit(25))
    )
    shingle_sets = [make_shingles(text, 5) for text in texts]
    edges = {
        (a, b)
        for b in range(25)
        for a in range(b + 1, 60)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    }
    small_block_pairs, large_block_pairs = (
        rows(open_pairs(nodes_df, MinHash(), size), "node", "other") for size in (2, 99)
    )
    assert small_block_pairs == large_block_pairs == sorted(set(large_block_pairs))
    assert edges <= set(small_block_pairs) and 0 < len(small_block_pairs) < 1.3 * len(
        edges
    )


def test_miss_probabilities_match_documented_values():
    assert 1 / MinHash().miss_probability(0.8) == pytest.approx(2300, rel=0.02)
    assert 1 / MinHash().miss_probability(0.9) == pytest.approx(13e6, rel=0.02)


def test_keeps_one_unchanged_row_per_component(spark):
    text = make_text(6, 200)
    other_text = make_text(7, 200)
    docs = [
        (2, text),
        (2, text),
        (2, replace_random_words(text, 1, 1)),
        (5, text),
        (2, other_text),
        (8, ""),
        (9, ""),
    ]
    input_df = make_df(spark, docs)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert rows(deduped_df, "doc_id") == [(2,), (2,), (8,), (9,)]
    assert (other_text,) in rows(deduped_df, "text")


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0
