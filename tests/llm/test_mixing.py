"""Tests for source mixing by Poisson replication: copy counts, source proportions and shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright import InputError
from batchwright.llm.mixing import mix_sources, poisson_quantiles, compute_source_rates
from tests.llm.corpora import make_edge_case_docs, make_df
from tests.support import rows

SCHEMA = "doc_id long, text string, source string"
QUANTILE_LEVELS = (np.arange(100_000) + 0.5) / 100_000


@pytest.fixture
def docs(spark):
    sources = ["web"] * 6000 + ["books"] * 1500 + [None] * 1500 + ["spam"] * 1000
    return make_df(
        spark, [(n, "same size", source) for n, source in enumerate(sources)], SCHEMA
    )


@pytest.mark.parametrize("mean", [0, 1e-3, 0.7, 12])
def test_quantiles_follow_poisson_distribution(mean):
    frequencies = np.bincount(
        poisson_quantiles(QUANTILE_LEVELS, mean), minlength=40
    ) / len(QUANTILE_LEVELS)
    pmf = [math.exp(-mean) * mean**count / math.factorial(count) for count in range(40)]
    assert frequencies == pytest.approx(pmf, abs=2e-5)


def test_large_mean_does_not_underflow():
    counts = poisson_quantiles(QUANTILE_LEVELS, 1e6)
    assert (counts.mean(), counts.var()) == pytest.approx((1e6, 1e6), rel=1e-3)


def test_source_proportions_match_weights_throughout_shuffled_output(docs):
    weights = {"web": 1, "books": 2, None: 1, "absent": 5}
    mixed = (
        mix_sources(docs, weights, epochs=2).select("source", "shuffle_key").toArrow()
    )
    assert mixed["shuffle_key"].to_pylist() == sorted(mixed["shuffle_key"].to_pylist())
    for half in (mixed[: len(mixed) // 2], mixed[len(mixed) // 2 :]):
        counts = Counter(half["source"].to_pylist())
        assert counts == pytest.approx(
            {"web": 2500, "books": 5000, None: 2500}, rel=0.07
        )


def test_default_weights_are_proportional_to_square_root_of_source_size(spark):
    input_df = make_df(spark, [(1, "é" * 4, "large"), (2, None, "small")], SCHEMA)
    assert rows(compute_source_rates(input_df)) == [
        ("large", 9, 0.75, pytest.approx(7.5 / 9)),
        ("small", 1, 0.25, 2.5),
    ]


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    def collect_mix(input_df, seed: int) -> list:
        return mix_sources(input_df, seed=seed).select("doc_id", "copy").collect()

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(7), 1)
        != collect_mix(docs, 2)
    )


def test_copy_numbers_are_contiguous_for_heavily_upsampled_document(docs):
    input_df = docs.withColumn(
        "source", F.when(F.col("doc_id") == 0, "rare").otherwise("web")
    )
    copies = rows(mix_sources(input_df, {"rare": 1}), "doc_id", "copy")
    assert copies == [(0, n) for n in range(len(copies))]
    assert len(copies) == pytest.approx(10_000, rel=0.04)


def test_edge_case_rows_are_copied_unchanged(spark):
    input_df = make_df(spark, make_edge_case_docs(), SCHEMA)
    mixed_df = mix_sources(input_df, epochs=20, numbered=False)
    assert mixed_df.columns == input_df.columns
    assert set(rows(mixed_df)) == set(rows(input_df))
    assert mix_sources(input_df.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [{}, {"absent": 1}, {"web": -1}, {"web": math.nan}])
def test_rejects_invalid_weights(docs, weights):
    with pytest.raises(InputError):
        mix_sources(docs, weights)
