"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F

from batchwright.llm.corpus import text_bytes
from batchwright.llm.substring_dedup import PART_BYTES, remove_duplicate_substrings
from tests.llm.corpora import (
    make_edge_case_docs,
    reference_substring_dedup,
    replace_random_words,
    make_df,
    make_text,
)
from tests.support import rows


def corpus() -> list[tuple]:
    passage = make_text(1, 60, "abcé語")
    rng = random.Random(2)
    texts = [
        f"{make_text(seed, seed % 30)} {passage} {make_text(-seed, 9)}"
        for seed in range(100, 150)
    ]
    texts += [
        replace_random_words(make_text(3, 300), seed, seed % 8) for seed in range(30)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=600)) for _ in range(8)]
    texts += [f"<{make_text(4, 40)[:size]}>" for size in (98, 99, 100)] + [
        make_text(4, 40)
    ]
    texts += ["z" * size for size in (99, 99, 100, 101)] + ["yz" * 51, "la " * 40_000]
    texts += [
        make_text(5, 40)[:60],
        make_text(5, 40)[60:120],
        make_text(5, 40),
        make_text(9005, 12_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, passage), (None, passage), *make_edge_case_docs()]


@pytest.mark.parametrize(
    "window, part_bytes", [(100, PART_BYTES), (100, 700), (25, 3000)]
)
def test_removed_spans_match_brute_force(spark, window, part_bytes):
    input_df = make_df(spark, corpus())
    result_df = remove_duplicate_substrings(input_df, window, part_bytes)
    assert result_df.columns == [*input_df.columns, "removed"]
    sorted_df = result_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(text_bytes()))
    actual = sorted_df.toArrow().to_pylist()
    assert len(actual) == len(corpus())
    expected = reference_substring_dedup(
        [(row["doc_id"], row["text"]) for row in actual], window
    )
    assert [(row["removed"], row["kept_bytes"]) for row in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(make_df(spark, []))) == []
