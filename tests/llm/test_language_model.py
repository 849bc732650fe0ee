"""Tests for the sharded n-gram model, using a dictionary-based model as the reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwright import InputError
from batchwright.llm.lm.model import NgramModel, NgramSettings, score_corpus
from batchwright.llm.lm.ngrams import dequantise, quantise
from tests.llm.corpora import make_edge_case_docs, make_df
from tests.support import nulls_last, rows

END_TOKEN = b" "
COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = (
        [END_TOKEN] * (order - 1) + (text or "").encode().lower().split() + [END_TOKEN]
    )
    return list(zip(*(padded[offset:] for offset in range(order))))


class ReferenceModel:
    def __init__(self, texts: list, settings: NgramSettings):
        self.order = settings.order
        self.discount = settings.discount
        orders = range(1, self.order + 1)
        self.counts = Counter(
            g for text in texts for n in orders for g in ngrams(text, n)
        )
        self.totals, self.successors = Counter(), Counter(
            gram[:-1] for gram in self.counts
        )
        for gram, count in self.counts.items():
            self.totals[gram[:-1]] += count

    def probability(self, gram: tuple) -> float:
        total = self.totals[gram[:-1]]
        successors = self.successors[gram[:-1]]
        if not total:
            return self.probability(gram[1:])
        discounted_prob = max(self.counts[gram] - self.discount, 0) / total
        backoff_weight = self.discount * successors / total
        if len(gram) == 1:
            return discounted_prob + backoff_weight / (successors + 1)
        discounted_prob, backoff_weight = (
            p and dequantise(quantise(np.float64(p)))
            for p in (discounted_prob, backoff_weight)
        )
        return discounted_prob + backoff_weight * self.probability(gram[1:])

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        counts = [self.counts[gram] for gram in ngrams(text, 1)]
        smoothed_total = self.totals[()] + 0.1 * (self.successors[()] + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(min(self.probability(g), 1)) for g in ngrams(text, self.order)
        )
        return doc_id, len(counts), sum(map(bool, counts)), base_score, score


def make_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    phrases = ["of THE", "of the same", "a b c", *(f"w{n}" for n in range(150))]
    weights = [40, 10, 10, *(5 / (n + 1) for n in range(150))]
    lengths = rng.choices(range(26), k=count)
    return [" ".join(rng.choices(phrases, weights, k=length)) for length in lengths]


def assert_scores_match(
    scores_df, reference: ReferenceModel, docs: list[tuple]
) -> None:
    def sort_key(row: tuple) -> list:
        return nulls_last((*row[:3], round(row[3], 6), row[4]))

    expected = sorted((reference.row(*doc) for doc in docs), key=sort_key)
    actual = sorted(rows(scores_df, *COLUMNS), key=sort_key)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(), NgramSettings(order=4, block_bytes=3000, shard_size=2000)],
)
def test_scores_match_reference_model_regardless_of_sharding(spark, settings):
    docs = [*enumerate(make_sentences(0, 300)), *make_edge_case_docs()]
    reference = ReferenceModel(
        [text for doc_id, text in docs if doc_id is not None and doc_id % 5], settings
    )
    model, scores_df = score_corpus(
        make_df(spark, docs), F.col("doc_id") % 5 != 0, settings=settings
    )
    assert_scores_match(scores_df, reference, docs)
    assert model.vocabulary.n_tokens == reference.totals[()]
    assert all(
        ngram_table.frequent for ngram_table in model.orders if ngram_table.n_shards > 1
    )


def test_multi_pass_scores_match_reference_even_with_empty_pass(spark):
    settings = NgramSettings(order=3, shard_size=200, max_passes=3)
    docs = list(enumerate(make_sentences(4, 300)))
    model, scores_df = score_corpus(
        make_df(spark, docs).repartition(2), F.lit(True), settings=settings
    )
    assert settings.n_passes(model.vocabulary.n_tokens) == 3
    assert_scores_match(
        scores_df, ReferenceModel([text for _, text in docs], settings), docs
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    settings = NgramSettings(order=3, shard_size=1000)
    model_dir = str(tmp_path / "the model")
    texts = make_sentences(1, 100)
    NgramModel.fit(make_df(spark, list(enumerate(texts))), model_dir, settings)
    unseen_docs = [*enumerate(make_sentences(2, 50)), *make_edge_case_docs()]
    scores_df = NgramModel.load(spark, model_dir).score(make_df(spark, unseen_docs))
    assert_scores_match(scores_df, ReferenceModel(texts, settings), unseen_docs)
    with pytest.raises(InputError, match="already"):
        NgramModel.fit(make_df(spark, unseen_docs), model_dir)


@pytest.mark.parametrize(
    "context", [(END_TOKEN, END_TOKEN), (b"of", b"the"), (b"w9", b"w3"), (b"?", b"?")]
)
def test_quantised_probabilities_sum_to_approximately_one(context):
    reference = ReferenceModel(make_sentences(3, 300), NgramSettings(order=3))
    outcomes = [gram for gram in reference.counts if len(gram) == 1] + [(b"unknown",)]
    assert sum(
        reference.probability(context + word) for word in outcomes
    ) == pytest.approx(1, abs=0.03)


def test_handles_empty_training_set_and_empty_input(spark):
    settings = NgramSettings(order=2)
    _, scores_df = score_corpus(
        make_df(spark, [(1, "a b"), (2, None)]), F.lit(False), settings=settings
    )
    assert rows(scores_df, *COLUMNS) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert (
        score_corpus(make_df(spark, []), F.lit(True), settings=settings)[1].count() == 0
    )
