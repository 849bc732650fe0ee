"""Tests for the corpus jobs and the pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from batchwright.llm import jobs, plain_sql
from batchwright.llm.bpe import Tokenizer
from batchwright.llm.corpus import is_in_fold, read_table
from batchwright.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    make_edge_case_docs,
    reference_substring_dedup,
    replace_random_words,
    make_df,
    make_text,
)
from tests.support import assert_tables_equal, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_copy_groups, plain_sql.EXACT_COPY_GROUPS_SQL),
        (jobs.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_duplicate_groups_match_reference_sql(spark, folder, job, statement):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
        assert_tables_equal(
            job(spark, folder), connection.sql(statement).to_arrow_table()
        )


def test_shard_placement_covers_every_document(spark, folder, documents):
    placements = jobs.shard_placement(spark, folder).collect()
    assert sorted(row.doc_id for row in placements) == sorted(documents)
    assert {row.shard for row in placements} == set(range(16))
    for row in placements:
        data = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert row.grown_shard in (row.shard, 16)


def test_token_digests_match_hashes_of_token_ids_and_text(spark, folder, documents):
    encode = Tokenizer.load().encode
    encoded = [
        (doc_id, encode(doc["text"]), doc["text"])
        for doc_id, doc in sorted(documents.items())
    ]
    assert rows(jobs.token_digests(spark, folder)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]


def test_repeated_passages_match_reference_substring_dedup(spark, folder, documents):
    docs = [(doc_id, doc["text"]) for doc_id, doc in sorted(documents.items())]
    sizes = [len(text.encode()) for _, text in docs]
    assert rows(jobs.repeated_passages(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, _), size, (spans, deduped) in zip(
            docs, sizes, reference_substring_dedup(docs, 100)
        )
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, folder, documents
):
    tokens = {
        doc_id: [*doc["text"].encode().lower().split(), None]
        for doc_id, doc in documents.items()
    }
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(b"%d" % doc_id) % 10 == 0
    }
    counts = Counter(
        token for doc_id in documents.keys() - held_out_ids for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    scored_rows = jobs.language_model_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(documents)
    assert {row.train_tokens for row in scored_rows} == {counts.total()}
    for row in scored_rows:
        train_counts = np.array([counts[token] for token in tokens[row.doc_id]])
        assert row.held_out == (row.doc_id in held_out_ids)
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((train_counts + 0.1) / smoothed_total).sum()
        )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert (
        sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_similar_vector_recall_against_brute_force_cosine_similarity(
    spark, data_root, tmp_path
):
    # The sample vectors are all far apart, so generate noisy copies near the similarity threshold.
    sample = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")[
        "embedding"
    ].to_pylist()
    noise = np.random.default_rng(0).normal(0, 0.45 * np.std(sample), np.shape(sample))
    vectors = np.concatenate([sample, sample + noise])
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    groups_df = jobs.similar_vector_groups(spark, str(tmp_path))
    ids, n_links = np.array(rows(groups_df, "vec_id", "n_links")).T
    assert ids.tolist() == list(range(len(vectors)))
    assert (
        n_links <= expected_n_links
    ).all() and n_links.sum() >= 0.98 * expected_n_links.sum() > 1000


def test_source_mixture_contains_about_one_epoch_of_unchanged_documents(
    spark, folder, documents
):
    mixed = jobs.source_mixture(spark, folder).toArrow()
    assert mixed["shuffle_key"].to_pylist() == sorted(mixed["shuffle_key"].to_pylist())
    copies = mixed.drop_columns(["copy", "shuffle_key"]).to_pylist()
    assert all(copy == documents[copy["doc_id"]] for copy in copies)
    total_chars = sum(doc["n_chars"] for doc in documents.values())
    assert sum(copy["n_chars"] for copy in copies) == pytest.approx(
        total_chars, rel=0.2
    )


def test_held_out_language_accuracy(spark, folder, documents):
    held_out_rows = jobs.language_predictions(spark, folder).where("held_out").collect()
    n_correct = sum(
        row.lang_pred == documents[row.doc_id]["lang"] for row in held_out_rows
    )
    assert n_correct >= 0.98 * len(held_out_rows) > 0


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs_df, labels_df.where(~is_in_fold(0, 4)), "toxic", split_top_grade=True
    )
    ground_truth_df = labels_df.where(is_in_fold(0, 4)).selectExpr(
        "doc_id", "toxic = 1 AS flagged"
    )
    outcomes = rows(
        model.grade(docs_df.join(ground_truth_df, "doc_id")), "flagged", "toxic"
    )
    true_positives = outcomes.count((True, True))
    assert true_positives >= 0.7 * (true_positives + outcomes.count((True, False)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((False, True)))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (n, make_text(n, 120), "aa", "web" if n % 4 else None) for n in range(100, 200)
    ]
    exact_dup = (1, make_text(100, 120).upper(), "aa", "web")
    near_dup = (300, replace_random_words(make_text(101, 120), 0, 1))
    docs_df = input_df = make_df(
        spark,
        [*clean_docs, exact_dup, near_dup, (2, "404", "aa"), *make_edge_case_docs()],
        DOCUMENTS_SCHEMA,
    )
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            [doc_id for doc_id, in rows(docs_df, "doc_id") if doc_id in range(1000)]
        )

    identified, exact_deduped, near_deduped, mixed, encoded = ids_per_stage
    assert identified == [1, *range(100, 200), 300]
    assert exact_deduped == identified[1:]
    assert near_deduped == exact_deduped[:-1]
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    assert encoded == mixed
    for doc_id, digest in rows(
        docs_df.where("doc_id BETWEEN 0 AND 999"), "doc_id", "decoded_sha256"
    ):
        assert digest == sha256(make_text(doc_id, 120))


def test_pipeline_runs_on_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
