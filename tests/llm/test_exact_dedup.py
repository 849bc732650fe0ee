"""Tests for exact deduplication, both within a corpus and against a saved history index."""

from unittest import mock

from batchwright.llm.corpus import select_kept_rows, text_digest
from batchwright.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from batchwright.llm.scratch import settle
from tests.llm.corpora import make_edge_case_docs, make_df
from tests.support import nulls_last, rows


def test_duplicate_groups_match_brute_force(spark):
    docs = [(n, f"Text {n % 90}" if n % 3 else "hot") for n in range(300)]
    docs += [(n, f"TEXT {n % 200}") for n in range(300, 700)]
    docs += [
        (-5, "É"),
        (-6, "é"),
        (-7, "hot "),
        (None, "HOT"),
        *make_edge_case_docs()[:-1],
    ]
    groups: dict[bytes, list] = {}
    for doc_id, text in docs:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (doc_id, keep_id, len(ids), n == ids.index(keep_id))
            for n, doc_id in enumerate(ids)
        ]

    result_df = find_exact_duplicates(make_df(spark, docs), block_size=16)
    expected.sort(key=nulls_last)
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_history_takes_precedence_and_new_texts_are_deduplicated_within_batch(
    spark, tmp_path
):
    history_df = make_df(
        spark, [(n, f"old {n}") for n in range(200)] + [(None, "unnamed")]
    )
    DigestIndex.build(history_df, block_size=32).save(str(tmp_path / "index"))
    history = DigestIndex.load(spark, str(tmp_path / "index"))

    new_docs = [(1000 + n, f"new {n}") for n in range(200)]
    batch = [(900, "OLD 7"), (901, "unnamed"), (902, "new 0"), (3, "old 3"), *new_docs]
    assert rows(
        find_exact_duplicates(make_df(spark, batch), history),
        "doc_id",
        "keep_id",
        "kept",
    ) == [
        (3, 3, True),
        (900, 7, False),
        (901, None, False),
        (902, 1000, False),
        *[(doc_id, doc_id, True) for doc_id, _ in new_docs],
    ]


def test_extending_history_preserves_keep_ids_and_adds_new_texts(spark):
    old_docs = [(n, f"text {n}") for n in range(100)] + [(None, "unnamed")]
    new_docs = [(1000 + n, f"TEXT {n}") for n in range(50, 150)] + [
        (500, "text 149"),
        (7, "unnamed"),
    ]
    history = DigestIndex.build(make_df(spark, []))
    for docs in (old_docs, new_docs):
        history = history.extended(make_df(spark, docs), block_size=16)

    query_docs = [(n, f"text {n}") for n in range(151)] + [(151, "unnamed")]
    expected_keep_ids = [*range(100), *range(1100, 1150), 150, None]
    result_df = find_exact_duplicates(make_df(spark, query_docs), history)
    assert rows(result_df, "doc_id", "keep_id") == list(enumerate(expected_keep_ids))


def test_keeps_one_unchanged_row_per_text(spark):
    docs = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (3, ""),
    ]
    input_df = make_df(spark, docs)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    actual = {
        (doc_id, text or "", extra)
        for doc_id, text, extra in rows(deduped_df, "doc_id", "text", "row")
    }
    assert actual == {
        (2, "A", "extra"),
        (2, "b", "extra"),
        (3, "", "extra"),
        (None, "c", "extra"),
    }
    assert deduped_df.count() == 4


def test_texts_are_shuffled_once_when_kept_ids_cannot_be_broadcast(spark):
    docs_df = settle(make_df(spark, [(1, "a"), (None, "b"), (None, "b"), (2, "c")]))
    kept_keys_df = docs_df.where("text < 'c'").select(
        "doc_id", text_digest().alias("digest")
    )
    with mock.patch(
        "batchwright.llm.corpus.broadcast_if_small", lambda ids_df: ids_df.hint("merge")
    ):
        result_df = select_kept_rows(docs_df, kept_keys_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2
    assert rows(result_df, "doc_id", "text") == [(1, "a"), (None, "b")]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_df(spark, [])).count() == 0
