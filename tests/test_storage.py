"""Test staging, stored tables and table maintenance jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from batchwright import InputError, Tables
from batchwright.plans.upkeep.entity_fields import entity_fields_upsert
from batchwright.plans.upkeep.links import import_tag_merge, tag_link_compaction
from batchwright.plans.upkeep.profiles import tag_profile, tag_profile_refresh
from batchwright.storage import stored_table
from batchwright.storage.folders import exists, resolve_output_folder, staging_scope
from batchwright.storage.staging import pin, stage
from batchwright.storage.stored_table import StoredTable
from tests.support import assert_tables_equal, rows


def pairs(spark, *values):
    return spark.createDataFrame(list(values), "key int, value string")


def make_fake_session(master: str, config: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=config, sparkContext=context)


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in staged_df.inputFiles()[0]


def test_staging_scope_cleans_up_only_its_own_files(spark):
    before_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_df = stage(spark.range(3))
    after_df = stage(spark.range(3))
    files_exist = [
        exists(spark, df.inputFiles()[0]) for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    config = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert resolve_output_folder(make_fake_session("yarn", config), None).startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        resolve_output_folder(make_fake_session("yarn", {}), None)


def test_pin_stages_all_rows_when_max_rows_is_exceeded(spark):
    assert not pin(spark.range(5), max_rows=5).inputFiles()
    large_df = pin(spark.range(50), max_rows=5)
    assert large_df.inputFiles()
    assert large_df.count() == 50


def test_merge_upserts_and_deletes_by_key(spark, output):
    table = StoredTable(spark, output, "pairs", keys=["key"])
    snapshot_df = table.merge(pairs(spark, (1, "a"), (2, "a"), (None, "a"))).read()
    table.merge(pairs(spark, (None, "b"), (3, "b")), remove=pairs(spark, (1, None)))
    assert rows(table.read()) == [(2, "a"), (3, "b"), (None, "b")]
    table.merge(pairs(spark, (1, None)), remove=pairs(spark, (3, None)))
    reopened = StoredTable(spark, output, "pairs")
    assert rows(reopened.read()) == [(1, None), (2, "a"), (None, "b")]
    assert rows(snapshot_df) == [(1, "a"), (2, "a"), (None, "a")]


def test_uncommitted_write_is_ignored(spark, output):
    table = StoredTable(spark, output, "pairs").replace(pairs(spark, (1, "a")))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    pairs(spark, (9, "z")).write.options(**no_success_marker).parquet(
        f"{table.path}/v00000002-full"
    )
    assert rows(table.read()) == [(1, "a")]
    assert rows(table.merge(pairs(spark, (1, "b"))).read()) == [(1, "a"), (1, "b")]


def test_pending_changes_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = StoredTable(spark, output, "pairs", keys=["key"])
    for i in range(3):
        table.merge(pairs(spark, (i, "own"), (9, str(i))))
    assert rows(table.read()) == [(0, "own"), (1, "own"), (2, "own"), (9, "2")]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "v00000004-full"
    }


def test_refresh_matches_full_profile_and_is_idempotent(spark, awkward_dir, output):
    assert not tag_profile_refresh(spark, awkward_dir, output=output).isEmpty()
    assert tag_profile_refresh(spark, awkward_dir, output=output).isEmpty()
    profiles_table = StoredTable(spark, output, "profiles")
    assert_tables_equal(profiles_table.read(), tag_profile(spark, awkward_dir))


def test_tag_merge_is_idempotent(spark, crm, folder_of, output):
    crm["tags"].append((40, "Send Scheduled Emails", 5))
    source = folder_of(crm)
    first_counts, second_counts = (
        dict(
            rows(
                import_tag_merge(spark, source, output=output).groupBy("action").count()
            )
        )
        for _ in range(2)
    )
    n_inserted = first_counts.pop("inserted")
    assert second_counts == {
        **first_counts,
        "present": first_counts["present"] + n_inserted,
    }
    links_df = StoredTable(spark, output, "model_tags").read()
    assert links_df.exceptAll(Tables(spark, source).model_tags).count() == n_inserted
    assert links_df.count() == len(crm["model_tags"]) + n_inserted
    unknown_tags = set(
        rows(StoredTable(spark, output, "unknown_tags").read(), "tag_name")
    )
    assert unknown_tags == {("Batch 3",), ("Client Approved",)}


def test_entity_fields_upsert_overwrites_only_exported_entities(
    spark, crm, folder_of, output
):
    entity_fields_upsert(spark, folder_of(crm), output=output)
    single_approval_source = folder_of({**crm, "approvals": crm["approvals"][:1]})
    fields_df = entity_fields_upsert(spark, single_approval_source, output=output)
    assert rows(fields_df, "entity_id", "case_id", "actionable_machines", "n_rows") == [
        (1, "100#1", 3, 1),
        (3, "300#1", 4, 2),
        (7, "700#1", None, 1),
    ]


def test_compaction_preserves_total_link_count(spark, awkward_dir, output):
    n_live = (
        tag_link_compaction(spark, awkward_dir, output=output)
        .agg(F.sum("n_live"))
        .first()[0]
    )
    n_archived = StoredTable(spark, output, "archived_links").read().count()
    assert n_live + n_archived == Tables(spark, awkward_dir).model_tags.count()
