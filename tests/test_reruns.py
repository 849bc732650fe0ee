"""Test job reruns against an existing output folder, including incremental reads."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchwright import ExportSettings, InputError
from batchwright.cli import main
from batchwright.plans.intake.approvals import approvals_upsert
from batchwright.plans.launch.whole_launch import launch_run
from batchwright.plans.upkeep import profiles
from batchwright.sinks.manifest import record_outputs
from batchwright.storage import stored_table
from batchwright.storage.stored_table import StoredTable
from batchwright.streaming.tags import stream_tag_profile
from tests.sheet_files import make_csv_file
from tests.small_crm import RECEIVED_AT, link
from tests.support import build_arrow_table, assert_tables_equal, at, rows


def count_scanned_rows(df) -> int:
    """Execute `df` and count the rows output by its Parquet scans, before downstream filters."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def test_incremental_upsert_matches_full_load(spark, folder_of, output):
    later = at("2024-05-01")
    approvals = [("1#1", "old", 1, 1, RECEIVED_AT)]
    files = [("a.csv", RECEIVED_AT, make_csv_file("2#1,sheet,2,2", "3#1,sheet,3,3"))]
    initial_source = folder_of({"approvals": approvals, "approval_files": files})
    approvals_upsert(spark, initial_source, output=output)

    approvals += [("2#1", "loaded", 2, 2, RECEIVED_AT), ("3#1", "new", 3, 3, later)]
    approvals.append(("4#1", "new", 4, 4, later))
    files.append(("b.csv", later, make_csv_file("1#1,sheet,1,1", "5#1,sheet,5,5")))
    updated_source = folder_of({"approvals": approvals, "approval_files": files})
    rerun_df = approvals_upsert(spark, updated_source, output=output)
    assert rows(rerun_df, "case_id", "source_file", "action") == [
        ("1#1", "b.csv", "updated"),
        ("2#1", "a.csv", "updated"),
        ("3#1", None, "kept"),
        ("4#1", None, "kept"),
        ("5#1", "b.csv", "inserted"),
    ]
    assert_tables_equal(rerun_df, approvals_upsert(spark, updated_source))


def test_refresh_aggregates_only_records_changed_since_last_run(
    spark, crm, folder_of, output, monkeypatch
):
    crm["model_tags"] += [
        link("Case", n, 10, created_at=at(f"2024-11-0{n}")) for n in (3, 4)
    ]
    profiles.tag_profile_refresh(spark, folder_of(crm), output=output)

    aggregated_keys = set()
    full_profiles = profiles.full_profiles

    def spy_full_profiles(links, tags):
        aggregated_keys.update(rows(links, "model_type", "model_id"))
        return full_profiles(links, tags)

    monkeypatch.setattr(profiles, "full_profiles", spy_full_profiles)
    crm["model_tags"].append(link("Case", 5, 10, created_at=at("2024-12-01")))
    late_cutoff_kwargs = {"output": output, "cutoff": at("2030-01-01")}
    changes_df = profiles.tag_profile_refresh(
        spark, folder_of(crm), **late_cutoff_kwargs
    )
    assert rows(changes_df, "model_id", "change_type", "region") == [
        (5, "update", "Kanto")
    ]
    # Case 4 falls exactly on the stored cutoff. More links could share that timestamp, so it is reread.
    assert aggregated_keys == {("Case", 4), ("Case", 5)}


def test_single_new_link_scans_fraction_of_large_table(
    spark, crm, tmp_path, output, monkeypatch
):
    pq.write_table(build_arrow_table("tags", crm["tags"]), tmp_path / "tags.parquet")
    links_dir = tmp_path / "model_tags.parquet"
    links_dir.mkdir()
    initial_links = [link("Case", n, 1) for n in range(400_000)]
    pq.write_table(
        build_arrow_table("model_tags", initial_links), links_dir / "first.parquet"
    )
    stream_tag_profile(spark, str(tmp_path), output=output)

    scan_counts = []
    read_around = StoredTable.read_around

    def spy_read_around(table, keys_df):
        scan_counts.append(count_scanned_rows(read_around(table, keys_df)))
        return read_around(table, keys_df)

    monkeypatch.setattr(StoredTable, "read_around", spy_read_around)
    pq.write_table(
        build_arrow_table("model_tags", [link("Case", 123_456, 30)]),
        links_dir / "next.parquet",
    )
    result_df = stream_tag_profile(spark, str(tmp_path), output=output).dropna(
        subset="decision"
    )
    assert rows(result_df, "model_id", "country", "decision") == [
        (123_456, "Japan", "Pursue")
    ]
    assert 0 < sum(scan_counts) < len(initial_links) / 15


def test_small_deltas_compact_without_rewrite_and_own_versions_expire(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    large_df = spark.range(50_000).withColumn("value", F.xxhash64("id"))
    StoredTable(spark, output, "values", ["id"]).replace(large_df).merge(
        large_df.where("id = 9")
    )

    table = StoredTable(spark, output, "values", ["id"], ordered_by="id", expire=True)
    for i in range(3):
        updates_df = large_df.where("id = 7").withColumn("value", F.lit(i).cast("long"))
        table.merge(updates_df, remove=large_df.where(F.col("id") == i))
    assert rows(table.read_around(large_df.where("id = 7"))) == [(7, 2)]
    assert table.read().agg(F.min("id"), F.count("*")).first() == (3, 49_997)
    assert sorted(version.name[8:] for version in Path(table.path).iterdir()) == [
        "1-full",
        "2-changes",
        "6-folded",
        "7-changes",
        "8-folded",
    ]


def test_resuming_launch_with_different_settings_raises(spark, crm, folder_of, output):
    source = folder_of(crm)
    changed_settings = ExportSettings(launch_date=date(2030, 1, 1))
    launch_run(spark, source, output=output)
    with pytest.raises(InputError, match="other settings.*2025-01-15"):
        launch_run(spark, source, output=output, settings=changed_settings)


def test_cli_shows_latest_run_when_manifest_is_large(
    spark, crm, folder_of, output, capsys
):
    old_output_exprs = [
        "'Chile' country",
        "'Contacts' kind",
        "id batch",
        "'old' output_name",
        "id n_rows",
    ]
    record_outputs(spark.range(1500).selectExpr(*old_output_exprs), output)
    assert (
        main(["contact_export", "--data", folder_of(crm), "--output", output], spark)
        == 0
    )
    assert "Export - Japan - Batch 9 - Contacts" in capsys.readouterr().out
