"""Tests for launch workbooks, request files and key lists. Exported files are read back without Spark."""

import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchwright import InputError
from batchwright.plans.history.launches import launch_backfill
from batchwright.plans.launch.cases import case_export
from batchwright.plans.launch.contacts import (
    contact_export,
    contact_export_for_cases,
    contact_export_from_key_sheets,
    contact_request_files,
)
from batchwright.plans.launch.whole_launch import launch_run, launch_workbooks
from batchwright.sources.schemas import OPTIONAL_COLUMNS
from batchwright.sources.sheets import decode_sheets, sheet_rows
from batchwright.sources.tables import Tables
from batchwright.storage.stored_table import StoredTable
from tests.sheet_files import make_csv_file, make_text_row, workbook, workbook_grid
from tests.small_crm import RECEIVED_AT
from tests.support import configured, read_csv_rows, rows

HEADER = ["contact.id", "contact.tags"]


def write_tables_without_columns(
    data_dir: str, *columns: str, tables: str = "*"
) -> str:
    for path in Path(data_dir).glob(f"{tables}.parquet"):
        table = pq.read_table(path)
        pq.write_table(table.drop_columns(set(columns) & set(table.column_names)), path)
    return data_dir


def read_output_rows(output_dir: str, name: str) -> list[list[str]]:
    grid = workbook_grid((Path(output_dir) / f"Export - {name}.xlsx").read_bytes())
    return [list(row.values()) for row in grid]


def test_launch_writes_three_workbooks_per_country(spark, crm, folder_of, output):
    exported_df = launch_workbooks(
        spark,
        write_tables_without_columns(folder_of(crm), *OPTIONAL_COLUMNS),
        output=output,
    )
    japan_df = exported_df.where("country = 'Japan'")
    assert rows(japan_df, "kind", "row_no", "batch", "record_id", "case_id") == [
        ("All Contacts", 1, 10, 1, None),
        ("All Contacts", 2, 10, 2, None),
        ("Contacts", 1, 10, 1, None),
        ("Entities, Cases and RO", 1, 10, 1, "100#1"),
    ]
    # Case 100#2 is tagged with both Japan and Peru; the lexicographically greatest name is used.
    peru_cases = rows(
        exported_df.where("country = 'Peru' AND case_id IS NOT NULL"),
        "row_no",
        "case_id",
    )
    assert peru_cases == [(1, "100#2"), (2, "300#1"), (3, "300#1")]
    assert len(list(Path(output).glob("*.xlsx"))) == 12
    held_batch_tags = "Peru,Batch 2,Send Scheduled Emails"
    assert read_output_rows(output, "Peru - Batch 2 - Contacts") == [
        HEADER,
        ["4", held_batch_tags],
        ["5", held_batch_tags],
    ]
    assert read_output_rows(output, "Philippines - Batch 2 - All Contacts") == [HEADER]


def test_timestamp_columns_are_required_only_by_jobs_that_use_them(
    spark, crm, folder_of
):
    data_dir = write_tables_without_columns(folder_of(crm), *OPTIONAL_COLUMNS)
    assert case_export(spark, data_dir).count() == 5
    assert contact_export(spark, data_dir).count() == 4
    assert launch_run(spark, data_dir).agg(F.sum("n_rows")).first()[0] == 9
    with pytest.raises(AnalysisException, match="received_at"):
        launch_backfill(spark, data_dir)


def test_missing_column_fails_before_writing_output(spark, crm, folder_of, output):
    with pytest.raises(InputError, match="cases lacks the columns deleted_at"):
        case_export(
            spark,
            write_tables_without_columns(folder_of(crm), "deleted_at", tables="cases"),
            output=output,
        )
    assert not Path(output).exists()


def test_writes_one_file_per_complete_request_and_overwrites_on_rerun(
    spark, crm, folder_of, output
):
    crm["export_requests"] = [
        (1, "Peru", 7, ["400#1", "300#1", "300#1", None, "100#1"]),
        (2, "peru", 7, ["300#1"]),
        (3, "Peru", None, ["300#1"]),
        (4, "Peru", 7, None),
    ]
    exported_df = contact_request_files(spark, folder_of(crm), output=output)
    assert rows(exported_df, "request_id", "row_no", "contact_id") == [
        (1, 1, 4),
        (1, 2, 5),
    ]
    tags = "Peru,Batch 7,Send Scheduled Emails"
    assert read_output_rows(output, "Request 1 - Contacts") == [
        HEADER,
        ["4", tags],
        ["5", tags],
    ]
    assert read_output_rows(output, "Request 2 - Contacts") == [HEADER]
    assert len(list(Path(output).glob("*.xlsx"))) == 2
    incomplete_df = StoredTable(spark, output, "incomplete_requests").read()
    assert rows(incomplete_df, "request_id") == [(3,), (4,)]

    crm["export_requests"] = [(1, "Japan", 8, [])]
    assert contact_request_files(spark, folder_of(crm), output=output).isEmpty()
    assert read_output_rows(output, "Request 1 - Contacts") == [HEADER]


def test_key_lists_accept_any_header(spark, crm, folder_of, output):
    crm["approval_files"] = [
        ("list.csv", RECEIVED_AT, b"100#1\n400#1\n\n,700#1\n 500#1\n400#1\n"),
        (
            "list.xlsx",
            RECEIVED_AT,
            workbook(make_text_row("Key", "case.id") + make_text_row("300#1", "100#1")),
        ),
        ("list.txt", RECEIVED_AT, b"Cases\n100#1\n"),
    ]
    exported_df = contact_export_from_key_sheets(spark, folder_of(crm), output=output)
    tags = "Peru,Batch 2,Send Scheduled Emails"
    assert rows(exported_df) == [("Peru", 2, 1, 4, tags), ("Peru", 2, 2, 5, tags)]
    assert read_csv_rows(Path(output, "contacts/country=Japan/batch=9")) == [HEADER]
    assert rows(StoredTable(spark, output, "quarantine").read(), "file_name") == [
        ("list.txt",)
    ]


def test_bare_carriage_return_is_preserved_in_csv_field(spark, folder_of):
    files = [
        ("a.csv", RECEIVED_AT, make_csv_file("1#1,20\r22,3,4", '2#1,"a\rb\r\nc",5,6'))
    ]
    decoded_df = decode_sheets(
        Tables(spark, folder_of({"approval_files": files})).approval_files
    )
    years = rows(sheet_rows(decoded_df), "case_id", "machines_approved_for_engagement")
    assert years == [("1#1", "20\r22"), ("2#1", "a\rb\r\nc")]


def test_many_requests_for_one_large_entity_do_not_skew_partitions(
    spark, crm, folder_of
):
    crm["contacts"] = [(100 + n, 1) for n in range(1500)]
    crm["export_requests"] = [(n, "Japan", 1, ["100#1"]) for n in range(60)]
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, cluster_like_conf):
        exported_df = contact_export_for_cases(spark, folder_of(crm))
        table = exported_df.withColumn("task", F.spark_partition_id()).toArrow()
    expected = [(request_id, 100 + n) for request_id in range(60) for n in range(1500)]
    assert rows(table, "request_id", "contact_id") == expected
    partition_sizes = table["task"].value_counts().field("counts").to_pylist()
    assert len(partition_sizes) > 12
    assert max(partition_sizes) <= 3 * statistics.median(partition_sizes)
