"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from batchwright.cli import build_parser, main
from tests.sheet_files import make_csv_file, workbook_grid
from tests.support import build_arrow_table, at, rows


def test_rejects_holds_option_for_job_that_does_not_use_it():
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            ["case_export", "--output", "exports", "--holds", "2"]
        )


def test_exports_workbooks_from_sheets_directory(
    spark, crm, folder_of, tmp_path, output, capsys
):
    sheets_dir = tmp_path / "sheets"
    sheets_dir.mkdir()
    (sheets_dir / "approved.csv").write_bytes(make_csv_file("100#1,2024,2,8"))
    args = ["case_workbooks_from_sheets", "--data", folder_of(crm), "--output", output]
    options = ["--sheets", str(sheets_dir), "--holds", "1", "--file-prefix", "Wave"]
    assert main([*args, *options, "--launch-date", "2025-06-01"], spark) == 0

    workbook_name = "Wave - Japan - Batch 9 - Entities, Cases and RO"
    assert workbook_name in capsys.readouterr().out
    _, record = workbook_grid(Path(output, f"{workbook_name}.xlsx").read_bytes())
    assert (record[1], record[17]) == ("100#1", "2025-06-01")


def test_exports_contacts_for_ad_hoc_request(spark, crm, folder_of, output):
    args = ["contact_export_for_cases", "--data", folder_of(crm), "--result", output]
    request_args = [
        "--country",
        "Philippines",
        "--batch",
        "12",
        "--cases",
        "500#1",
        "100#1",
    ]
    assert main([*args, *request_args], spark) == 0
    assert rows(spark.read.parquet(output), "contact_id", "contact_tags") == [
        (6, "Philippines,Batch 12,Send Scheduled Emails")
    ]


def test_job_keyword_arguments_are_exposed_as_cli_options(
    spark, crm, folder_of, output
):
    args = ["in_country", "--data", folder_of(crm), "--result", output]
    assert main([*args, "--country", "Philippines"], spark) == 0
    actual = rows(spark.read.parquet(output), "model_type", "model_id")
    assert actual == [("Case", 5), ("Entity", 5)]
    parsed_args = build_parser().parse_args(
        ["approval_propensity", "--cutoff", "2024-02-01"]
    )
    assert parsed_args.cutoff == at("2024-02-01")


def test_missing_column_fails_instead_of_reading_as_null(spark, crm, folder_of, capsys):
    data_dir = folder_of(crm)
    incomplete_tags = build_arrow_table("tags", crm["tags"]).drop_columns("deleted_at")
    pq.write_table(incomplete_tags, f"{data_dir}/tags.parquet")
    assert main(["tag_profile", "--data", data_dir], spark) == 1
    assert "tags lacks the columns deleted_at" in capsys.readouterr().err


def test_reports_error_without_traceback(spark, crm, folder_of, capsys):
    assert (
        main(["batch_plan", "--data", folder_of(crm), "--holds", "2", "7"], spark) == 1
    )
    assert capsys.readouterr().err == "error: hold numbers name no country: 7\n"
