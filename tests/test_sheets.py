"""Test approval file parsing against hand-built files and a naive reference parser."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from batchwright.plans.intake.approvals import approvals_upsert
from batchwright.plans.intake.sheets import (
    approval_csv_ingest,
    approval_file_audit,
    approval_workbook_ingest,
    approvals_ingest,
)
from batchwright.plans.launch.cases import case_workbooks_from_sheets
from batchwright.plans.launch.contacts import contact_workbooks_from_sheets
from batchwright.plans.plain_sql import with_shared_ctes
from batchwright.sinks.layouts import CASE_LAYOUT
from batchwright.storage.stored_table import StoredTable
from batchwright.streaming.sheets import stream_approval_files
from tests.sheet_files import (
    HEADERS,
    make_csv_file,
    decode,
    make_text_row,
    workbook,
    workbook_grid,
)
from tests.small_crm import RECEIVED_AT
from tests.support import build_arrow_table, assert_tables_equal, at, rows, run_sql

HEADER_ROW = make_text_row(*HEADERS)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sample_rows(sample_dir) -> list[tuple]:
    """Return (file_name, row_no, received_at, *cells) for every row in the sample sheets."""
    approval_files = pq.read_table(f"{sample_dir}/approval_files.parquet")
    return [
        (name, row_no, received_at, *cells)
        for name, received_at, content in rows(approval_files)
        for row_no, cells in enumerate(decode(name, content)[1], start=1)
    ]


@pytest.fixture(scope="module")
def sample_approvals(sample_rows):
    return build_arrow_table("approvals", [(*row[3:7], row[2]) for row in sample_rows])


def build_approval_files_table(contents: dict[str, bytes]) -> dict[str, list[tuple]]:
    return {
        "approval_files": [
            (name, RECEIVED_AT, content) for name, content in contents.items()
        ]
    }


@pytest.mark.parametrize(
    ("job", "ending"),
    [(approval_workbook_ingest, ".xlsx"), (approval_csv_ingest, ".csv")],
)
def test_ingest_matches_reference(spark, sample_dir, sample_rows, output, job, ending):
    expected = [row for row in sample_rows if row[0].lower().endswith(ending)]
    assert rows(job(spark, sample_dir, output=output)) == expected


def test_streaming_ingest_matches_reference(spark, sample_dir, sample_rows, output):
    streamed_df = stream_approval_files(spark, sample_dir, output=output)
    assert rows(streamed_df) == [row[:-1] for row in sample_rows]


def test_audit_matches_reference(spark, sample_dir):
    approval_files = pq.read_table(f"{sample_dir}/approval_files.parquet")
    first_name_by_content, expected = {}, []
    for _, name, content in rows(approval_files, "received_at", "file_name", "content"):
        status, sheet_rows = decode(name, content)
        expected.append(
            (
                name,
                status,
                len(sheet_rows),
                len(content),
                first_name_by_content.get(content),
            )
        )
        first_name_by_content.setdefault(content, name)
    assert rows(approval_file_audit(spark, sample_dir)) == sorted(expected)


def test_upsert_matches_reference(spark, sample_dir, sample_rows, output):
    existing = rows(pq.read_table(f"{sample_dir}/approvals.parquet"))
    versions = [
        (time, None, None, n, total, years, key)
        for key, years, n, total, time in existing
    ]
    for name, row_no, time, key, years, n, total, _ in sample_rows:
        versions.append((time, name, row_no, n, total, years, key))
    versions.sort(key=lambda version: [(value is not None, value) for value in version])
    existing_keys = {row[0] for row in existing}
    latest_by_key = {}
    for time, name, _, n, total, years, key in versions:
        action = (
            "inserted" if key not in existing_keys else "updated" if name else "kept"
        )
        latest_by_key[key] = (key, years, n, total, time, name, action)
    del latest_by_key[None]
    assert rows(approvals_upsert(spark, sample_dir, output=output)) == sorted(
        latest_by_key.values()
    )


def test_case_workbooks_match_reference_sql(
    spark, sample_dir, sample_approvals, output
):
    query = with_shared_ctes("""
        SELECT
            'Export - ' || country || ' - Batch ' || batch || ' - Entities, Cases and RO.xlsx'
                AS file_name,
            row_number() OVER (PARTITION BY country ORDER BY line) AS row_no,
            * EXCLUDE (country, batch)
        FROM (
            SELECT
                country, batch, entity_id, case_id, entity_tags, case_tags,
                case_years_machines_approved_for_engagement AS years,
                entity_actionable_machines AS quantity,
                entity_total_machines AS total_machines
            FROM case_records WHERE with_holds
        ) line
    """)
    expected = run_sql(sample_dir, query, approvals=sample_approvals)
    assert_tables_equal(
        case_workbooks_from_sheets(spark, sample_dir, output=output), expected
    )
    headers = [
        workbook_grid(file.read_bytes())[0] for file in Path(output).glob("*.xlsx")
    ]
    assert headers == [dict(enumerate(CASE_LAYOUT.headers))] * 4
    assert not StoredTable(spark, output, "quarantine").read().isEmpty()


def test_contact_workbooks_match_reference_sql(
    spark, sample_dir, sample_approvals, output
):
    query = with_shared_ctes("""
        SELECT
            'Export - ' || country || ' - Batch ' || batch || ' - Contacts.xlsx' AS file_name,
            row_number() OVER (PARTITION BY country ORDER BY entity_id, contact_id) AS row_no,
            contact_id,
            contact_tags
        FROM contact_records WHERE NOT batched
    """)
    expected = run_sql(sample_dir, query, approvals=sample_approvals)
    assert_tables_equal(
        contact_workbooks_from_sheets(spark, sample_dir, output=output), expected
    )


def test_parses_all_workbook_cell_encodings(spark, folder_of, output):
    shared_strings = (
        "<si><r><t>1</t></r><r><t>#1</t></r><rPh><t>ヨミ</t></rPh></si><si><t/></si>"
    )
    first_tab = (
        HEADER_ROW
        + '<row><c t="s"><v>0</v></c><c><v>2024</v></c><c r="D2"><v>7.0</v></c></row>'
        + '<row><c t="s"><v>1</v></c><c/><c r="AB3"><v>5</v></c></row>'
        + '<row r="9"><c r="B9" t="str"><f>X1</f><v> 2023 </v></c><c><v>1E3</v></c></row>'
        + make_text_row("2#2_x000D_", "_xD800_")
    )
    content = workbook(
        first_tab, shared_strings, second_tab=HEADER_ROW + make_text_row("9#9")
    )
    ingested_df = approvals_ingest(
        spark, folder_of(build_approval_files_table({"a.XLSX": content})), output=output
    )
    assert rows(ingested_df.drop("file_name", "received_at")) == [
        (1, "1#1", "2024", None, 7, False),
        (2, None, " 2023 ", None, None, True),
        (3, "2#2\r", "_xD800_", None, None, False),
    ]


def test_parses_csv_quoting_column_order_and_counts(spark, folder_of, output):
    long_note = "x" * 200_000
    lines = [
        "﻿" + ",".join([*HEADERS[::-1], "case.id", "note"]),
        '-3,12.0,"2022, ""or""\r\n2023", 1#1,ignored,ignored',
        "",
        ",,,,only,others",
        f"{'9' * 18},{'9' * 19},{long_note}",
        '"4\n",４,"",2#2',
    ]
    content = "\r\n".join(lines).encode()
    ingested_df = approvals_ingest(
        spark, folder_of(build_approval_files_table({"a.csv": content})), output=output
    )
    assert rows(ingested_df.drop("file_name", "received_at")) == [
        (1, " 1#1", '2022, "or"\r\n2023', 12, -3, False),
        (2, None, long_note, None, 10**18 - 1, True),
        (3, "2#2", None, None, None, True),
    ]


def test_row_numbers_are_contiguous_per_file_with_skewed_sizes(
    spark, folder_of, output
):
    sizes = {"a.csv": 2, "b.csv": 25_000, "c.csv": 1}
    contents = {
        name: make_csv_file(*[f"{n + 1}#1" for n in range(sizes[name])])
        for name in sizes
    }
    ingested_df = approvals_ingest(
        spark, folder_of(build_approval_files_table(contents)), output=output
    )
    assert rows(ingested_df, "file_name", "row_no", "case_id") == [
        (name, n, f"{n}#1") for name, size in sizes.items() for n in range(1, size + 1)
    ]


def test_invalid_files_are_quarantined_and_produce_no_rows(spark, folder_of, output):
    # Synthetic files, deliberately corrupted for this test.
    valid_workbook = workbook(HEADER_ROW + make_text_row("1#1"))
    invalid_files = {
        "cut.xlsx": ("unreadable", valid_workbook[:-40]),
        "empty.xlsx": ("unreadable", b""),
        "broken_late.xlsx": (
            "unreadable",
            workbook(HEADER_ROW + make_text_row("1#1") * 999 + "<row>"),
        ),
        "lost_string.xlsx": (
            "unreadable",
            workbook('<row><c t="s"><v>4</v></c></row>'),
        ),
        "wide.csv": ("unreadable", make_csv_file("1#1").decode().encode("utf-16")),
        "broken_late.csv": ("unreadable", make_csv_file(*["1#1"] * 9999) + b"\xff"),
        "empty.csv": ("bad_header", b""),
        "three.xlsx": (
            "bad_header",
            workbook(make_text_row(*HEADERS[:3]) + make_text_row("1#1")),
        ),
        "no_rows.xlsx": ("bad_header", workbook("", second_tab=HEADER_ROW)),
        "sheet.csv.txt": ("unsupported", make_csv_file("1#1")),
    }
    contents = {name: content for name, (_, content) in invalid_files.items()}
    source = folder_of(
        build_approval_files_table(
            {**contents, "good.xlsx": valid_workbook, "header.csv": make_csv_file()}
        )
    )

    assert rows(approvals_ingest(spark, source, output=output), "file_name") == [
        ("good.xlsx",)
    ]
    quarantine_df = StoredTable(spark, output, "quarantine").read().dropna()
    rejected = {name: status for name, (status, _) in invalid_files.items()}
    assert dict(rows(quarantine_df, "file_name", "status")) == rejected
    audit_df = approval_file_audit(spark, source)
    accepted = {"good.xlsx": "ok", "header.csv": "empty"}
    assert dict(rows(audit_df, "file_name", "status")) == rejected | accepted
    assert rows(audit_df.dropna(), "file_name", "copy_of") == [
        ("empty.xlsx", "empty.csv")
    ]


def test_upsert_is_idempotent_and_order_independent(spark, crm, folder_of, output):
    later = (
        "b.csv",
        at("2024-05-01"),
        make_csv_file("100#1,2024,1,1", "100#1,,,", "800#1,2024,2,2"),
    )
    earlier = (
        "z.csv",
        at("2024-02-01"),
        make_csv_file("100#2,2020,9,9", "800#1,2020,9,9"),
    )
    tied = ("a.csv", RECEIVED_AT, make_csv_file("400#1,2021,1,1"))

    def upsert_files(*files):
        source = folder_of({**crm, "approval_files": list(files)})
        result_df = approvals_upsert(spark, source, output=output)
        return rows(
            result_df, "case_id", "approved_machines_quantity", "source_file", "action"
        )

    upsert_files(later)
    assert (
        upsert_files(earlier, tied)
        == upsert_files(tied, later, earlier)
        == [
            ("100#1", None, "b.csv", "updated"),
            ("100#2", 1, None, "kept"),
            ("300#1", 4, None, "kept"),
            ("400#1", 1, "a.csv", "updated"),
            ("700#1", None, None, "kept"),
            ("800#1", 2, "b.csv", "inserted"),
            ("999#1", 9, None, "kept"),
        ]
    )
