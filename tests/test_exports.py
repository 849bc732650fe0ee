"""Tests for the case and contact exports: returned rows, output files and reruns."""

from datetime import date
from pathlib import Path

import pytest

from batchwright import ExportSettings, InputError, Tables
from batchwright.plans.launch import whole_launch
from batchwright.plans.launch.cases import case_export, case_export_strict
from batchwright.plans.launch.contacts import (
    contact_export,
    contact_export_including_batched,
)
from batchwright.sinks.layouts import CASE_LAYOUT, CONTACT_LAYOUT
from batchwright.sinks.manifest import get_manifest_table
from tests.small_crm import replace_row, link
from tests.support import SimulatedStop, read_csv_rows, rows

SEND_EMAILS_ACTION = "Send Scheduled Emails"


def test_case_export_rows_files_and_manifest(spark, crm, folder_of, output):
    settings = ExportSettings(
        product="Product B", launch_date=date(2025, 3, 2), file_prefix="Wave"
    )
    records = case_export(spark, folder_of(crm), output=output, settings=settings)

    columns = ("entity_id", "case_id", "entity_tags", "entity_actionable_machines")
    assert rows(records, *columns) == [
        (1, "100#1", f"Japan,Kanto,Batch 10,{SEND_EMAILS_ACTION}", 3),
        (1, "100#2", f"Peru,Batch 3,{SEND_EMAILS_ACTION}", 1),
        (3, "300#1", f"Peru,Batch 3,{SEND_EMAILS_ACTION}", 2),
        (3, "300#1", f"Peru,Batch 3,{SEND_EMAILS_ACTION}", 4),
        (7, "700#1", f"UAE,Batch 3,{SEND_EMAILS_ACTION}", None),
    ]
    assert list(zip(*read_csv_rows(Path(output, "cases/country=Japan/batch=10")))) == [
        ("entity.id", "1"),
        ("case.id", "100#1"),
        ("case.investigation_status", "Ready for Engagement"),
        ("entity.account_manager", "Manager A"),
        ("entity.account_managers", "a@example.com"),
        ("entity.account_manager_phone", "555-0101"),
        ("entity.account_manager_email", "a@example.com"),
        ("entity.tags", f"Japan,Kanto,Batch 10,{SEND_EMAILS_ACTION}"),
        ("entity.years_machines_approved_for_engagement", "2022, 2023"),
        ("case.years_machines_approved_for_engagement", "2022, 2023"),
        ("case.tags", "Client Approved,Batch 10"),
        ("revenue_opportunity.recipient_type", "Client"),
        ("revenue_opportunity.status", "01. Notification (System)"),
        ("revenue_opportunity.invoice_item.0.product", "Product B"),
        ("revenue_opportunity.invoice_item.0.term", "3"),
        ("revenue_opportunity.invoice_item.0.quantity", "3"),
        ("revenue_opportunity.ro_account_manager", "Manager A"),
        ("revenue_opportunity.effective_date", "2025-03-02"),
        ("entity.total_machines", "5"),
        ("entity.actionable_machines", "3"),
        ("entity.case_id", "100#1"),
    ]
    empty_export_rows = read_csv_rows(Path(output, "cases/country=Philippines/batch=2"))
    assert empty_export_rows == [list(CASE_LAYOUT.headers)]
    assert rows(get_manifest_table(spark, output).read(), "output_name", "n_rows") == [
        ("Wave - Japan - Batch 10 - Entities, Cases and RO", 1),
        ("Wave - Peru - Batch 3 - Entities, Cases and RO", 3),
        ("Wave - Philippines - Batch 2 - Entities, Cases and RO", 0),
        ("Wave - UAE - Batch 3 - Entities, Cases and RO", 1),
    ]


def test_contact_export_rows_and_files(spark, crm, folder_of, output):
    records = contact_export(spark, folder_of(crm), output=output)
    assert rows(records, "contact_id", "contact_tags") == [
        (1, f"Japan,Kanto,Batch 9,{SEND_EMAILS_ACTION}"),
        (4, f"Peru,Batch 2,{SEND_EMAILS_ACTION}"),
        (5, f"Peru,Batch 2,{SEND_EMAILS_ACTION}"),
        (7, f"UAE,Batch 2,{SEND_EMAILS_ACTION}"),
    ]
    assert read_csv_rows(Path(output, "contacts/country=Peru/batch=2")) == [
        ["contact.id", "contact.tags"],
        ["4", f"Peru,Batch 2,{SEND_EMAILS_ACTION}"],
        ["5", f"Peru,Batch 2,{SEND_EMAILS_ACTION}"],
    ]


def test_batched_contacts_can_be_included(spark, crm, folder_of, output):
    records = contact_export_including_batched(spark, folder_of(crm), output=output)
    assert rows(records, "contact_id") == [(1,), (2,), (4,), (5,), (7,)]


def test_batch_label_uses_tag_name_and_batched_filter_uses_category(
    spark, crm, folder_of, output
):
    replace_row(crm["tags"], (109, "Batch 9", 5))
    replace_row(crm["tags"], (10, "", 3))
    records = contact_export(spark, folder_of(crm), output=output)
    assert (2, f"Japan,,Batch 9,{SEND_EMAILS_ACTION}") in rows(
        records, "contact_id", "contact_tags"
    )


def test_strict_export_starts_at_batch_one_and_uses_latest_approval(
    spark, crm, folder_of, output
):
    records = case_export_strict(
        spark, folder_of({**crm, "campaigns": []}), output=output
    )
    assert rows(records, "id", "batch", "quantity") == [(3, 1, 4)]
    header, row = read_csv_rows(Path(output, "cases/country=Peru/batch=1"))
    assert (header, row[1]) == (list(CASE_LAYOUT.headers), "300#1")


def test_rerun_without_approvals_truncates_previous_outputs(
    spark, crm, folder_of, output
):
    contact_export(spark, folder_of(crm), output=output)
    assert contact_export(
        spark, folder_of({**crm, "approvals": []}), output=output
    ).isEmpty()
    outputs = [
        read_csv_rows(partition_dir)
        for partition_dir in Path(output).glob("contacts/*/*")
    ]
    assert outputs == [[list(CONTACT_LAYOUT.headers)]] * 4
    assert (
        rows(get_manifest_table(spark, output).read(), "run", "n_rows") == [(2, 0)] * 4
    )


def test_interrupted_launch_resumes_with_recorded_batches(
    spark, crm, folder_of, output, monkeypatch
):
    write_outputs = whole_launch.write_outputs

    def fail_on_contact_write(records, plan, layout, *args):
        if layout is CONTACT_LAYOUT:
            raise SimulatedStop
        return write_outputs(records, plan, layout, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(whole_launch, "write_outputs", fail_on_contact_write)
        whole_launch.launch_run(spark, folder_of(crm), output=output)
    assert not get_manifest_table(spark, output).exists()
    case_files = sorted(Path(output).glob("cases/*/*/*.csv"))

    crm["model_tags"].append(link("Entity", 5, 105))
    updated_dir = folder_of(crm)
    manifest = whole_launch.launch_run(spark, updated_dir, output=output)
    assert rows(manifest, "kind", "country", "batch", "held", "n_rows") == [
        ("Contacts", "Japan", 10, False, 1),
        ("Contacts", "Peru", 2, True, 2),
        ("Contacts", "Philippines", 2, False, 0),
        ("Contacts", "UAE", 2, True, 1),
        ("Entities, Cases and RO", "Japan", 10, False, 1),
        ("Entities, Cases and RO", "Peru", 2, True, 3),
        ("Entities, Cases and RO", "Philippines", 2, False, 0),
        ("Entities, Cases and RO", "UAE", 2, True, 1),
    ]
    contacts = read_csv_rows(Path(output, "contacts/country=Japan/batch=10"))
    assert contacts[1] == ["1", f"Japan,Kanto,Batch 10,{SEND_EMAILS_ACTION}"]
    assert rows(whole_launch.launch_run(spark, updated_dir, output=output)) == rows(
        manifest
    )
    assert sorted(Path(output).glob("cases/*/*/*.csv")) == case_files


def test_launch_rejects_table_with_missing_column(spark, crm, folder_of, output):
    tables = Tables(spark, folder_of(crm))
    invalid_tables = tables.replacing(cases=tables.cases.drop("deleted_at"))
    with pytest.raises(InputError, match="cases lacks the columns deleted_at"):
        whole_launch.launch_run(spark, invalid_tables, output=output)


def test_case_import_can_reassign_contacts_to_another_country(
    spark, crm, folder_of, output
):
    # Orphaned tag links must still be ignored after new tags are created.
    crm["model_tags"] += [
        link("Contact", 4, missing_tag_id) for missing_tag_id in range(111, 115)
    ]
    records = whole_launch.launch_cycle_contacts(spark, folder_of(crm), output=output)
    assert rows(records, "contact_id", "country", "case_batch", "contact_batch") == [
        (1, "Peru", 3, 2),
        (4, "Peru", 3, 2),
        (5, "Peru", 3, 2),
        (7, "UAE", 3, 2),
    ]
