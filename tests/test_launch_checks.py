"""Tests for launch batch lookups, approval validation and reruns against hand-computed results."""

from pathlib import Path

from batchwright.plans.intake.approvals import approvals_validation
from batchwright.plans.launch import batches
from batchwright.plans.launch.cases import case_export_rerun
from batchwright.plans.launch.whole_launch import launch_cycle_contacts
from batchwright.storage.stored_table import StoredTable
from tests.small_crm import RECEIVED_AT, link
from tests.support import at, read_csv_rows, nulls_last, rows

SEND_EMAILS_ACTION = "Send Scheduled Emails"


def test_highest_batch_groups_duplicate_and_null_campaign_names(spark, crm, folder_of):
    crm["tags"] += [(50, "Batch pending", 5), (51, "batch 99", 2)]
    crm["model_tags"] += [link("Entity", 5, 50), link("Entity", 6, 51)]
    crm["campaigns"] += [
        (7, "Peru 2024"),
        (8, None),
        (9, None),
        (10, "Without members"),
    ]
    crm["campaign_targets"] += [(7, 3), (7, 4), (8, 2), (9, 4)]
    assert rows(batches.highest_batch_by_campaign(spark, folder_of(crm))) == [
        ("Japan 2024", "Batch 9", 2),
        ("Peru 2023", "Batch 5", 1),
        ("Peru 2024", "Batch 5", 2),
        ("UAE 2024", "Batch 2", 1),
        ("philippines inbound", "Batch pending", 1),
        (None, "Batch 2", 2),
    ]


def test_readiness_reports_all_errors_without_raising(spark, crm, folder_of):
    overflow_label = "Batch " + "9" * 19
    crm["tags"] += [(5, "Chile", 1), (6, "peru", 1), (50, overflow_label, 2)]
    crm["model_tags"] += [link("Entity", 6, 50)]
    assert rows(batches.country_batch_readiness(spark, folder_of(crm))) == [
        ("Chile", False, None, None, None, "no_batch"),
        ("Japan", True, "Japan 2024", "Batch 9", 9, "ok"),
        ("Peru", True, "Peru 2024", "Batch 2", 2, "ok"),
        ("Philippines", True, "philippines inbound", "Batch 1", 1, "ok"),
        ("UAE", True, "UAE 2024", overflow_label, None, "bad_label"),
        ("peru", False, "Peru 2024", "Batch 2", 2, "ok"),
    ]


def test_latest_batch_rules_differ_on_two_digit_batches_and_older_campaigns(
    spark, crm, folder_of
):
    crm["tags"] += [(50, "Batch pending", 2)]
    crm["model_tags"] += [link("Entity", 5, 50)]
    crm["campaigns"].remove((5, "UAE 2024"))
    strategies = ("highest_batch", "last_campaign")
    rules = [
        (order, strategy) for order in ("numeric", "text") for strategy in strategies
    ]
    expected = {
        "Japan": [("Batch 10", 10)] * 2 + [("Batch 9", 9)] * 2,
        "Peru": [("Batch 5", 5), ("Batch 2", 2)] * 2,
        "Philippines": [("Batch 1", 1)] * 2 + [("Batch pending", None)] * 2,
        "UAE": [(None, None)] * 4,
    }
    assert rows(batches.latest_batch_by_rule(spark, folder_of(crm))) == [
        (country, *rule, *label)
        for country in expected
        for rule, label in zip(rules, expected[country])
    ]


def test_validation_stores_valid_approvals_and_quarantines_invalid(
    spark, crm, folder_of, output
):
    valid = [("100#1", 5, 5, "ok"), ("100#1", 5, 5, "ok"), ("300#1", 1, None, "ok")]
    invalid = [
        (None, 1, 1, "missing_key"),
        ("", 1, 1, "missing_key"),
        ("100#1\n", 1, 1, "malformed_key"),
        ("100#11", 1, 1, "malformed_key"),
        ("999#1", None, 1, "unknown_case"),
        ("400#1", 0, 1, "deleted_case"),
        ("100#2", None, 1, "missing_quantity"),
        ("100#2", 0, -1, "bad_quantity"),
        ("100#2", 2, 1, "exceeds_total"),
    ]
    crm["cases"] += [(7, "100#1", 2)]
    crm["approvals"] = [
        (key, "2023", n, total, RECEIVED_AT) for key, n, total, _ in valid + invalid
    ]
    validated = approvals_validation(spark, folder_of(crm), output=output)

    columns = ("case_id", "approved_machines_quantity", "all_time_machines", "status")
    assert rows(validated, *columns) == sorted(valid + invalid, key=nulls_last)
    assert rows(StoredTable(spark, output, "valid_approvals").read(), *columns) == valid
    quarantined = StoredTable(spark, output, "quarantined_approvals").read()
    assert rows(quarantined, *columns) == sorted(invalid, key=nulls_last)


def test_rerun_preserves_first_run_files_for_held_countries(
    spark, crm, folder_of, output
):
    crm["approvals"] += [
        (key, "2024", 7, 7, at("2024-10-01")) for key in ("100#1", "700#1")
    ]
    peru_cases = [(1, "100#2"), (3, "300#1"), (3, "300#1")]
    expected_outputs = {
        ("Japan", 10, 2): [(1, "100#1")] * 2,
        ("Peru", 2, 2): peru_cases,
        ("Peru", 3, 1): peru_cases,
        ("Philippines", 2, 2): [],
        ("UAE", 2, 2): [(7, "700#1")] * 2,
        ("UAE", 3, 1): [(7, "700#1")],
    }
    assert rows(case_export_rerun(spark, folder_of(crm), output=output)) == [
        (country, batch, row_no, run, *case)
        for (country, batch, run), cases in expected_outputs.items()
        for row_no, case in enumerate(cases, start=1)
    ]
    assert len(list(Path(output).glob("cases/*/*"))) == len(expected_outputs)
    for (country, batch, _), cases in expected_outputs.items():
        _, *data_rows = read_csv_rows(
            Path(output, f"cases/country={country}/batch={batch}")
        )
        assert [(int(row[0]), row[1]) for row in data_rows] == cases


def test_contact_files_use_entity_tags_from_case_import(spark, crm, folder_of, output):
    reassigned_tags = f"Peru,Kanto,Batch 2,{SEND_EMAILS_ACTION}"
    peru_tags = f"Peru,Batch 2,{SEND_EMAILS_ACTION}"
    uae_tags = f"UAE,Batch 2,{SEND_EMAILS_ACTION}"
    assert rows(launch_cycle_contacts(spark, folder_of(crm), output=output)) == [
        ("Peru", 3, 2, 1, 1, reassigned_tags),
        ("Peru", 3, 2, 3, 4, peru_tags),
        ("Peru", 3, 2, 4, 5, peru_tags),
        ("UAE", 3, 2, 7, 7, uae_tags),
    ]
    partition_dirs = Path(output).glob("contacts/*/*")
    assert {
        "/".join(path.parts[-2:]): read_csv_rows(path)[1:] for path in partition_dirs
    } == {
        "country=Japan/batch=9": [],
        "country=Peru/batch=2": [
            ["1", reassigned_tags],
            ["4", peru_tags],
            ["5", peru_tags],
        ],
        "country=Philippines/batch=1": [],
        "country=UAE/batch=2": [["7", uae_tags]],
    }
    assert len(read_csv_rows(Path(output, "cases/country=Peru/batch=3"))[1:]) == 3
