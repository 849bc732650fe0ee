"""Tests for the audits, using data quality issues and valid edge cases injected into the small CRM."""

from batchwright.plans.audits import approvals, campaigns, exports, integrity, tags
from tests.small_crm import DELETED_AT, RECEIVED_AT, link
from tests.support import at, rows


def test_country_prefix_match_includes_partial_words(spark, crm, folder_of):
    crm["campaigns"] += [(7, "Perugia"), (8, " Peru"), (9, None), (10, "PERU")]
    crm["campaign_targets"] += [(7, 1), (7, 3), (7, 3)]
    assert rows(campaigns.campaign_country_matches(spark, folder_of(crm))) == [
        (1, "Japan", "Japan 2024", True, 2, 2),
        (2, "Peru", "Peru 2023", True, 1, 1),
        (3, "Peru", "Peru 2024", True, 1, 1),
        (4, "Philippines", "philippines inbound", True, 1, 1),
        (5, "UAE", "UAE 2024", True, 1, 1),
        (7, "Peru", "Perugia", False, 2, 1),
        (10, "Peru", "PERU", True, 0, 0),
    ]


def test_lexicographic_order_causes_batch_number_collision(spark, crm, folder_of):
    assert rows(campaigns.batch_number_collisions(spark, folder_of(crm))) == [
        ("Japan", 10, False, 1, 11),
        ("Peru", 2, True, 1, 6),
        ("Philippines", 2, False, 0, 2),
        ("UAE", 2, True, 1, 3),
    ]


def test_reports_batched_entities_without_live_campaign_in_their_country(
    spark, crm, folder_of
):
    crm["campaigns"] += [(7, None)]
    same_country_targets = [(1, 1), (2, 3), (3, 4), (4, 5)]
    crm["campaign_targets"] = [
        *same_country_targets,
        (1, 2, DELETED_AT),
        (2, 2),
        (2, 2),
        (7, 2),
        (6, 6),
    ]
    untargeted_df = campaigns.untargeted_batched_entities(spark, folder_of(crm))
    assert rows(untargeted_df) == [
        (2, "Japan", "Batch 10", 2),
        (6, "UAE", "Batch 2", 0),
    ]


def test_reports_flags_only_for_exportable_cases(spark, crm, folder_of):
    crm["model_tags"] += [link("Case", 6, 109), link("Case", 6, 110)]
    crm["model_tags"] += [
        link("Case", 3, 21, DELETED_AT),
        link("Case", 4, 20),
        link("Case", 5, 20),
    ]
    assert rows(exports.flagged_approved_cases(spark, folder_of(crm))) == [
        (1, "100#1", 1, "Japan", "GOV", False, None),
        (2, "100#2", 1, "Peru", None, True, None),
        (6, "700#1", 7, "UAE", None, False, "Batch 9"),
    ]


def test_country_mismatch_uses_null_safe_comparison(spark, crm, folder_of):
    crm["cases"] += [
        (7, "999#1", 3),
        (8, "999#1", 99),
        (9, "999#1", None),
        (10, "999#1", 99),
    ]
    crm["model_tags"] += [link("Case", 9, 1), link("Case", 10, 1)]
    assert rows(exports.case_entity_country_mismatch(spark, folder_of(crm))) == [
        (2, "100#2", 1, "Peru", "Japan", 2),
        (7, "999#1", 3, None, "Peru", 1),
        (10, "999#1", 99, "Japan", None, 0),
    ]


def test_deleted_record_exposure_reports_first_matching_reason(spark, crm, folder_of):
    crm["cases"] += [(7, "999#1", None), (8, "999#1", 99)]
    crm["model_tags"] += [link("Case", 7, 1), link("Case", 8, 1)]
    assert rows(exports.deleted_record_exposure(spark, folder_of(crm))) == [
        ("Case", 6, 7, "entity_deleted"),
        ("Case", 7, None, "no_entity"),
        ("Case", 8, 99, "entity_missing"),
        ("Contact", 5, 4, "cases_deleted"),
        ("Contact", 7, 7, "entity_deleted"),
    ]


def test_unreachable_entities_report_first_matching_reason(spark, crm, folder_of):
    crm["tags"] += [(5, "Chile", 1)]
    crm["cases"] += [(n, "300#1", n) for n in range(11, 15)]
    crm["contacts"] += [(11, 11, DELETED_AT), (12, 12), (13, 13), (14, 14)]
    crm["model_tags"] += [link("Case", n, 1) for n in range(11, 15)]
    crm["model_tags"] += [link("Contact", n, 101) for n in range(11, 15)]
    crm["model_tags"] += [link("Entity", 13, 5), link("Entity", 14, 1)]
    assert rows(exports.unreachable_approved_entities(spark, folder_of(crm))) == [
        (11, "no_contacts", 1, 0),
        (12, "no_country", 1, 1),
        (13, "other_country", 1, 1),
        (14, "all_batched", 1, 1),
    ]


def test_distinguishes_duplicate_from_conflicting_approvals(spark, crm, folder_of):
    later_received_at = at("2024-05-01")
    crm["approvals"] += [
        (key, None, None, None, later_received_at)
        for key in ("700#1", None, None, "100#1 ")
    ]
    assert rows(approvals.repeated_approvals(spark, folder_of(crm))) == [
        ("300#1", 2, 2, 2, 4, 6, RECEIVED_AT, RECEIVED_AT),
        ("700#1", 2, 1, None, None, None, RECEIVED_AT, later_received_at),
    ]


def test_duplicate_case_keys_ignores_null_keys_and_deleted_cases(spark, crm, folder_of):
    crm["cases"] += [(7, "300#1", None), (8, "300#1", 4), (9, "500#1", 5)]
    crm["cases"] += [(10, "400#1", 4), (11, None, 1), (12, None, 1)]
    duplicates_df = approvals.duplicate_case_keys(spark, folder_of(crm))
    assert rows(duplicates_df) == [
        ("300#1", 3, 2, 3, 8, True),
        ("500#1", 2, 1, 5, 9, False),
    ]


def test_mistyped_key_is_repaired_only_if_it_matches_a_live_case(spark, crm, folder_of):
    # Synthetic typos: keys with leading or trailing whitespace.
    mistyped_keys = [" 500#1", " 500#1", "100#1\t", "400#1 ", " 888#1"]
    crm["approvals"] += [(key, "2023", 2, 2, RECEIVED_AT) for key in mistyped_keys]
    repairs_df = approvals.approval_key_repairs(spark, folder_of(crm))
    columns = (
        "typed_case_id",
        "case_id",
        "n_approvals",
        "machines",
        "already_approved",
    )
    assert rows(repairs_df, *columns) == [
        (" 500#1", "500#1", 2, 4, False),
        ("100#1\t", "100#1", 1, 2, True),
    ]


def test_import_reconciliation_omits_only_fully_imported_cases(spark, crm, folder_of):
    crm["tags"] += [(40, "Client Approved", 5)]
    crm["model_tags"] += [link("Case", n, 40) for n in (1, 2, 3, 5)]
    crm["model_tags"] += [link("Case", 1, 109), link("Case", 3, 102)]
    assert rows(approvals.import_reconciliation(spark, folder_of(crm))) == [
        (2, "100#2", 1, "no_batch"),
        (3, "300#1", 3, "entity_not_tagged"),
        (5, "500#1", 5, "not_approved"),
        (6, "700#1", 7, "not_imported"),
    ]


def test_classifies_live_foreign_keys_as_null_missing_deleted_or_valid(
    spark, crm, folder_of
):
    crm["model_tags"] += [
        link("Invoice", 1, 999),
        link("Contact", 3, 1),
        link("Contact", 99, 1),
    ]
    assert rows(integrity.reference_integrity(spark, folder_of(crm))) == [
        ("case_entity", 5, 0, 0, 1, 4),
        ("contact_entity", 8, 1, 0, 1, 6),
        ("link_case", 15, 0, 0, 1, 14),
        ("link_contact", 4, 0, 1, 1, 2),
        ("link_entity", 16, 0, 0, 2, 14),
        ("link_tag", 36, 0, 1, 2, 33),
        ("target_campaign", 8, 0, 0, 1, 7),
        ("target_entity", 8, 0, 0, 1, 7),
    ]


def test_empty_crm_reports_zero_counts_for_every_foreign_key(spark, folder_of):
    counts = [
        row[1:] for row in rows(integrity.reference_integrity(spark, folder_of({})))
    ]
    assert counts == [(0, 0, 0, 0, 0)] * 8


def test_country_conflicts_compare_exact_names_not_tag_ids(spark, crm, folder_of):
    crm["tags"] += [(5, "Peru ", 1), (6, "Peru", 1), (7, None, 1)]
    crm["model_tags"] += [
        link("Entity", 3, 5),
        link("Entity", 4, 6),
        link("Entity", 4, 7),
    ]
    crm["model_tags"] += [link("Invoice", 1, 1), link("Invoice", 1, 2)]
    assert rows(tags.country_tag_conflicts(spark, folder_of(crm))) == [
        ("Case", 2, 2, "Japan|Peru", "Peru", False),
        ("Entity", 3, 2, "Peru|Peru ", "Peru ", True),
    ]


def test_catalog_audit_flags_name_variants_commas_and_inconsistent_batch_tags(
    spark, crm, folder_of
):
    crm["tags"] = [
        (1, "peru", 1, DELETED_AT),
        (2, "Peru", 1),
        (3, " PERU ", 5),
        (4, "Lima, North", 3),
    ]
    crm["tags"] += [
        (5, "Batch 1"),
        (6, "batch 2", 2),
        (7, None, 2),
        (8, None),
        (9, "Batch 3", 2),
    ]
    model_keys = [
        ("Entity", 1),
        ("Entity", 1),
        ("Entity", 99),
        ("Case", 1),
        ("Invoice", 1),
    ]
    crm["model_tags"] = [
        *(link(*model_key, 2) for model_key in model_keys),
        link("Contact", 1, 2, DELETED_AT),
    ]
    assert rows(tags.tag_catalog_audit(spark, folder_of(crm))) == [
        (2, "Peru", 1, 2, 1, 0, 2, False, False),
        (3, " PERU ", 5, 0, 0, 0, 2, False, False),
        (4, "Lima, North", 3, 0, 0, 0, 4, True, False),
        (5, "Batch 1", None, 0, 0, 0, 5, False, True),
        (6, "batch 2", 2, 0, 0, 0, 6, False, True),
        (7, None, 2, 0, 0, 0, 7, False, True),
        (8, None, None, 0, 0, 0, 8, False, False),
        (9, "Batch 3", 2, 0, 0, 0, 9, False, False),
    ]


def test_reports_each_contact_batch_missing_from_parent_entity(spark, crm, folder_of):
    crm["tags"] += [(103, "Batch 02", 2)]
    crm["contacts"] += [(10, 99)]
    contact_tag_pairs = [(5, 103), (5, 103), (5, 102), (3, 101), (8, 101), (10, 101)]
    crm["model_tags"] += [link("Contact", *pair) for pair in contact_tag_pairs]
    drift_df = tags.contact_batch_drift(spark, folder_of(crm))
    assert rows(drift_df) == [(5, "Batch 02", 4, "Batch 2"), (10, "Batch 1", 99, None)]
