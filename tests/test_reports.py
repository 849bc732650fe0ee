"""Test reports against hand-computed results from the small CRM dataset, including edge cases."""

from datetime import date

from batchwright.plans.reports import campaigns, entities, opportunities
from tests.small_crm import DELETED_AT, RECEIVED_AT, link
from tests.support import at, rows


def test_overview_counts_duplicate_approvals_but_deduplicates_targets(
    spark, crm, folder_of
):
    crm["entities"] += [(8,)]
    crm["approvals"] += [("100#1", None, -1, None, RECEIVED_AT)]
    crm["campaign_targets"] += [(1, 1), (2, 1)]
    assert rows(entities.entity_overview(spark, folder_of(crm))) == [
        (1, "Japan", "Kanto", "Batch 9", 2, 2, 3, 2, 1, 2),
        (2, "Japan", None, "Batch 10", 0, 0, 0, 1, 1, 1),
        (3, "Peru", None, "Batch 5", 1, 1, 6, 1, 1, 1),
        (4, "Peru", None, "Batch 2", 0, 0, 0, 1, 1, 1),
        (5, "Philippines", None, "Batch 1", 1, 0, 0, 1, 1, 1),
        (6, "UAE", None, "Batch 2", 0, 0, 0, 0, 0, 1),
        (8, None, None, None, 0, 0, 0, 0, 0, 0),
    ]


def test_family_groups_ignore_deleted_records_and_malformed_keys(spark, crm, folder_of):
    chain = [(1, "1#1", 1), (2, "1#2", 2), (3, "2#1", 2), (4, "2#1", 3)]
    via_deleted_case = [(5, "3#1", 3, DELETED_AT), (6, "3#2", 4)]
    via_deleted_entity = [(7, "4#1", 4), (8, "4#2", 7), (9, "5#1", 7), (10, "5#2", 5)]
    malformed = [(11, "6#10", 5), (12, "6#10", 6)]
    crm["cases"] = chain + via_deleted_case + via_deleted_entity + malformed
    groups_df = entities.entity_family_groups(spark, folder_of(crm))
    assert rows(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_propagation_picks_nearest_country_and_breaks_ties_by_max_name(
    spark, crm, folder_of
):
    crm["model_tags"] = [link("Entity", 1, 1), link("Entity", 3, 2)]
    families = enumerate([(1, 2), (2, 3), (1, 4), (4, 5)])
    crm["cases"] = [
        (10 * n + member, f"{n}#1", member) for n, pair in families for member in pair
    ]
    proposals_df = entities.entity_country_propagation(spark, folder_of(crm))
    assert rows(proposals_df) == [
        (2, "Peru", 1),
        (4, "Japan", 1),
        (5, "Japan", 2),
        (6, None, None),
    ]


def test_rollup_counts_distinct_entities_at_each_level(spark, crm, folder_of):
    assert rows(opportunities.opportunity_rollup(spark, folder_of(crm))) == [
        ("country", "Japan", None, 1, 1, 3, 5),
        ("country", "Peru", None, 3, 2, 7, 13),
        ("country", "UAE", None, 1, 1, 0, 0),
        ("region", "Japan", "Kanto", 1, 1, 3, 5),
        ("region", "Peru", None, 3, 2, 7, 13),
        ("region", "UAE", None, 1, 1, 0, 0),
        ("total", None, None, 5, 3, 10, 18),
    ]


def test_rollup_returns_total_row_for_empty_input(spark, folder_of):
    rollup_df = opportunities.opportunity_rollup(spark, folder_of({}))
    assert rows(rollup_df) == [("total", None, None, 0, 0, 0, 0)]


def test_workload_groups_by_utc_month_and_includes_cases_without_manager(
    spark, crm, folder_of
):
    crm["cases"] += [(7, "800#1", None)]
    crm["approvals"] += [
        ("800#1", None, 5, 5, at("2024-03-31T23:59:59")),
        ("300#1", None, -2, None, at("2024-04-01")),
    ]
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert rows(opportunities.manager_monthly_workload(spark, folder_of(crm))) == [
        ("Japan", march, "Manager A", "a@example.com", 1, 1, 3, 3),
        ("Peru", march, "Manager B", "b@example.com", 3, 2, 7, 7),
        ("Peru", april, "Manager B", "b@example.com", 1, 1, -2, 5),
        ("UAE", march, "Manager D", "d@example.com", 1, 1, 0, 0),
        (None, march, None, None, 1, 1, 5, 5),
    ]


def test_top_entities_break_ties_by_id_and_keep_top_twenty(spark, crm, folder_of):
    tied_ids = range(100, 121)
    crm["cases"] += [*((n, "100#1", n) for n in tied_ids), (99, "999#1", None)]
    crm["model_tags"] += [link("Case", n, 1) for n in (99, *tied_ids)]
    japan_rows = [
        ("Japan", rank, n, 3, 1) for rank, n in enumerate([1, *tied_ids[:19]], start=1)
    ]
    assert rows(opportunities.top_entities_by_country(spark, folder_of(crm))) == [
        *japan_rows,
        ("Peru", 1, 3, 6, 1),
        ("Peru", 2, 1, 1, 1),
        ("UAE", 1, 7, 0, 1),
    ]


def test_year_ranges_expand_only_when_ascending_with_unspaced_hyphen(
    spark, crm, folder_of
):
    machines_by_text = {
        "2021-2023, 2022": 1,
        "FY2024 12025 1999": 10,
        "2023-2021": 100,
        "2021 - 2023": 1000,
        "none": None,
        None: 5,
    }
    crm["approvals"] = [
        ("100#1", *entry, None, RECEIVED_AT) for entry in machines_by_text.items()
    ]
    assert rows(opportunities.approved_years_summary(spark, folder_of(crm))) == [
        ("Japan", 2021, 3, 1101),
        ("Japan", 2022, 1, 1),
        ("Japan", 2023, 3, 1101),
        ("Japan", 2024, 1, 10),
        ("Japan", None, 2, 5),
    ]


def test_coverage_reports_campaigns_with_same_name_separately(spark, crm, folder_of):
    crm["campaigns"] += [(7, "Japan 2024")]
    crm["entities"] += [(8,)]
    crm["cases"] += [(7, "999#1", 8)]
    crm["campaign_targets"] += [(1, 8), (1, 8)]
    assert rows(campaigns.campaign_coverage(spark, folder_of(crm))) == [
        (1, "Japan 2024", 3, 2, 2, 1, 3, 2 / 3),
        (2, "Peru 2023", 1, 1, 1, 0, 1, 1.0),
        (3, "Peru 2024", 1, 0, 1, 0, 1, 1.0),
        (4, "philippines inbound", 1, 0, 1, 0, 1, 1.0),
        (5, "UAE 2024", 1, 0, 1, 0, 0, 1.0),
        (7, "Japan 2024", 0, 0, 0, 0, 0, None),
    ]


def test_overlap_excludes_deleted_and_missing_entities(spark, crm, folder_of):
    crm["campaign_targets"] += [(2, 1), (2, 1), (2, 2), (3, 7), (3, 99), (4, 99)]
    assert rows(campaigns.campaign_overlap(spark, folder_of(crm))) == [
        (1, 2, 2, 3, 2, 2 / 3)
    ]
