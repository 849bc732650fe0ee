"""Tests for tag profiles, the batch lookup and the batch plan against hand-computed results."""

from pathlib import Path

import pytest

from batchwright import BatchPlanError, BatchRule, ExportSettings, InputError
from batchwright.plans.launch.batches import batch_plan, latest_batch_by_country
from batchwright.plans.launch.cases import case_export, case_export_with_holds
from batchwright.plans.launch.contacts import (
    contact_export,
    contact_workbooks_from_sheets,
)
from batchwright.plans.launch.whole_launch import launch_run
from batchwright.plans.upkeep.profiles import tag_profile
from batchwright.streaming.exports import stream_case_export
from tests.small_crm import DELETED_AT, replace_row, link
from tests.support import rows


def test_case_profiles(spark, crm, folder_of):
    profiles_df = (
        tag_profile(spark, folder_of(crm))
        .where("model_type = 'Case'")
        .drop("model_type")
    )
    assert rows(profiles_df) == [
        (1, "Japan", "Kanto", None, "GOV", None, "Pursue, Pursue, Escalate"),
        (2, "Peru", None, None, None, "Investigation On-Hold", None),
        (3, "Peru", None, None, None, None, None),
        (4, "Peru", None, None, None, None, None),
        (5, "Philippines", None, None, None, None, None),
        (6, "UAE", None, None, None, None, None),
    ]


def test_increments_batch_except_for_held_countries(spark, crm, folder_of):
    assert rows(batch_plan(spark, folder_of(crm))) == [
        ("Japan", "Batch 9", 9, False, 10),
        ("Peru", "Batch 2", 2, True, 2),
        ("Philippines", "Batch 1", 1, False, 2),
        ("UAE", "Batch 2", 2, True, 2),
    ]


def test_increments_batch_for_all_countries_when_holds_are_empty(spark, crm, folder_of):
    plan_df = batch_plan(spark, folder_of({**crm, "holds": []}))
    assert rows(plan_df, "held", "batch") == [
        (False, 2),
        (False, 3),
        (False, 3),
        (False, 10),
    ]


@pytest.mark.parametrize(
    ("rule", "japan", "peru"),
    [
        (BatchRule(order="numeric"), "Batch 10", "Batch 2"),
        (BatchRule(pick="highest_batch"), "Batch 9", "Batch 5"),
    ],
)
def test_non_default_batch_rules(spark, crm, folder_of, rule, japan, peru):
    settings = ExportSettings(batch_rule=rule)
    latest_df = latest_batch_by_country(spark, folder_of(crm), settings=settings)
    assert rows(latest_df, "country", "batch_name")[:2] == [
        ("Japan", japan),
        ("Peru", peru),
    ]


def test_campaign_name_matches_country_by_prefix(spark, crm, folder_of):
    crm["campaigns"].append((7, "Perugia"))
    crm["campaign_targets"].append((7, 1))
    assert ("Peru", "Perugia", "Batch 9") in rows(
        latest_batch_by_country(spark, folder_of(crm))
    )


def test_strips_leading_zeros_and_ignores_unselected_non_numeric_labels(
    spark, crm, folder_of
):
    replace_row(crm["tags"], (101, "Batch 01", 2))
    crm["tags"].append((120, "Batch pending", 2))
    crm["model_tags"].append(link("Entity", 3, 120))
    batch_by_country = dict(rows(batch_plan(spark, folder_of(crm)), "country", "batch"))
    assert (batch_by_country["Philippines"], batch_by_country["Peru"]) == (2, 2)


@pytest.mark.parametrize(
    "job",
    [case_export, contact_export, contact_workbooks_from_sheets, stream_case_export],
)
def test_country_without_batch_fails_before_writing_output(
    spark, crm, folder_of, output, job
):
    replace_row(crm["campaigns"], (5, "UAE 2024", DELETED_AT))
    with pytest.raises(BatchPlanError, match="countries: 'UAE'$"):
        job(spark, folder_of(crm), output=output)
    assert not Path(output).exists()


@pytest.mark.parametrize("label", ["Batch pending", "Batch " + "9" * 19])
def test_error_reports_selected_label_with_unparseable_batch_number(
    spark, crm, folder_of, label
):
    crm["tags"].append((120, label, 2))
    crm["model_tags"].append(link("Entity", 5, 120))
    with pytest.raises(BatchPlanError, match=f"'Philippines' '{label}'"):
        batch_plan(spark, folder_of(crm))


@pytest.mark.parametrize("job", [case_export_with_holds, launch_run])
def test_unknown_hold_fails_before_writing_output(spark, crm, folder_of, output, job):
    crm["holds"].append((7,))
    with pytest.raises(BatchPlanError, match="name no country: 7$"):
        job(spark, folder_of(crm), output=output)
    assert not Path(output).exists()


def test_rejects_unknown_batch_rule():
    with pytest.raises(InputError, match="alphabetical"):
        BatchRule(order="alphabetical")
