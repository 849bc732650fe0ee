"""Tests for the history jobs against hand-computed timelines, including ties and boundaries."""

from datetime import date, datetime, timedelta

import pytest

from batchwright.plans.history import approvals, tags
from tests.small_crm import DELETED_AT, CREATED_AT, replace_row, link
from tests.support import at, rows

ONE_SECOND = timedelta(seconds=1)


def january_day(day: int) -> datetime:
    """Return midnight on the given day of January 2024. January 1 is a Monday."""
    return at(f"2024-01-{day:02}")


def approval(case_id: str, received_at: datetime) -> tuple:
    return (case_id, "2023", 1, 1, received_at)


@pytest.fixture
def launches(crm, folder_of) -> str:
    """Five Peru cases approved on January 1; four launch after 0, 1, 5 and 15 whole days."""
    crm["tags"] += [(40, "Client Approved", 5)]
    crm["cases"] = [(n, f"{n}#1", 1) for n in range(1, 6)]
    crm["approvals"] = [
        *(approval(f"{n}#1", january_day(1)) for n in range(1, 6)),
        approval("1#1", january_day(3)),
    ]
    tag_events = [
        (1, january_day(1)),
        (2, january_day(3) - ONE_SECOND),
        (3, CREATED_AT),
        (3, january_day(6)),
        (3, january_day(9)),
        (4, january_day(16)),
    ]
    crm["model_tags"] = [
        *(link("Case", n, 2) for n in range(1, 6)),
        *(link("Case", n, 40, created_at=tagged_at) for n, tagged_at in tag_events),
        link("Case", 5, 40, deleted_at=january_day(3), created_at=january_day(2)),
    ]
    return folder_of(crm)


def test_launch_lag_counts_whole_days_from_first_approval(spark, launches):
    assert rows(approvals.approval_to_launch_lag(spark, launches)) == [
        ("Japan", 0, 0, None, None, None),
        ("Peru", 5, 4, 1, 15, 15),
        ("Philippines", 0, 0, None, None, None),
        ("UAE", 0, 0, None, None, None),
    ]


def test_backlog_includes_weeks_and_countries_without_activity(spark, launches):
    weeks = [date(2024, 1, 1), date(2024, 1, 8), date(2024, 1, 15)]
    zero_rows = [
        (country, week, 0, 0, 0)
        for country in ("Japan", "Philippines", "UAE")
        for week in weeks
    ]
    peru_rows = [
        ("Peru", weeks[0], 5, 3, 2),
        ("Peru", weeks[1], 0, 0, 2),
        ("Peru", weeks[2], 0, 1, 1),
    ]
    assert rows(approvals.approval_backlog_weekly(spark, launches)) == sorted(
        zero_rows + peru_rows
    )


def test_backlog_is_empty_without_approvals(spark, crm, folder_of):
    assert approvals.approval_backlog_weekly(
        spark, folder_of({**crm, "approvals": []})
    ).isEmpty()


def test_link_validity_includes_created_at_and_excludes_deleted_at(
    spark, crm, folder_of
):
    replace_row(crm["tags"], (4, "UAE", 1, january_day(6)))
    crm["approvals"] = [approval("100#1", january_day(day)) for day in (2, 2, 4, 6)]
    crm["approvals"] += [approval("100#2", january_day(day)) for day in (5, 6)]
    crm["model_tags"] = [
        link("Case", 1, 2, deleted_at=january_day(4), created_at=None),
        link("Case", 1, 1, created_at=january_day(4)),
        link("Case", 1, 22, deleted_at=january_day(6), created_at=january_day(2)),
        link("Case", 2, 4),
        link("Case", 2, 22, created_at=january_day(9)),
    ]
    assert rows(approvals.case_profile_at_approval(spark, folder_of(crm))) == [
        (1, january_day(2), "100#1", "Peru", True, "Japan", False),
        (1, january_day(4), "100#1", "Japan", True, "Japan", False),
        (1, january_day(6), "100#1", "Japan", False, "Japan", False),
        (2, january_day(5), "100#2", "UAE", False, None, True),
        (2, january_day(6), "100#2", None, False, None, True),
    ]


def test_validity_periods_merge_adjacent_intervals_and_ignore_empty_ones(
    spark, folder_of
):
    contiguous = [
        (january_day(1), january_day(3)),
        (january_day(3), january_day(5)),
        (january_day(2), january_day(3)),
        (january_day(2), january_day(3)),
    ]
    after_gaps = [
        (january_day(6), january_day(7)),
        (january_day(8), None),
        (january_day(9), january_day(10)),
    ]
    invalid = [
        (None, january_day(9)),
        (january_day(7), january_day(7)),
        (january_day(8), january_day(5)),
    ]
    links = [
        link("Invoice", 1, 99, end, start)
        for start, end in contiguous + after_gaps + invalid
    ]
    assert rows(tags.tag_validity_periods(spark, folder_of({"model_tags": links}))) == [
        ("Invoice", 1, 99, january_day(1), january_day(5), 4),
        ("Invoice", 1, 99, january_day(6), january_day(7), 1),
        ("Invoice", 1, 99, january_day(8), None, 2),
    ]


def test_decision_transitions_break_ties_by_tag_id_and_include_deleted_links(
    spark, crm, folder_of
):
    decisions = [(1, 31, 1), (1, 30, 1), (1, 30, 1), (1, 30, 4), (2, 30, 1), (2, 31, 2)]
    crm["model_tags"] = [
        *(
            link("Case", case_id, tag_id, created_at=january_day(day))
            for case_id, tag_id, day in decisions
        ),
        link("Case", 1, 30, deleted_at=january_day(3), created_at=january_day(2)),
        link("Case", 1, 31, created_at=None),
        link("Entity", 1, 31, created_at=january_day(3)),
    ]
    assert rows(tags.decision_transitions(spark, folder_of(crm))) == [
        ("Escalate", "Pursue", 1, 1, 24.0),
        ("Pursue", "Escalate", 2, 2, 12.0),
        ("Pursue", "Pursue", 1, 1, 48.0),
    ]


def test_batch_history_groups_by_country_of_tagged_object(spark, crm, folder_of):
    crm["model_tags"] += [link("Case", 1, 109, created_at=january_day(5))] * 2
    crm["model_tags"] += [link("Contact", 9, 101, created_at=None)]
    assert rows(tags.batch_history(spark, folder_of(crm))) == [
        ("Japan", "Batch 10", 1, 0, 0, CREATED_AT, CREATED_AT),
        ("Japan", "Batch 9", 1, 1, 0, CREATED_AT, january_day(5)),
        ("Peru", "Batch 2", 1, 0, 0, CREATED_AT, CREATED_AT),
        ("Peru", "Batch 5", 1, 0, 0, CREATED_AT, CREATED_AT),
        ("Philippines", "Batch 1", 1, 0, 0, CREATED_AT, CREATED_AT),
        ("UAE", "Batch 2", 1, 0, 0, CREATED_AT, CREATED_AT),
        ("UAE", "Batch 9", 1, 0, 0, CREATED_AT, CREATED_AT),
        (None, "Batch 1", 0, 0, 1, None, None),
        (None, "Batch 9", 0, 0, 1, CREATED_AT, CREATED_AT),
    ]


def test_repeat_outreach_breaks_timestamp_ties_by_batch_name(spark, crm, folder_of):
    tag_events = [
        (109, january_day(1)),
        (110, january_day(1)),
        (102, january_day(3) - ONE_SECOND),
        (109, january_day(20)),
        (101, None),
    ]
    crm["model_tags"] = [
        *(
            link("Entity", n, tag_id, created_at=tagged_at)
            for n in (1, 7)
            for tag_id, tagged_at in tag_events
        ),
        link("Entity", 1, 105, deleted_at=DELETED_AT),
    ]
    assert rows(tags.repeat_outreach(spark, folder_of(crm))) == [
        (1, "Batch 2", january_day(3) - ONE_SECOND, 3, "Batch 9", 1),
        (1, "Batch 9", january_day(1), 2, "Batch 10", 0),
    ]
