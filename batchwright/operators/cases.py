"""Select the cases for a launch and convert them to import records.

A case has two keys: tags reference `id`, while approval sheets reference `case_id`, which is not
unique. A case's country and region come from its own tags, not from its company's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.labels import case_tags, format_outreach_tags
from batchwright.functions.nulls import total
from batchwright.operators.batches import apply_batch_plan
from batchwright.operators.countries import assign_manager, filter_planned_countries
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import (
    filter_links_by_type,
    filter_live_rows,
    build_profiles,
    resolve_tags,
)
from batchwright.sources.tables import Tables
from batchwright.vocabulary import CASE, CLIENT_APPROVED_TAG


def get_live_cases(tables: Tables) -> DataFrame:
    """Return the `id`, `case_id` and `entity_id` of each live case."""
    return filter_live_rows(tables.cases).select("id", "case_id", "entity_id")


def get_cases_with_profile(tables: Tables, *fields: str) -> DataFrame:
    """Return the live cases that have any of the profile `fields`, with those fields added."""
    return get_live_cases(tables).join(build_profiles(tables, CASE, *fields), "id")


def get_planned_cases(tables: Tables, *fields: str) -> DataFrame:
    """Return the live cases whose own `country` is planned, with any extra profile `fields`."""
    return filter_planned_countries(
        get_cases_with_profile(tables, "country", *fields), tables.countries
    )


def get_approved_keys(approvals: DataFrame, key: str = "case_id") -> DataFrame:
    """Return the distinct non-null values of sheet column `key` as the string column `case_id`."""
    return (
        approvals.select(approvals[key].cast("string").alias("case_id"))
        .dropna()
        .distinct()
    )


def filter_approved_cases(cases: DataFrame, approvals: DataFrame) -> DataFrame:
    """Keep the `cases` that have at least one approval, without duplicating rows."""
    return lookup_join(cases, get_approved_keys(approvals), "case_id")


def exported_cases(tables: Tables, *fields: str) -> DataFrame:
    """Return the cases included in the case export: one row per planned case that is approved."""
    return filter_approved_cases(get_planned_cases(tables, *fields), tables.approvals)


def enrich_with_approvals(cases: DataFrame, approvals: DataFrame) -> DataFrame:
    """Join cases to approvals on `case_id`, producing one row per case and matching approval.

    Both sides are shuffled only for this join, which lets Spark split a skewed key on either side.
    """
    return cases.join(approvals, "case_id")


def aggregate_approvals(approvals: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `n_approvals`, `machines` and `total_machines` per `case_id` and `group_columns`.

    Reports join these totals to cases to avoid the fan-out of joining individual approvals.
    """
    return approvals.groupBy("case_id", *group_columns).agg(
        F.count("*").alias("n_approvals"),
        F.sum("approved_machines_quantity").alias("machines"),
        F.sum("all_time_machines").alias("total_machines"),
    )


def count_cases_by_entity(tables: Tables, approvals: DataFrame) -> DataFrame:
    """Aggregate live cases to `n_cases`, `n_approved_cases` and `approved_machines` per company."""
    return (
        lookup_join(
            get_live_cases(tables), aggregate_approvals(approvals), "case_id", "left"
        )
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("n_cases"),
            F.count("n_approvals").alias("n_approved_cases"),
            total("machines").alias("approved_machines"),
        )
    )


def get_approval_timestamps(tables: Tables, approvals: DataFrame) -> DataFrame:
    """Return `id`, `received_at` and `case_id` for each distinct approval time of a live case."""
    timestamps = approvals.select("case_id", "received_at").distinct()
    matched = lookup_join(timestamps, get_live_cases(tables), "case_id")
    return matched.select("id", "received_at", "case_id")


def import_marks(model_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the case `id` and `created_at` of the active tag links that record an import.

    Imports mark a case with `CLIENT_APPROVED_TAG`. Links without a timestamp are dropped.
    """
    approved_tags = tags.where(F.col("name") == CLIENT_APPROVED_TAG)
    links = resolve_tags(filter_links_by_type(model_tags, CASE), approved_tags)
    return links.select(F.col("model_id").alias("id"), "created_at").dropna()


def add_batch_tags(cases: DataFrame, plan: DataFrame) -> DataFrame:
    """Filter to cases with a planned `country` and add `batch`, `entity_tags` and `case_tags`."""
    return _add_tag_columns(apply_batch_plan(cases, plan))


def to_case_records(
    approved_cases: DataFrame, plan: DataFrame, countries: DataFrame
) -> DataFrame:
    """Convert cases that have country, region and approval columns to case records.

    A record stores each value once. The sinks map the values to the import fields after sorting.
    """
    return _select_record_columns(apply_batch_plan(approved_cases, plan), countries)


def case_records(tables: Tables, plan: DataFrame) -> DataFrame:
    """Return one record per live case in a planned country and approval matching its `case_id`.

    Cases are not excluded because of flags, earlier batches or deleted companies.
    """
    batched_cases = apply_batch_plan(
        get_cases_with_profile(tables, "country", "region"), plan
    )
    return _select_record_columns(
        enrich_with_approvals(batched_cases, tables.approvals), tables.countries
    )


def _add_tag_columns(batched_cases: DataFrame) -> DataFrame:
    return batched_cases.withColumns(
        {
            "entity_tags": format_outreach_tags(
                F.col("country"), F.col("region"), F.col("batch")
            ),
            "case_tags": case_tags(F.col("batch")),
        }
    )


def _select_record_columns(batched_cases: DataFrame, countries: DataFrame) -> DataFrame:
    return assign_manager(_add_tag_columns(batched_cases), countries).select(
        "id",
        "country",
        "batch",
        "entity_id",
        "case_id",
        "entity_tags",
        "case_tags",
        F.col("manager_name").alias("account_manager"),
        "manager_email",
        "manager_phone",
        F.col("machines_approved_for_engagement").alias("years"),
        F.col("approved_machines_quantity").alias("quantity"),
        F.col("all_time_machines").alias("total_machines"),
    )
