"""Steps that derive import record fields from cases, contacts and approvals."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.operators import batches, cases, contacts, countries
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import SINGLE_VALUE_FIELDS, build_profiles
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sinks import case_fields
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.vocabulary import ENTITY

_CASE_COLUMNS = ("id", "case_id", "entity_id")


def approved_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct case keys from the first column of the approvals."""
    approvals = open_tables(spark, source).approvals
    return cases.get_approved_keys(approvals, approvals.columns[0])


def approved_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return approved cases, live or deleted; duplicate approvals do not duplicate rows."""
    tables = open_tables(spark, source)
    return cases.filter_approved_cases(tables.cases, tables.approvals).select(
        *_CASE_COLUMNS, "deleted_at"
    )


def cases_with_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Join live cases to their own profile fields, dropping cases that have none."""
    return cases.get_cases_with_profile(
        open_tables(spark, source), *SINGLE_VALUE_FIELDS
    )


def enrich_with_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Join live cases to approvals on the case key, producing one row per matching approval."""
    tables = open_tables(spark, source)
    return cases.enrich_with_approvals(cases.get_live_cases(tables), tables.approvals)


def fill_approval_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the import fields of each case record that come from the approval sheet."""
    tables = open_tables(spark, source)
    approval_columns = ("case_id", "years", "quantity", "total_machines")
    records = cases.case_records(tables, batches.plan_next_batches(tables))
    filled_records = case_fields.fill_approval_fields(
        records.select("id", "entity_id", *approval_columns)
    )
    return filled_records.drop(*approval_columns)


def constant_fields(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each exported case with the constant import fields from the launch settings."""
    exported_cases = cases.exported_cases(open_tables(spark, source)).select(
        *_CASE_COLUMNS
    )
    return case_fields.add_constant_fields(exported_cases, settings)


def assign_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Add the account manager to each live case with a country; null outside planned countries."""
    tables = open_tables(spark, source)
    return countries.assign_manager(
        cases.get_cases_with_profile(tables, "country"), tables.countries
    )


def apply_batch_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the planned batch to each live case in a planned country, with holds applied."""
    tables = open_tables(spark, source)
    plan = batches.plan_next_batches(tables, tables.holds)
    return batches.apply_batch_plan(
        cases.get_cases_with_profile(tables, "country"), plan
    )


def outreach_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Build the company tag string for each live case in a planned country."""
    tagged_cases = _build_tagged_cases(open_tables(spark, source))
    return tagged_cases.select("id", "country", "region", "batch", "entity_tags")


def case_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Build the case tag string for each live case in a planned country."""
    return _build_tagged_cases(open_tables(spark, source)).select(
        "id", "batch", "case_tags"
    )


def contacts_with_parent_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Join live contacts to their company's country and region, dropping those with neither."""
    tables = open_tables(spark, source)
    entity_profiles = build_profiles(tables, ENTITY, "country", "region")
    return lookup_join(contacts.get_live_contacts(tables), entity_profiles, "entity_id")


def contacts_of_approved(spark: SparkSession, source: Source) -> DataFrame:
    """Return live contacts whose company has an approved case, even a soft-deleted one."""
    tables = open_tables(spark, source)
    approved_entity_ids = contacts.get_approved_entity_ids(tables)
    return lookup_join(
        contacts.get_live_contacts(tables), approved_entity_ids, "entity_id"
    )


def unbatched_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return live contacts that have no batch tag of their own."""
    return contacts.get_unbatched_contacts(open_tables(spark, source))


def _build_tagged_cases(tables: Tables) -> DataFrame:
    profiled_cases = cases.get_cases_with_profile(tables, "country", "region")
    return cases.add_batch_tags(profiled_cases, batches.plan_next_batches(tables))
