"""Select the contacts for a launch and build their import records.

A contact inherits its country and region from its parent company, which may be soft-deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.labels import format_outreach_tags
from batchwright.operators.batches import apply_batch_plan
from batchwright.operators.cases import filter_approved_cases
from batchwright.operators.joins import lookup_join, salted_join
from batchwright.operators.tags import (
    get_active_links,
    feeds,
    filter_live_rows,
    build_profiles,
)
from batchwright.sources.tables import Tables
from batchwright.vocabulary import CONTACT, ENTITY

CONTACT_RECORD_COLUMNS = ("country", "batch", "entity_id", "contact_id", "contact_tags")


def all_contacts(tables: Tables) -> DataFrame:
    """Return all contacts, renaming `id` to `contact_id` and `parent_entity_id` to `entity_id`."""
    return tables.contacts.withColumnsRenamed(
        {"id": "contact_id", "parent_entity_id": "entity_id"}
    )


def get_live_contacts(tables: Tables) -> DataFrame:
    """Return the `contact_id` and `entity_id` of contacts that are not soft-deleted."""
    return filter_live_rows(all_contacts(tables)).select("contact_id", "entity_id")


def mark_batched(contacts: DataFrame, tables: Tables) -> DataFrame:
    """Add a `batched` flag, true if the contact itself has an active, named batch-category tag."""
    batched_flags = _get_batched_contact_ids(tables).withColumn("batched", F.lit(True))
    return contacts.join(batched_flags, "contact_id", "left").fillna({"batched": False})


def get_unbatched_contacts(tables: Tables) -> DataFrame:
    """Return live contacts that are not in any batch yet, including those with no tags."""
    return get_live_contacts(tables).join(
        _get_batched_contact_ids(tables), "contact_id", "left_anti"
    )


def count_live_contacts(tables: Tables) -> DataFrame:
    """Count live contacts per parent `entity_id` as `n_contacts`."""
    return (
        get_live_contacts(tables)
        .groupBy("entity_id")
        .agg(F.count("*").alias("n_contacts"))
    )


def count_live_and_unbatched_contacts(tables: Tables) -> DataFrame:
    """Like `count_live_contacts`, plus `n_unbatched_contacts`, which requires a tag link scan."""
    return (
        mark_batched(get_live_contacts(tables), tables)
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("n_contacts"),
            F.count_if(~F.col("batched")).alias("n_unbatched_contacts"),
        )
    )


def get_approved_entity_ids(tables: Tables) -> DataFrame:
    """Return the distinct `entity_id` values of approved cases, including soft-deleted cases."""
    cases = tables.cases.select("case_id", "entity_id").dropna()
    return filter_approved_cases(cases, tables.approvals).select("entity_id").distinct()


def tag_contacts(contacts: DataFrame, parents: DataFrame) -> DataFrame:
    """Join contacts to `parents` with `country`, `region` and `batch`, and add `contact_tags`."""
    return _add_contact_tags(lookup_join(contacts, parents, "entity_id"))


def get_requested_contacts(tables: Tables) -> DataFrame:
    """Return the `request_id` and import record for each unbatched contact a request covers."""
    requested_cases = tables.export_requests.dropna(subset=["country", "batch"]).select(
        "request_id",
        "country",
        "batch",
        F.explode(F.array_distinct("case_ids")).alias("case_id"),
    )
    case_entities = tables.cases.select("case_id", "entity_id").dropna().distinct()
    companies = (
        lookup_join(requested_cases, case_entities, "case_id")
        .drop("case_id")
        .distinct()
    )
    profiles = build_profiles(tables, ENTITY, "country", "region")
    parents = lookup_join(companies, profiles, ["entity_id", "country"])
    requested_contacts = salted_join(
        get_unbatched_contacts(tables),
        parents,
        "entity_id",
        "contact_id",
        get_live_contacts(tables),
    )
    return _add_contact_tags(requested_contacts).select(
        "request_id", *CONTACT_RECORD_COLUMNS
    )


def contact_records(
    tables: Tables,
    plan: DataFrame,
    *,
    entities: DataFrame | None = None,
    include_batched: bool = False,
) -> DataFrame:
    """Build an import record for each live contact of an approved parent in a planned country.

    Args:
        entities: Distinct `entity_id` values to target. Defaults to `get_approved_entity_ids`.
        include_batched: Whether to also tag contacts that were in an earlier batch.
    """
    entities = get_approved_entity_ids(tables) if entities is None else entities
    profiles = build_profiles(tables, ENTITY, "country", "region")
    parents = apply_batch_plan(profiles, plan).join(entities, "entity_id")
    contacts = (
        get_live_contacts(tables) if include_batched else get_unbatched_contacts(tables)
    )
    return tag_contacts(contacts, parents).select(*CONTACT_RECORD_COLUMNS)


def _add_contact_tags(contacts: DataFrame) -> DataFrame:
    tags = format_outreach_tags(F.col("country"), F.col("region"), F.col("batch"))
    return contacts.withColumn("contact_tags", tags)


def _get_batched_contact_ids(tables: Tables) -> DataFrame:
    links = get_active_links(tables, CONTACT).where(feeds("batch"))
    return links.select(F.col("model_id").alias("contact_id")).distinct()
