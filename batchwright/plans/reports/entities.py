"""Company reports: per-company metrics and groups of records that belong to the same firm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.text import case_family
from batchwright.operators.campaigns import get_live_entity_ids, get_live_targets
from batchwright.operators.cases import count_cases_by_entity, get_live_cases
from batchwright.operators.contacts import count_live_and_unbatched_contacts
from batchwright.operators.graph import connected_components, find_nearest_labels
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import build_profiles
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.staging import stage
from batchwright.vocabulary import ENTITY


def entity_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per live company: profile, cases, approved machines, contacts and campaigns.

    Each input is aggregated to one row per company first, so all joins share one partitioning.
    """
    tables = open_tables(spark, source)
    campaign_counts = (
        get_live_targets(tables)
        .groupBy("entity_id")
        .agg(F.count("*").alias("n_campaigns"))
    )
    return (
        get_live_entity_ids(tables)
        .join(
            build_profiles(tables, ENTITY, "country", "region", "batch"),
            "entity_id",
            "left",
        )
        .join(count_cases_by_entity(tables, tables.approvals), "entity_id", "left")
        .join(count_live_and_unbatched_contacts(tables), "entity_id", "left")
        .join(campaign_counts, "entity_id", "left")
        .fillna(0)
    )


def entity_family_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group live companies into connected components linked by shared case families.

    A group is probably a single firm, which should not be contacted once per record. `group_id`
    is the minimum entity id in the group.
    """
    tables = open_tables(spark, source)
    components = stage(connected_components(_get_family_members(tables)))
    group_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    entity_groups = lookup_join(components, group_stats, "component").withColumnRenamed(
        "node", "entity_id"
    )
    return (
        get_live_entity_ids(tables)
        .join(entity_groups, "entity_id", "left")
        .select(
            "entity_id",
            F.coalesce("group_id", "entity_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def entity_country_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Infer a country for each live company without one, from the nearest connected companies.

    Contacts of a company without a country are never exported. `hops` is the distance to those
    companies in shared case families. `country` and `hops` are null if no connected company has
    a country.
    """
    tables = open_tables(spark, source)
    countries = stage(build_profiles(tables, ENTITY, "country"))
    members = lookup_join(
        _get_family_members(tables), countries.toDF("node", "label"), "node", "left"
    )
    inferred_countries = find_nearest_labels(members).toDF(
        "entity_id", "country", "hops"
    )
    entities_without_country = get_live_entity_ids(tables).join(
        countries, "entity_id", "left_anti"
    )
    return entities_without_country.join(inferred_countries, "entity_id", "left")


def _get_family_members(tables: Tables) -> DataFrame:
    """Return (live company, case family) pairs as `node` and `group`, for shared families only."""
    entity_families = (
        get_live_cases(tables)
        .select("entity_id", case_family(F.col("case_id")).alias("group"))
        .dropna()
    )
    live_entity_families = lookup_join(
        entity_families, get_live_entity_ids(tables), "entity_id"
    )
    members = live_entity_families.select(
        F.col("entity_id").alias("node"), "group"
    ).distinct()
    shared_families = (
        members.groupBy("group").count().where(F.col("count") > 1).select("group")
    )
    return stage(lookup_join(members, shared_families, "group"))
