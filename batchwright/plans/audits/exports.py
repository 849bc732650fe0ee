"""Audits for suspect and missing rows in the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_live, is_true
from batchwright.operators.cases import (
    filter_approved_cases,
    exported_cases,
    get_live_cases,
)
from batchwright.operators.contacts import (
    all_contacts,
    get_approved_entity_ids,
    count_live_and_unbatched_contacts,
    count_live_contacts,
    mark_batched,
    get_unbatched_contacts,
)
from batchwright.operators.countries import filter_planned_countries, mark_planned
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import ID_COLUMNS, build_profiles
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import CASE, CONTACT, ENTITY


def flagged_approved_cases(spark: SparkSession, source: Source) -> DataFrame:
    """List the exported cases that are schools, public bodies, on hold or already in a batch."""
    flag_columns = ("unq_reason", "investigation_on_hold", "batch")
    return (
        exported_cases(open_tables(spark, source), *flag_columns)
        .where(F.coalesce(*flag_columns).isNotNull())
        .select(
            "id",
            "case_id",
            "entity_id",
            "country",
            "unq_reason",
            F.col("investigation_on_hold").isNotNull().alias("on_hold"),
            F.col("batch").alias("earlier_batch"),
        )
    )


def case_entity_country_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find approved cases whose country differs from their entity's.

    Such a case and its `n_contacts` contacts would be delivered in different files.
    """
    tables = open_tables(spark, source)
    case_countries = build_profiles(tables, CASE, "country").toDF("id", "case_country")
    entities = (
        build_profiles(tables, ENTITY, "country")
        .withColumnRenamed("country", "entity_country")
        .join(count_live_contacts(tables), "entity_id", "full")
    )
    cases_with_entity = get_live_cases(tables).where(F.col("entity_id").isNotNull())
    cases = filter_approved_cases(cases_with_entity, tables.approvals).join(
        case_countries, "id", "left"
    )
    return (
        lookup_join(cases, entities, "entity_id", "left")
        .where(~F.col("case_country").eqNullSafe(F.col("entity_country")))
        .select(
            "id", "case_id", "entity_id", "case_country", "entity_country", "n_contacts"
        )
        .fillna({"n_contacts": 0})
    )


def deleted_record_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """List exported cases and contacts that depend on a deleted or missing entity or case."""
    tables = open_tables(spark, source)
    entities = tables.entities.select(
        F.col("id").alias("entity_id"), is_live().alias("is_live")
    )
    entity_issue = (
        F.when(F.col("entity_id").isNull(), "no_entity")
        .when(F.col("is_live").isNull(), "entity_missing")
        .when(~F.col("is_live"), "entity_deleted")
    )
    cases = lookup_join(exported_cases(tables), entities, "entity_id", "left")

    planned_entities = filter_planned_countries(
        build_profiles(tables, ENTITY, "country"), tables.countries
    )
    checked_entities = (
        filter_approved_cases(tables.cases, tables.approvals)
        .groupBy("entity_id")
        .agg(F.bool_or(is_live()).alias("has_live_case"))
        .join(planned_entities, "entity_id")
        .join(entities, "entity_id", "left")
        .withColumn(
            "reason", entity_issue.when(~F.col("has_live_case"), "cases_deleted")
        )
    )
    contacts = lookup_join(
        get_unbatched_contacts(tables), checked_entities, "entity_id"
    )

    def select_affected_rows(df: DataFrame, model_type: str) -> DataFrame:
        return df.where(F.col("reason").isNotNull()).select(
            F.lit(model_type).alias("model_type"),
            F.col(ID_COLUMNS[model_type]).alias("model_id"),
            "entity_id",
            "reason",
        )

    affected_cases = select_affected_rows(
        cases.withColumn("reason", entity_issue), CASE
    )
    return affected_cases.union(select_affected_rows(contacts, CONTACT))


def contact_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the contacts remaining after each contact export filter, per country.

    Contacts are pre-aggregated by entity, so the joins process at most one row per entity.
    """
    tables = open_tables(spark, source)
    counts_by_entity = (
        mark_batched(all_contacts(tables), tables)
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("n_contacts"),
            F.count_if(is_live()).alias("n_live"),
            F.count_if(is_live() & ~F.col("batched")).alias("n_unbatched"),
        )
    )
    approved_flag = is_true("approved").cast("bigint")
    funnel = (
        counts_by_entity.join(
            build_profiles(tables, ENTITY, "country"), "entity_id", "left"
        )
        .join(
            get_approved_entity_ids(tables).withColumn("approved", F.lit(True)),
            "entity_id",
            "left",
        )
        .groupBy("country")
        .agg(
            F.sum("n_contacts").alias("n_contacts"),
            F.sum("n_live").alias("n_live"),
            F.sum(approved_flag * F.col("n_live")).alias("n_approved"),
            F.sum(approved_flag * F.col("n_unbatched")).alias("n_unbatched"),
        )
    )
    return mark_planned(funnel, tables.countries).select(
        "country", "planned", "n_contacts", "n_live", "n_approved", "n_unbatched"
    )


def unreachable_approved_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Find entities that have exported cases but no contacts in the contact export."""
    tables = open_tables(spark, source)
    entities = (
        exported_cases(tables)
        .where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count("*").alias("n_cases"))
        .join(count_live_and_unbatched_contacts(tables), "entity_id", "left")
        .join(build_profiles(tables, ENTITY, "country"), "entity_id", "left")
        .fillna({"n_contacts": 0})
    )
    reason = (
        F.when(F.col("n_contacts") == 0, "no_contacts")
        .when(F.col("country").isNull(), "no_country")
        .when(~F.col("planned"), "other_country")
        .when(F.col("n_unbatched_contacts") == 0, "all_batched")
    )
    return (
        mark_planned(entities, tables.countries)
        .select("entity_id", reason.alias("reason"), "n_cases", "n_contacts")
        .dropna(subset="reason")
    )
