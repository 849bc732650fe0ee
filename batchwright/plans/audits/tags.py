"""Audits for tag data quality issues that affect the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import is_batch_label
from batchwright.functions.nulls import is_true
from batchwright.operators.contacts import get_live_contacts
from batchwright.operators.countries import mark_planned
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import (
    OBJECT_COUNTS,
    OBJECT_KEY,
    get_active_links,
    collect_batch_sets,
    object_count_aggregates,
    feeds,
    filter_links_by_type,
    filter_live_rows,
)
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import BATCH_CATEGORY, CONTACT, ENTITY, OBJECT_TYPES


def country_tag_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find objects tagged with multiple countries; the exports use only the name that sorts last.

    `hides_planned` flags objects excluded because an unplanned country sorts after a planned one.
    """
    tables = open_tables(spark, source)
    links = (
        get_active_links(tables)
        .where(feeds("country"))
        .withColumnRenamed("tag_name", "country")
    )
    # The size of each collected set is bounded by the tag catalog.
    country_names = F.sort_array(F.collect_set("country"))
    max_planned_country = F.max(F.when(F.col("planned"), F.col("country")))
    return (
        mark_planned(links, tables.countries)
        .groupBy(*OBJECT_KEY)
        .agg(
            F.size(country_names).cast("bigint").alias("n_countries"),
            F.array_join(country_names, "|").alias("country_names"),
            F.max("country").alias("country"),
            is_true(max_planned_country < F.max("country")).alias("hides_planned"),
        )
        .where(F.col("n_countries") > 1)
    )


def tag_catalog_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the objects linked to each live tag and flag problematic tag names.

    `canonical_id` groups names that differ only in case or surrounding spaces. `has_comma` flags
    names that an import would split. `batch_mismatch` flags tags that have a batch name but not
    the batch category, or vice versa.
    """
    tables = open_tables(spark, source)
    usage_counts = (
        filter_links_by_type(filter_live_rows(tables.model_tags), *OBJECT_TYPES)
        .select(*OBJECT_KEY, "tag_id")
        .distinct()
        .groupBy("tag_id")
        .agg(*object_count_aggregates())
    )
    name = F.col("name")
    tags = (
        filter_live_rows(tables.tags)
        .withColumnRenamed("id", "tag_id")
        .withColumn("spelling", F.trim(F.lower(name)))
    )
    canonical_ids = tags.groupBy("spelling").agg(F.min("tag_id").alias("canonical_id"))
    has_batch_category = is_true(F.col("tag_category_id") == BATCH_CATEGORY)
    return (
        tags.join(canonical_ids, "spelling", "left")
        .join(usage_counts, "tag_id", "left")
        .fillna(0, list(OBJECT_COUNTS))
        .select(
            "tag_id",
            name,
            "tag_category_id",
            *OBJECT_COUNTS,
            F.coalesce("canonical_id", "tag_id").alias("canonical_id"),
            is_true(name.contains(",")).alias("has_comma"),
            (is_true(is_batch_label(name)) != has_batch_category).alias(
                "batch_mismatch"
            ),
        )
    )


def contact_batch_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find contacts in a batch that their entity is not in, e.g. after out-of-order imports."""
    tables = open_tables(spark, source)
    contact_batches = collect_batch_sets(tables, CONTACT).withColumnRenamed(
        "batches", "own_batches"
    )
    contacts = (
        get_live_contacts(tables)
        .where(F.col("entity_id").isNotNull())
        .join(contact_batches, "contact_id")
    )
    unmatched_batches = F.coalesce(
        F.array_except("own_batches", "batches"), "own_batches"
    )
    return lookup_join(
        contacts, collect_batch_sets(tables, ENTITY), "entity_id", "left"
    ).select(
        "contact_id",
        F.explode(unmatched_batches).alias("contact_batch"),
        "entity_id",
        F.array_max("batches").alias("entity_batch"),
    )
