"""Audit approval outcomes and find the keys that cause duplicate export rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_live, is_true
from batchwright.functions.text import is_case_key, normalize_case_key
from batchwright.operators.cases import aggregate_approvals, get_live_cases
from batchwright.operators.countries import mark_planned
from batchwright.operators.joins import flag_matches, lookup_join
from batchwright.operators.tags import (
    get_active_links,
    collect_batch_sets,
    feeds,
    build_profiles,
)
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import CASE, CLIENT_APPROVED_TAG, ENTITY


def approval_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each approved case key is included in the case export and, if not, why.

    `n_export_rows` sums to the export's row count.
    """
    tables = open_tables(spark, source)
    cases = tables.cases.join(build_profiles(tables, CASE, "country"), "id", "left")
    case_counts = (
        mark_planned(cases, tables.countries)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(is_live()).alias("n_live"),
            F.count_if(is_live() & F.col("country").isNotNull()).alias(
                "n_with_country"
            ),
            F.count_if(is_live() & F.col("planned")).alias("n_planned"),
        )
    )
    outcome = (
        F.when(F.col("n_cases") == 0, "unknown_case")
        .when(F.col("n_live") == 0, "case_deleted")
        .when(F.col("n_planned") > 0, "exported")
        .when(F.col("n_with_country") > 0, "other_country")
        .otherwise("no_country")
    )
    return (
        tables.approvals.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.count("*").alias("n_approvals"))
        .join(case_counts, "case_id", "left")
        .fillna(0)
        .select(
            "case_id",
            outcome.alias("outcome"),
            "n_approvals",
            "n_cases",
            (F.col("n_approvals") * F.col("n_planned")).alias("n_export_rows"),
        )
    )


def approval_key_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find approvals that are unmatched because of a typo, and suggest the intended case key.

    Keys are matched exactly, so extra whitespace or full-width characters silently exclude an
    approved case from the launch. `already_approved` is true if another approval has the correct
    key.
    """
    tables = open_tables(spark, source)
    mistyped = (
        aggregate_approvals(tables.approvals)
        .withColumn("repaired_case_id", normalize_case_key(F.col("case_id")))
        .where(F.col("repaired_case_id") != F.col("case_id"))
        .where(is_case_key(F.col("repaired_case_id")))
    )
    live_keys = get_live_cases(tables).select("case_id").distinct()
    repairs = (
        mistyped.join(live_keys, "case_id", "left_anti")
        .select("case_id", "repaired_case_id", "n_approvals", "machines")
        .toDF("typed_case_id", "case_id", "n_approvals", "machines")
        .join(live_keys, "case_id")
    )
    return flag_matches(repairs, tables.approvals, "case_id", "already_approved")


def repeated_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Find case keys that were approved more than once, which causes duplicate export rows.

    `n_versions` is 1 for exact duplicates and greater than 1 if the values conflict.
    """
    quantity = F.col("approved_machines_quantity")
    versions = (
        open_tables(spark, source)
        .approvals.where(F.col("case_id").isNotNull())
        .groupBy(
            "case_id", "machines_approved_for_engagement", quantity, "all_time_machines"
        )
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return (
        versions.groupBy("case_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min(quantity).alias("min_quantity"),
            F.max(quantity).alias("max_quantity"),
            F.sum(quantity * F.col("copies")).alias("sum_quantity"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_case_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find case keys shared by multiple live cases, which an import cannot distinguish."""
    tables = open_tables(spark, source)
    duplicate_keys = (
        get_live_cases(tables)
        .where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_distinct("entity_id").alias("n_entities"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("n_cases") > 1)
    )
    return flag_matches(duplicate_keys, tables.approvals, "case_id", "approved")


def import_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List live cases whose approvals are inconsistent with the tags applied by imports.

    `finding` is `not_imported`, `not_approved`, `no_batch`, or `entity_not_tagged` if the company
    is not in any of the case's batches.
    """
    tables = open_tables(spark, source)
    is_import_tag = F.col("tag_name") == CLIENT_APPROVED_TAG
    # The number of batch names collected per case is bounded by the tag catalog size.
    case_batches = F.collect_set(F.when(feeds("batch"), F.col("tag_name")))
    import_status = (
        get_active_links(tables, CASE)
        .where(is_import_tag | feeds("batch"))
        .groupBy(F.col("model_id").alias("id"))
        .agg(
            F.bool_or(is_import_tag).alias("imported"),
            case_batches.alias("case_batches"),
        )
    )
    cases_with_status = get_live_cases(tables).join(import_status, "id", "left")
    cases = flag_matches(cases_with_status, tables.approvals, "case_id", "approved")
    is_approved = F.col("approved")
    is_imported = is_true("imported")
    cases_to_check = cases.where(is_approved | is_imported)
    finding = (
        F.when(~is_imported, "not_imported")
        .when(~is_approved, "not_approved")
        .when(F.size("case_batches") == 0, "no_batch")
        .when(
            ~is_true(F.arrays_overlap("case_batches", "batches")), "entity_not_tagged"
        )
    )
    return (
        lookup_join(
            cases_to_check, collect_batch_sets(tables, ENTITY), "entity_id", "left"
        )
        .select("id", "case_id", "entity_id", finding.alias("finding"))
        .dropna(subset="finding")
    )
