"""Referential integrity checks for the CRM tables, as the extract does not enforce foreign keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_live, total
from batchwright.operators.tags import filter_links_by_type, filter_live_rows
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import CASE, CONTACT, ENTITY


def reference_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the live rows with a null key, missing parent or deleted parent, per foreign key."""
    tables = open_tables(spark, source)
    links = tables.model_tags
    targets = tables.campaign_targets
    checks = [
        _check_foreign_key("link_tag", links, "tag_id", tables.tags),
        _check_foreign_key(
            "link_entity",
            filter_links_by_type(links, ENTITY),
            "model_id",
            tables.entities,
        ),
        _check_foreign_key(
            "link_case", filter_links_by_type(links, CASE), "model_id", tables.cases
        ),
        _check_foreign_key(
            "link_contact",
            filter_links_by_type(links, CONTACT),
            "model_id",
            tables.contacts,
        ),
        _check_foreign_key("case_entity", tables.cases, "entity_id", tables.entities),
        _check_foreign_key(
            "contact_entity", tables.contacts, "parent_entity_id", tables.entities
        ),
        _check_foreign_key("target_campaign", targets, "campaign_id", tables.campaigns),
        _check_foreign_key("target_entity", targets, "entity_id", tables.entities),
    ]
    return reduce(DataFrame.union, checks)


def _check_foreign_key(
    ref_name: str, child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Count live child rows by reference status, pre-aggregating by key to avoid join skew."""

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    key = F.col("id")
    parent_is_live = F.col("parent_is_live")
    return (
        filter_live_rows(child_df)
        .groupBy(F.col(foreign_key).alias("id"))
        .count()
        .join(parent_df.select("id", is_live().alias("parent_is_live")), "id", "left")
        .agg(
            F.lit(ref_name).alias("ref_name"),
            total("count").alias("n_rows"),
            count_rows_where(key.isNull()).alias("n_null"),
            count_rows_where(key.isNotNull() & parent_is_live.isNull()).alias(
                "n_missing"
            ),
            count_rows_where(~parent_is_live).alias("n_deleted"),
            count_rows_where(parent_is_live).alias("n_ok"),
        )
    )
