"""Steps that derive profile fields from the tag link table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators import tags
from batchwright.operators.countries import filter_planned_countries
from batchwright.operators.profiles import full_profiles
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import CASE, DECISION_CATEGORY, OBJECT_TYPES

_LINK_COLUMNS = (*tags.OBJECT_KEY, "tag_id", "tag_name", "tag_category_id")


def table_scan(
    spark: SparkSession, source: Source, *, table: str = "model_tags"
) -> DataFrame:
    """Read an input table with its declared schema, after validating that no column is missing."""
    tables = open_tables(spark, source)
    tables.verify([table], optional=())
    return tables[table]


def live_rows(
    spark: SparkSession, source: Source, *, table: str = "model_tags"
) -> DataFrame:
    """Return the rows of a CRM table that are not soft-deleted."""
    return tags.filter_live_rows(open_tables(spark, source)[table])


def links_of_type(
    spark: SparkSession, source: Source, *, model_type: str = CASE
) -> DataFrame:
    """Return the links for one object type, including soft-deleted links."""
    return tags.filter_links_by_type(open_tables(spark, source).model_tags, model_type)


def resolve_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Join live links to live tags to add the tag name and category."""
    tables = open_tables(spark, source)
    return tags.resolve_tags(tables.model_tags, tables.tags).select(*_LINK_COLUMNS)


def batch_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolved links whose tag name is a batch label, regardless of category."""
    tables = open_tables(spark, source)
    return tags.resolve_tags(
        tables.model_tags, tags.filter_batch_tags(tables.tags)
    ).select(*_LINK_COLUMNS)


def category_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot country, region and batch tags into columns for objects that have at least one."""
    return _pivot_active_links(spark, source, "country", "region", "batch")


def name_set_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return objects flagged as a school or public body; `GOV` takes precedence over `EDU`."""
    return _pivot_active_links(spark, source, "unq_reason")


def name_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return objects whose investigation is on hold."""
    return _pivot_active_links(spark, source, "investigation_on_hold")


def ordered_tag_list(spark: SparkSession, source: Source) -> DataFrame:
    """List the decision tags of each object that has any, one entry per link, ordered by tag id."""
    tables = open_tables(spark, source)
    links = tags.filter_links_by_type(tables.model_tags, *OBJECT_TYPES)
    decision_tags = tables.tags.where(F.col("tag_category_id") == DECISION_CATEGORY)
    return (
        full_profiles(links, decision_tags)
        .select(*tags.OBJECT_KEY, "decision")
        .dropna()
    )


def in_country(
    spark: SparkSession, source: Source, *, country: str | None = None
) -> DataFrame:
    """Return objects whose profile country is `country`, or any planned country by default."""
    profiles = _pivot_active_links(spark, source, "country", "region")
    if country is not None:
        return profiles.where(F.col("country") == country)
    planned_countries = open_tables(spark, source).countries
    return filter_planned_countries(profiles, planned_countries).select(
        profiles.columns
    )


def _pivot_active_links(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    return tags.pivot_tags(
        tags.get_active_links(open_tables(spark, source)), tags.OBJECT_KEY, fields
    )
