"""Steps that derive the batch plan from campaigns and batch labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions import labels, text
from batchwright.operators import batches, campaigns
from batchwright.operators.countries import get_known_countries
from batchwright.operators.tags import build_profiles
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.vocabulary import ENTITY


def campaign_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Join live campaign members to their batch labels, with a link count per label."""
    tables = open_tables(spark, source)
    link_counts = (
        batches.get_batch_label_links(tables)
        .groupBy("entity_id", "batch_name")
        .agg(F.count("*").alias("n_links"))
    )
    return campaigns.get_campaign_members(tables).join(link_counts, "entity_id")


def starts_with_ci(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether the campaign name starts with the member's country, ignoring case.

    Members without a country are dropped.
    """
    tables = open_tables(spark, source)
    return (
        campaigns.get_campaign_members(tables)
        .join(build_profiles(tables, ENTITY, "country"), "entity_id")
        .withColumn(
            "is_match", text.starts_with_ci(F.col("campaign_name"), F.col("country"))
        )
    )


def match_campaign_country(spark: SparkSession, source: Source) -> DataFrame:
    """Assign campaign members to the planned countries that the campaign name starts with."""
    tables = open_tables(spark, source)
    matches = campaigns.match_campaign_country(
        campaigns.live_campaigns(tables), tables.countries
    )
    return campaigns.get_campaign_members(tables, matches)


def last_campaign_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Select the labelled campaign whose name sorts last for each country in the CRM."""
    tables = open_tables(spark, source)
    return batches.latest_batches(tables, get_known_countries(tables))


def countries_without_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Find known countries with no batch from any campaign, which would block a launch."""
    tables = open_tables(spark, source)
    countries = get_known_countries(tables)
    return batches.find_countries_without_batch(
        countries, batches.latest_batches(tables, countries)
    )


def batch_number(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the trailing number of each active company batch label; null if there is none."""
    links = batches.get_batch_label_links(open_tables(spark, source))
    return links.withColumn("batch_number", labels.batch_number(F.col("batch_name")))


def next_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the next batch for each labelled company, treating its label as the latest."""
    tables = open_tables(spark, source)
    countries = build_profiles(tables, ENTITY, "country")
    labelled_entities = batches.get_latest_entity_labels(tables).join(
        countries, "entity_id"
    )
    current_batch = labels.batch_number(F.col("batch_name"))
    return batches.mark_held(labelled_entities, tables.countries, tables.holds).select(
        "entity_id",
        "country",
        current_batch.alias("current_batch"),
        "held",
        labels.next_batch(current_batch, F.col("held")).alias("batch"),
    )


def held_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest batch of each planned country that is on hold."""
    return (
        _get_latest_batches_with_holds(open_tables(spark, source))
        .where(F.col("held"))
        .drop("held")
    )


def advancing_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest batch of each planned country that advances to the next batch."""
    return (
        _get_latest_batches_with_holds(open_tables(spark, source))
        .where(~F.col("held"))
        .drop("held")
    )


def _get_latest_batches_with_holds(tables: Tables) -> DataFrame:
    latest_batches = batches.latest_batches(tables, tables.countries).select(
        "country", "batch_name"
    )
    return batches.mark_held(latest_batches, tables.countries, tables.holds)
