"""Audits for false and missed matches in the batch lookup, which relies on campaign names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import batch_number
from batchwright.functions.nulls import total
from batchwright.functions.text import starts_with_ci
from batchwright.operators.batches import (
    get_latest_entity_labels,
    get_batch_label_links,
    plan_next_batches,
)
from batchwright.operators.campaigns import (
    get_campaign_members,
    live_campaigns,
    get_live_entity_ids,
    get_live_targets,
    match_campaign_country,
)
from batchwright.operators.countries import filter_planned_countries
from batchwright.operators.tags import build_profiles
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import ENTITY


def campaign_country_matches(spark: SparkSession, source: Source) -> DataFrame:
    """List the campaigns matched to each country, with total and in-country member counts.

    `whole_word` is false when the country is only a prefix of a longer word in the campaign name.
    """
    tables = open_tables(spark, source)
    matches = match_campaign_country(live_campaigns(tables), tables.countries)
    member_countries = build_profiles(tables, ENTITY, "country").toDF(
        "entity_id", "member_country"
    )
    member_counts = (
        get_campaign_members(tables, matches)
        .join(member_countries, "entity_id", "left")
        .groupBy("campaign_id", "country")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(F.col("member_country") == F.col("country")).alias(
                "n_in_country"
            ),
        )
    )
    next_character = F.substring("campaign_name", F.length("country") + 1, 1)
    return (
        matches.withColumn("whole_word", ~next_character.rlike("[A-Za-z]"))
        .join(member_counts, ["campaign_id", "country"], "left")
        .fillna(0)
    )


def batch_number_collisions(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the entities already tagged with the batch number the next launch will assign.

    `n_entities` should be 0 unless the country is on hold; otherwise the new batch would merge
    with an earlier one, whose entities would be contacted again. `first_free_batch` is a safe
    number to use.
    """
    tables = open_tables(spark, source)
    batch_plan = plan_next_batches(tables, tables.holds, settings.batch_rule)
    number = F.col("number")
    used_numbers = (
        get_batch_label_links(tables)
        .select("entity_id", batch_number(F.col("batch_name")).alias("number"))
        .distinct()
        .join(get_live_entity_ids(tables), "entity_id")
        .join(build_profiles(tables, ENTITY, "country"), "entity_id")
        .groupBy("country", number)
        .count()
    )
    return (
        batch_plan.join(used_numbers, "country", "left")
        .groupBy("country", "batch", "held")
        .agg(
            total(F.when(number == F.col("batch"), F.col("count"))).alias("n_entities"),
            F.coalesce(F.max(number) + 1, F.lit(1)).alias("first_free_batch"),
        )
    )


def untargeted_batched_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Find entities that have a batch label but are not targeted by a campaign in their country.

    The batch lookup misses these labels, so it may reuse one of their batch numbers.
    """
    tables = open_tables(spark, source)
    labelled_entities = (
        filter_planned_countries(
            build_profiles(tables, ENTITY, "country"), tables.countries
        )
        .join(get_latest_entity_labels(tables), "entity_id")
        .join(get_live_entity_ids(tables), "entity_id")
    )
    is_same_country = starts_with_ci(F.col("campaign_name"), F.col("country"))
    return (
        labelled_entities.join(get_live_targets(tables), "entity_id", "left")
        .groupBy("entity_id", "country", "batch_name")
        .agg(
            F.count("campaign_id").alias("n_other_campaigns"),
            F.count_if(is_same_country).alias("n_own_campaigns"),
        )
        .where(F.col("n_own_campaigns") == 0)
        .drop("n_own_campaigns")
    )
