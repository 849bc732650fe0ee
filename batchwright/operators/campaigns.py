"""Look up campaigns and their target companies, and match campaigns to countries by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.functions.text import starts_with_ci
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.tags import filter_live_rows
from batchwright.sources.tables import Tables


def live_campaigns(tables: Tables) -> DataFrame:
    """Return the `campaign_id` and `campaign_name` of each live campaign."""
    return filter_live_rows(tables.campaigns).select(
        F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")
    )


def get_live_entity_ids(tables: Tables) -> DataFrame:
    """Return the `entity_id` of each live company."""
    return filter_live_rows(tables.entities).select(F.col("id").alias("entity_id"))


def get_live_targets(tables: Tables, campaigns: DataFrame | None = None) -> DataFrame:
    """Join `campaigns` (default: all live campaigns) to the `entity_id` of each live target.

    Targets are deduplicated before any join on the company, so a company has at most one row per
    campaign.
    """
    campaigns = live_campaigns(tables) if campaigns is None else campaigns
    targets = (
        filter_live_rows(tables.campaign_targets)
        .select("campaign_id", "entity_id")
        .distinct()
    )
    return targets.join(broadcast_if_small(campaigns), "campaign_id")


def get_campaign_members(
    tables: Tables, campaigns: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `get_live_targets` whose company exists and is live."""
    return get_live_targets(tables, campaigns).join(
        get_live_entity_ids(tables), "entity_id"
    )


def match_campaign_country(campaigns: DataFrame, countries: DataFrame) -> DataFrame:
    """Join each campaign to every `country` that its `campaign_name` starts with, ignoring case.

    The prefix check runs within an equi-join on the first letter. Each campaign also gets the
    empty string as a join key, so that an empty country name still matches.
    """

    def first_letter(column: str) -> Column:
        return F.substring(F.lower(column), 1, 1)

    join_keys = F.array_distinct(F.array(first_letter("campaign_name"), F.lit("")))
    prefixes = countries.select("country", first_letter("country").alias("initial"))
    return (
        campaigns.withColumn("initial", F.explode(join_keys))
        .join(broadcast_if_small(prefixes), "initial")
        .where(starts_with_ci(F.col("campaign_name"), F.col("country")))
        .drop("initial")
    )
