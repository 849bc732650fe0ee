"""Campaign coverage and overlap reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_true, total
from batchwright.operators.campaigns import get_campaign_members, live_campaigns
from batchwright.operators.cases import filter_approved_cases, get_live_cases
from batchwright.operators.contacts import count_live_contacts
from batchwright.operators.tags import build_profiles
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage
from batchwright.vocabulary import ENTITY


def campaign_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each live campaign's total, approved, batched and waiting members, and its contacts."""
    tables = open_tables(spark, source)
    approved_companies = (
        filter_approved_cases(get_live_cases(tables), tables.approvals)
        .select("entity_id", F.lit(True).alias("approved"))
        .distinct()
    )
    is_approved = is_true("approved")
    is_batched = F.col("batch").isNotNull()
    counts = (
        get_campaign_members(tables)
        .join(approved_companies, "entity_id", "left")
        .join(build_profiles(tables, ENTITY, "batch"), "entity_id", "left")
        .join(count_live_contacts(tables), "entity_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(is_approved).alias("n_approved"),
            F.count_if(is_batched).alias("n_batched"),
            F.count_if(is_approved & ~is_batched).alias("n_waiting"),
            total("n_contacts").alias("n_contacts"),
        )
    )
    return (
        live_campaigns(tables)
        .join(counts, "campaign_id", "left")
        .fillna(0)
        .withColumn("batched_share", F.try_divide("n_batched", "n_members"))
    )


def campaign_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of campaigns that share members, and therefore batch labels.

    To avoid a self-join, companies are counted by their set of campaigns and only the distinct
    sets are exploded into pairs. The size of each set is bounded by the campaign catalog.
    """
    campaign_set_counts = (
        get_campaign_members(open_tables(spark, source))
        .groupBy("entity_id")
        .agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
        .groupBy("campaigns")
        .count()
    )
    campaigns_from_index = F.slice("campaigns", F.col("index") + 1, F.size("campaigns"))
    pair_counts = stage(
        campaign_set_counts.select(
            "*", F.posexplode("campaigns").alias("index", "campaign_a")
        )
        .withColumn("campaign_b", F.explode(campaigns_from_index))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    is_distinct_pair = F.col("campaign_a") != F.col("campaign_b")
    campaign_sizes = pair_counts.where(~is_distinct_pair).drop("campaign_b")
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        pair_counts.where(is_distinct_pair)
        .join(campaign_sizes.toDF("campaign_a", "n_a"), "campaign_a")
        .join(campaign_sizes.toDF("campaign_b", "n_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            "n_a",
            "n_b",
            "n_shared",
            jaccard.alias("jaccard"),
        )
    )
