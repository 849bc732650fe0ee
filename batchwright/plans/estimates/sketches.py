"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.times import utc_month
from batchwright.operators.campaigns import (
    get_campaign_members,
    live_campaigns,
    match_campaign_country,
)
from batchwright.operators.cases import enrich_with_approvals, get_planned_cases
from batchwright.operators.contacts import get_live_contacts
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import OBJECT_KEY, filter_links_by_type
from batchwright.sources.tables import Source, open_tables
from batchwright.vocabulary import OBJECT_TYPES

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct entities and contacts each country's campaigns reach.

    The row with a null country is the grand total, computed by merging the per-country sketches.
    """
    tables = open_tables(spark, source)
    campaigns = match_campaign_country(live_campaigns(tables), tables.countries)
    members = (
        get_campaign_members(tables, campaigns)
        .select("country", "entity_id")
        .distinct()
    )
    entity_sketches = members.groupBy("country").agg(
        _hll_sketch("entity_id").alias("entities")
    )
    contact_sketches = (
        lookup_join(get_live_contacts(tables), members, "entity_id")
        .groupBy("country")
        .agg(_hll_sketch("contact_id").alias("contacts"))
    )
    grand_total_key = F.lit(None).cast("string")
    combined = tables.countries.select("country").union(
        spark.range(1).select(grand_total_key)
    )
    for df in (
        campaigns.select("country", "campaign_id"),
        entity_sketches,
        contact_sketches,
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return (
        combined.withColumn("country", F.explode(F.array("country", grand_total_key)))
        .groupBy("country")
        .agg(
            F.count_distinct("campaign_id").alias("n_campaigns"),
            F.hll_sketch_estimate(F.hll_union_agg("entities", True)).alias(
                "approx_entities"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("contacts", True)).alias(
                "approx_contacts"
            ),
        )
    )


def approx_monthly_tagged_objects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of tagged objects, per object type.

    Builds the monthly sketches in a single pass and merges them for the cumulative count.
    """
    links = filter_links_by_type(open_tables(spark, source).model_tags, *OBJECT_TYPES)
    monthly_sketches = (
        links.where(F.col("created_at").isNotNull())
        .groupBy("model_type", utc_month(F.col("created_at")).alias("month_start"))
        .agg(F.count("*").alias("n_links"), _hll_sketch("model_id").alias("objects"))
    )
    cumulative_sketch = F.hll_union_agg("objects").over(
        Window.partitionBy("model_type").orderBy("month_start")
    )
    return monthly_sketches.withColumns(
        {
            "approx_objects": F.hll_sketch_estimate("objects"),
            "approx_objects_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("objects")


def approx_quantity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate five percentiles of the approved machine count for each planned country."""
    tables = open_tables(spark, source)
    quantity = F.col("approved_machines_quantity")
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        enrich_with_approvals(
            get_planned_cases(tables), tables.approvals.where(quantity.isNotNull())
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("n_values"),
            F.lit(list(PERCENTILES)).alias("pct"),
            F.percentile_approx(quantity, fractions, _QUANTILE_ACCURACY).alias(
                "quantity"
            ),
        )
        .select("country", "n_values", F.inline(F.arrays_zip("pct", "quantity")))
        .select("country", "pct", "n_values", "quantity")
    )


def approx_churning_links(
    spark: SparkSession, source: Source, *, min_share: float = 0.0015
) -> DataFrame:
    """Find (object, tag) pairs with at least `min_share` of all links, a sign of faulty automation.

    `freqItems` returns at most `1 / min_share` candidates, with no false negatives. A second scan
    counts only those candidates, which avoids shuffling the full link table.
    """
    keys = [*OBJECT_KEY, "tag_id"]
    links = open_tables(spark, source).model_tags.withColumn("pair", F.xxhash64(*keys))
    candidates = links.freqItems(["pair"], min_share).first()[0]
    return (
        links.where(F.col("pair").isin(candidates))
        .groupBy(keys)
        .agg(F.count("*").alias("approx_links"))
        .where(F.col("approx_links") >= min_share * links.count())
    )


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _LOG2_REGISTERS)
