"""Jobs that determine each country's current and next batch."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import batch_number, label_sort_key
from batchwright.operators.batches import (
    get_batch_candidates,
    get_validated_latest_batches,
    get_latest_entity_labels,
    latest_batches,
    plan_next_batches,
    select_best_candidate,
)
from batchwright.operators.campaigns import get_campaign_members
from batchwright.operators.countries import get_known_countries, mark_planned
from batchwright.settings import (
    BATCH_ORDERS,
    BATCH_PICKS,
    DEFAULT_SETTINGS,
    BatchRule,
    ExportSettings,
)
from batchwright.sources.tables import Source, open_tables


def highest_batch_by_campaign(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the highest batch label among campaign members, grouped by campaign name.

    Campaigns with the same name are combined. `n_entities` is the number of members with a label.
    """
    tables = open_tables(spark, source)
    order = settings.batch_rule.order
    highest_label = F.max_by("batch_name", label_sort_key(F.col("batch_name"), order))
    return (
        get_campaign_members(tables)
        .join(get_latest_entity_labels(tables, [order]), "entity_id")
        .groupBy("campaign_name")
        .agg(
            highest_label.alias("highest_batch_name"),
            F.count_distinct("entity_id").alias("n_entities"),
        )
    )


def latest_batch_by_country(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each planned country's latest batch label and its source campaign.

    Raises an error naming the country if a planned country has no batch label.
    """
    tables = open_tables(spark, source)
    return get_validated_latest_batches(
        tables, tables.countries.select("country"), settings.batch_rule
    )


def batch_plan(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each country its next batch, or reuse the current one if it did not launch.

    Raises an error if a hold number matches no country, a country has no batch, or a latest
    label has no numeric suffix.
    """
    tables = open_tables(spark, source)
    return plan_next_batches(tables, tables.holds, settings.batch_rule)


def country_batch_readiness(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether the next batch number can be determined for each country in the CRM.

    Unlike `batch_plan`, this never raises: `status` is `ok`, `no_batch` or `bad_label`.
    """
    tables = open_tables(spark, source)
    countries = get_known_countries(tables)
    current_batch = batch_number(F.col("batch_name"))
    status = (
        F.when(F.col("batch_name").isNull(), "no_batch")
        .when(current_batch.isNull(), "bad_label")
        .otherwise("ok")
    )
    return (
        mark_planned(countries, tables.countries)
        .join(latest_batches(tables, countries, settings.batch_rule), "country", "left")
        .withColumns({"current_batch": current_batch, "status": status})
    )


def latest_batch_by_rule(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each planned country's latest batch under all four batch rules in a single pass.

    If the default rule returns a lower number than the others, a batch would be issued twice.
    """
    tables = open_tables(spark, source)
    planned_countries = tables.countries.select("country")
    rules = [
        BatchRule(order, pick) for order, pick in product(BATCH_ORDERS, BATCH_PICKS)
    ]
    latest_labels = (
        get_batch_candidates(tables, planned_countries, BATCH_ORDERS)
        .groupBy("country")
        .agg(
            F.array(
                *[select_best_candidate(rule)["batch_name"] for rule in rules]
            ).alias("labels")
        )
    )
    rule_structs = [
        F.struct(
            F.lit(rule.order).alias("batch_order"),
            F.lit(rule.pick).alias("pick"),
            F.get("labels", index).alias("batch_name"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        planned_countries.join(latest_labels, "country", "left")
        .select("country", F.inline(F.array(*rule_structs)))
        .withColumn("batch_number", batch_number(F.col("batch_name")))
    )
