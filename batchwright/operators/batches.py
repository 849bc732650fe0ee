"""Find each country's latest batch and build the batch plan for a launch.

The CRM does not store a batch counter, so it is derived from the batch labels on the companies
targeted by a country's campaigns. A batch plan has one row per planned country, with at least the
columns `country` and `batch`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.errors import BatchPlanError, raise_if_any_rows
from batchwright.functions.labels import batch_number, label_sort_key, next_batch
from batchwright.functions.nulls import is_true
from batchwright.operators.campaigns import (
    live_campaigns,
    get_live_entity_ids,
    match_campaign_country,
)
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.tags import (
    filter_batch_tags,
    filter_links_by_type,
    filter_live_rows,
    replace_rank_with_name,
    get_ranked_tags,
    resolve_tags,
)
from batchwright.settings import DEFAULT_RULE, BatchRule
from batchwright.sources.tables import Tables
from batchwright.storage.staging import pin
from batchwright.vocabulary import ENTITY


def get_batch_label_links(tables: Tables) -> DataFrame:
    """Return `entity_id` and `batch_name` for every active link from a company to a batch label."""
    links = resolve_tags(
        filter_links_by_type(tables.model_tags, ENTITY), filter_batch_tags(tables.tags)
    )
    return links.select(
        F.col("model_id").alias("entity_id"), F.col("tag_name").alias("batch_name")
    )


def get_latest_entity_labels(
    tables: Tables, orders: Sequence[str] = ("text",)
) -> DataFrame:
    """Return each company's highest active batch label under each sort order in `orders`."""
    links = resolve_tags(
        filter_links_by_type(tables.model_tags, ENTITY),
        filter_batch_tags(get_ranked_tags(tables)),
    )
    max_ranks = [F.max(f"{order}_rank").alias(order) for order in orders]
    latest = links.groupBy(F.col("model_id").alias("entity_id")).agg(*max_ranks)
    for order in orders:
        latest = replace_rank_with_name(latest, order, tables, order)
    return latest.select("entity_id", F.explode(F.array(*orders)).alias("batch_name"))


def get_batch_candidates(
    tables: Tables, countries: DataFrame, orders: Sequence[str]
) -> DataFrame:
    """Return the latest batch labels of each country's campaign members, once per live target.

    Duplicate targets cannot change the highest label, so they are kept to avoid a shuffle.
    """
    campaigns = match_campaign_country(live_campaigns(tables), countries)
    targets = filter_live_rows(tables.campaign_targets).select(
        "campaign_id", "entity_id"
    )
    entity_labels = get_latest_entity_labels(tables, orders).join(
        get_live_entity_ids(tables), "entity_id"
    )
    members = lookup_join(targets, entity_labels, "entity_id")
    return members.join(broadcast_if_small(campaigns), "campaign_id")


def select_best_candidate(rule: BatchRule) -> Column:
    """Return an aggregate that picks a country's `campaign_name` and `batch_name` under `rule`."""
    campaign = F.col("campaign_name")
    label = label_sort_key(F.col("batch_name"), rule.order)
    sort_keys = (campaign, label) if rule.pick == "last_campaign" else (label, campaign)
    return F.max_by(F.struct("campaign_name", "batch_name"), F.struct(*sort_keys))


def latest_batches(
    tables: Tables, countries: DataFrame, rule: BatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return `country`, `campaign_name` and `batch_name` for the `countries` that have a batch."""
    return (
        get_batch_candidates(tables, countries, [rule.order])
        .groupBy("country")
        .agg(select_best_candidate(rule).alias("winner"))
        .select("country", "winner.*")
    )


def find_countries_without_batch(countries: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the rows of `countries` that have no batch label in `latest`."""
    return countries.join(latest, "country", "left_anti")


def find_unknown_holds(holds: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct `country_no` values in `holds` that match no country."""
    return (
        holds.select("country_no").distinct().join(countries, "country_no", "left_anti")
    )


def mark_held(df: DataFrame, countries: DataFrame, holds: DataFrame) -> DataFrame:
    """Add a `held` flag that is true if the row's country number is in `holds` at least once."""
    held_countries = countries.join(holds, "country_no", "left_semi")
    flags = held_countries.select("country", F.lit(True).alias("held"))
    flagged = df.join(broadcast_if_small(flags), "country", "left")
    return flagged.withColumn("held", is_true("held"))


def get_validated_latest_batches(
    tables: Tables, countries: DataFrame, rule: BatchRule
) -> DataFrame:
    """Add the `latest_batches` columns to the planned `countries` and materialize the result once.

    Raises:
        BatchPlanError: a country has no batch.
    """
    # Each country is unioned in as a candidate with a null label, which ranks below all others.
    candidates = get_batch_candidates(tables, tables.countries, [rule.order])
    passthrough_columns = [
        F.max(column).alias(column)
        for column in countries.columns
        if column != "country"
    ]
    latest = pin(
        countries.unionByName(candidates, allowMissingColumns=True)
        .groupBy("country")
        .agg(select_best_candidate(rule).alias("winner"), *passthrough_columns)
        .select(*countries.columns, "winner.*")
    )
    missing = latest.where(F.col("batch_name").isNull()).select("country")
    raise_if_any_rows(
        missing, BatchPlanError, "no campaign has a batch label for the countries"
    )
    return latest


def plan_next_batches(
    tables: Tables, holds: DataFrame | None = None, rule: BatchRule = DEFAULT_RULE
) -> DataFrame:
    """Build a plan that advances every planned country by one batch, except those in `holds`.

    Raises:
        BatchPlanError: a hold number matches no country, a country has no batch, or its latest
            label does not end in a number.
    """
    countries = tables.countries.select("country")
    if holds is None:
        countries = countries.withColumn("held", F.lit(False))
    else:
        unknown_holds = find_unknown_holds(holds, tables.countries)
        raise_if_any_rows(unknown_holds, BatchPlanError, "hold numbers name no country")
        countries = mark_held(countries, tables.countries, holds)

    current_batch = batch_number(F.col("batch_name"))
    plan = get_validated_latest_batches(tables, countries, rule).select(
        "country",
        "batch_name",
        current_batch.alias("current_batch"),
        "held",
        next_batch(current_batch, F.col("held")).alias("batch"),
    )
    unnumbered = plan.where(F.col("batch").isNull()).select("country", "batch_name")
    raise_if_any_rows(
        unnumbered, BatchPlanError, "latest batch labels do not end in a number"
    )
    return plan


def reset_to_current_batch(plan: DataFrame) -> DataFrame:
    """Reset every country in a plan from `plan_next_batches` to its current batch."""
    return plan.withColumn("batch", F.col("current_batch"))


def plan_current_batches(tables: Tables, rule: BatchRule = DEFAULT_RULE) -> DataFrame:
    """Build a plan that keeps every country on its current batch, as used by the contact export.

    Raises the same errors as `plan_next_batches`.
    """
    return reset_to_current_batch(plan_next_batches(tables, rule=rule))


def apply_batch_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Filter to planned countries and add each row's `batch`, in one join for all countries."""
    return df.join(broadcast_if_small(plan.select("country", "batch")), "country")
