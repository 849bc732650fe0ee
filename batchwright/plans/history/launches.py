"""Backfill of what a launch would have exported in each past month.

To avoid duplicating the CRM data for every month, each object's tags are collapsed into a small
array of month spans, and each row filters that array by its own month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import batch_number, is_batch_label
from batchwright.functions.times import utc_month
from batchwright.operators.batches import select_best_candidate
from batchwright.operators.campaigns import match_campaign_country
from batchwright.operators.contacts import all_contacts
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.tags import (
    ID_COLUMNS,
    join_tag_details,
    feeds,
    filter_links_by_type,
)
from batchwright.settings import DEFAULT_RULE
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.vocabulary import CASE, CONTACT, ENTITY

_COUNTRY_MONTH_KEY = ["country", "month_start"]


def launch_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Replay each month's approvals against the CRM state as of the end of that month.

    Returns each planned country's latest batch (null if none) and the number of case records and
    contacts a launch would have exported. Rows with a null `created_at` are treated as having
    always existed.
    """
    tables = open_tables(spark, source)
    month = utc_month(F.col("received_at")).alias("month_start")
    monthly_approvals = (
        tables.approvals.groupBy("case_id", month).count().dropna(subset="month_start")
    )
    # Safe to collect: one row per calendar month, regardless of the number of approvals.
    months = [
        row[0] for row in tables.approvals.select(month).dropna().distinct().collect()
    ]
    exploded_months = F.explode(F.lit(months).cast("array<date>")).alias("month_start")

    cases = tables.cases.join(
        _collect_tag_spans(tables, CASE, feeds("country")), "id", "left"
    )
    approved_cases = _join_monthly(cases, monthly_approvals, "case_id").where(
        _is_created_by_month(_created_month())
    )
    case_counts = (
        approved_cases.where(_is_live_at_month_end(_deleted_month()))
        .groupBy(_max_active_tag_name().alias("country"), "month_start")
        .agg(F.sum("count").alias("n_case_rows"))
    )
    return (
        tables.countries.select("country", exploded_months)
        .join(
            _get_latest_batch_labels(tables, exploded_months),
            _COUNTRY_MONTH_KEY,
            "left",
        )
        .withColumn("current_batch", batch_number(F.col("batch_name")))
        .join(case_counts, _COUNTRY_MONTH_KEY, "left")
        .join(
            _count_monthly_contacts(tables, approved_cases), _COUNTRY_MONTH_KEY, "left"
        )
        .fillna({"n_case_rows": 0, "n_contacts": 0})
    )


def _get_latest_batch_labels(tables: Tables, exploded_months: Column) -> DataFrame:
    campaigns = tables.campaigns.select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        _deleted_month().alias("campaign_gone"),
    )
    labelled_entities = tables.entities.withColumnRenamed("id", "entity_id").join(
        _collect_tag_spans(tables, ENTITY, is_batch_label(F.col("tag_name"))),
        "entity_id",
    )
    return (
        tables.campaign_targets.groupBy("campaign_id", "entity_id")
        .agg(F.max(_deleted_month()).alias("target_gone"))
        .join(
            broadcast_if_small(match_campaign_country(campaigns, tables.countries)),
            "campaign_id",
        )
        .join(labelled_entities, "entity_id")
        .select("*", exploded_months)
        .where(
            _is_created_by_month(_created_month())
            & _is_live_at_month_end(
                F.least(_deleted_month(), "target_gone", "campaign_gone")
            )
        )
        .withColumn("batch_name", _max_active_tag_name())
        .dropna(subset="batch_name")
        .groupBy(_COUNTRY_MONTH_KEY)
        .agg(select_best_candidate(DEFAULT_RULE)["batch_name"].alias("batch_name"))
    )


def _count_monthly_contacts(tables: Tables, approved_cases: DataFrame) -> DataFrame:
    approved_entities = (
        approved_cases.select("entity_id", "month_start")
        .distinct()
        .join(_collect_tag_spans(tables, ENTITY, feeds("country")), "entity_id")
        .select("entity_id", "month_start", _max_active_tag_name().alias("country"))
    )
    batch_spans = _collect_tag_spans(tables, CONTACT, feeds("batch"))
    contacts = all_contacts(tables).join(batch_spans, "contact_id", "left")
    return (
        _join_monthly(contacts, approved_entities, "entity_id")
        .where(
            _is_created_by_month(_created_month())
            & _is_live_at_month_end(_deleted_month())
            & _max_active_tag_name().isNull()
        )
        .groupBy(_COUNTRY_MONTH_KEY)
        .agg(F.count("*").alias("n_contacts"))
    )


def _join_monthly(df: DataFrame, monthly_df: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to a table with one row per key and month, exploding only after the shuffle."""
    month_struct = F.struct(monthly_df.drop(join_key).columns)
    months_by_key = monthly_df.groupBy(join_key).agg(
        F.collect_list(month_struct).alias("months")
    )
    return lookup_join(df, months_by_key, join_key).select(
        *df.columns, F.inline("months")
    )


def _collect_tag_spans(
    tables: Tables, model_type: str, tag_filter: Column
) -> DataFrame:
    """Collect each object's distinct tag `spans`, bounded by the number of tags and months."""
    end_month = F.least(_deleted_month(), _deleted_month("tag_deleted_at"))
    span = F.struct("tag_name", _created_month().alias("made"), end_month.alias("gone"))
    return (
        join_tag_details(
            filter_links_by_type(tables.model_tags, model_type), tables.tags
        )
        .where(tag_filter)
        .groupBy(F.col("model_id").alias(ID_COLUMNS[model_type]))
        .agg(F.collect_set(span).alias("spans"))
    )


def _max_active_tag_name() -> Column:
    active_spans = F.filter(
        "spans",
        lambda span: _is_created_by_month(span["made"])
        & _is_live_at_month_end(span["gone"]),
    )
    return F.array_max(active_spans["tag_name"])


def _created_month() -> Column:
    return utc_month(F.col("created_at"))


def _deleted_month(column: str = "deleted_at") -> Column:
    return F.coalesce(utc_month(F.col(column)), F.lit(date.max))


def _is_created_by_month(created_month: Column) -> Column:
    return created_month.isNull() | (created_month <= F.col("month_start"))


def _is_live_at_month_end(deleted_month: Column) -> Column:
    return deleted_month > F.col("month_start")
