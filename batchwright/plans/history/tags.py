"""Tag history reconstructed from timestamped and soft-deleted tag links."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.functions.times import (
    MAX_TIME_SENTINEL,
    to_micros,
    micros_between,
    whole_days_between,
)
from batchwright.operators.campaigns import get_live_entity_ids
from batchwright.operators.ordered import order_groups
from batchwright.operators.tags import (
    OBJECT_KEY,
    get_active_links,
    object_count_aggregates,
    join_tag_details,
    feeds,
    filter_links_by_type,
    pivot_tags,
)
from batchwright.operators.timelines import merge_intervals
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage
from batchwright.vocabulary import CASE, ENTITY


def tag_validity_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge duplicate and deleted links into validity periods for each object and tag.

    Overlapping or adjacent links form one period; `valid_to` is null for open periods. Links with
    a null `created_at`, or deleted at or before their creation time, are excluded as never valid.
    """
    keys = [*OBJECT_KEY, "tag_id"]
    intervals = open_tables(spark, source).model_tags.select(
        *keys,
        F.unix_micros("created_at").alias("start"),
        F.coalesce(F.unix_micros("deleted_at"), F.lit(MAX_TIME_SENTINEL)).alias("end"),
        F.lit(1).alias("weight"),
    )
    return merge_intervals(intervals.where(F.col("start") < F.col("end")), keys).select(
        *keys,
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif(F.col("end"), F.lit(MAX_TIME_SENTINEL))).alias(
            "valid_to"
        ),
        F.col("weight").alias("n_links"),
    )


def decision_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between consecutive case decisions and compute their mean duration.

    Deleted links and tags are included because they record past decisions.
    """
    tables = open_tables(spark, source)
    decisions = stage(
        join_tag_details(filter_links_by_type(tables.model_tags, CASE), tables.tags)
        .where(feeds("decision") & F.col("created_at").isNotNull())
        .select("model_id", "created_at", "tag_id", "tag_name")
        .distinct()
    )
    transitions = (
        order_groups(decisions, ["model_id"], ["created_at", "tag_id"])
        .with_max_before("previous", F.struct("created_at", "tag_id", "tag_name"))
        .rows()
        .where(F.col("previous").isNotNull())
    )
    duration_micros = micros_between(F.col("previous.created_at"), F.col("created_at"))
    return transitions.groupBy(
        F.col("previous.tag_name").alias("from_decision"),
        F.col("tag_name").alias("to_decision"),
    ).agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("model_id").alias("n_cases"),
        (F.avg(duration_micros) / to_micros(timedelta(hours=1))).alias("mean_hours"),
    )


def batch_history(spark: SparkSession, source: Source) -> DataFrame:
    """Report object counts and the first and last tagging times per country and batch."""
    links = get_active_links(open_tables(spark, source))
    memberships = (
        links.where(feeds("batch"))
        .groupBy(*OBJECT_KEY, F.col("tag_name").alias("batch_name"))
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    )
    return (
        memberships.join(
            pivot_tags(links, OBJECT_KEY, ["country"]), list(OBJECT_KEY), "left"
        )
        .groupBy("country", "batch_name")
        .agg(
            *object_count_aggregates(),
            F.min("first").alias("first_tagged_at"),
            F.max("last").alias("last_tagged_at"),
        )
    )


def repeat_outreach(spark: SparkSession, source: Source) -> DataFrame:
    """List each live entity's batches after its first, with the days since the previous one."""
    tables = open_tables(spark, source)
    # One row per entity and batch name, so window partition size is bounded by the tag catalog.
    memberships = (
        get_active_links(tables, ENTITY)
        .where(feeds("batch") & F.col("created_at").isNotNull())
        .groupBy(
            F.col("model_id").alias("entity_id"), F.col("tag_name").alias("batch_name")
        )
        .agg(F.min("created_at").alias("entered_at"))
        .join(get_live_entity_ids(tables), "entity_id")
    )
    entity_window = Window.partitionBy("entity_id").orderBy("entered_at", "batch_name")
    return memberships.withColumns(
        {
            "nth": F.row_number().over(entity_window),
            "previous_batch": F.lag("batch_name").over(entity_window),
            "gap_days": whole_days_between(
                F.lag("entered_at").over(entity_window), F.col("entered_at")
            ),
        }
    ).where(F.col("nth") > 1)
