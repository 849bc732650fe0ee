"""Tables maintained incrementally from the stream of tag links.

Each incoming row is an independent link: a soft-deleted row neither adds a tag nor retracts
another link.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.times import to_micros, micros_between, utc_date
from batchwright.operators.batches import (
    get_latest_entity_labels,
    select_best_candidate,
)
from batchwright.operators.campaigns import (
    get_campaign_members,
    live_campaigns,
    match_campaign_country,
)
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.profiles import assemble_profiles, profile_parts
from batchwright.operators.tags import (
    OBJECT_KEY,
    get_active_links,
    filter_batch_tags,
    join_tag_details,
    filter_links_by_type,
)
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder, join_path
from batchwright.storage.staging import stage
from batchwright.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    for_each_micro_batch,
    read_or_empty,
    run_streams,
    open_stream_table,
)
from batchwright.vocabulary import ENTITY

LATENESS_THRESHOLD = timedelta(hours=24)

_LATEST_BATCH_SCHEMA = "country string, campaign_name string, batch_name string"


def stream_tag_profile(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `profiles` table, upserting only the objects affected by each micro-batch.

    The streaming state holds a few partial aggregates per object rather than its individual links.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    links = tables.stream("model_tags", pace.files_per_delivery)
    parts_stream = profile_parts(get_active_links(tables.replacing(model_tags=links)))
    parts_table = open_stream_table(
        spark, output, "profile_parts", [*OBJECT_KEY, "decision_id"], "model_id"
    )
    profiles_table = open_stream_table(spark, output, "profiles", keys=OBJECT_KEY)

    def upsert_profiles(updates: DataFrame, _: int) -> None:
        candidate_parts = parts_table.merge(updates).read_around(updates)
        profiles_table.merge(
            assemble_profiles(
                candidate_parts.join(updates, list(OBJECT_KEY), "left_semi")
            )
        )

    run_streams(
        output,
        pace,
        tag_profile=for_each_micro_batch(parts_stream, upsert_profiles, "update"),
    )
    return read_or_empty(profiles_table, assemble_profiles(parts_stream).schema)


def stream_latest_batch(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `latest_batches` table, with one row per planned country that has a batch.

    Each micro-batch's labels are ranked against the stored rows, so the table is the only state.
    A country's label can decrease when a campaign whose name sorts later gets its first link.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    rule = settings.batch_rule
    campaigns = match_campaign_country(live_campaigns(tables), tables.countries)
    members = stage(get_campaign_members(tables, campaigns))
    table = open_stream_table(spark, output, "latest_batches", keys=["country"])

    def update_latest_batches(micro_batch: DataFrame, _: int) -> None:
        existing = read_or_empty(table, _LATEST_BATCH_SCHEMA)
        latest_labels = get_latest_entity_labels(
            tables.replacing(model_tags=micro_batch), [rule.order]
        )
        candidates = members.join(latest_labels, "entity_id")
        table.replace(
            existing.union(candidates.select(existing.columns))
            .groupBy("country")
            .agg(select_best_candidate(rule).alias("winner"))
            .select("country", "winner.*")
        )

    links = tables.stream("model_tags", pace.files_per_delivery)
    batch_tag_ids = filter_batch_tags(tables.tags).select(F.col("id").alias("tag_id"))
    batch_links = filter_links_by_type(links, ENTITY).join(
        broadcast_if_small(batch_tag_ids), "tag_id"
    )
    run_streams(
        output,
        pace,
        latest_batch=for_each_micro_batch(batch_links, update_latest_batches),
    )
    return read_or_empty(table, _LATEST_BATCH_SCHEMA)


def stream_tag_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count links per day, object type and tag category in the `tag_activity` table.

    A late-arriving link updates the counts for its creation date and is also counted in `n_late`.
    Links with a null `created_at` are written to `undated_links` instead.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    links = tables.stream("model_tags", pace.files_per_delivery)
    created_at = F.col("created_at")
    keys = ["activity_date", "model_type", "tag_category_id"]
    is_late = micros_between(created_at, F.col("synced_at")) > to_micros(
        LATENESS_THRESHOLD
    )
    counts = (
        join_tag_details(links.where(created_at.isNotNull()), tables.tags, "left")
        .withColumn("activity_date", utc_date(created_at))
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_links"),
            F.count("deleted_at").alias("n_removed"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    table = open_stream_table(spark, output, "tag_activity", keys)
    undated_writer = links.where(created_at.isNull()).writeStream.format("parquet")
    run_streams(
        output,
        pace,
        tag_activity=for_each_micro_batch(
            counts, lambda updates, _: table.merge(updates), "update"
        ),
        undated_links=undated_writer.option("path", join_path(output, "undated_links")),
    )
    return read_or_empty(table, counts.schema)
