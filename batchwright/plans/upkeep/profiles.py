"""Build and refresh the profile table, with one row per tagged company, case and contact."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.profiles import full_profiles
from batchwright.operators.tags import (
    OBJECT_KEY,
    PROFILE_FIELDS,
    join_tag_details,
    filter_links_by_type,
)
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable
from batchwright.vocabulary import OBJECT_TYPES

INITIAL_BUILD_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def tag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the active tags of every company, case and contact into one profile row.

    `country`, `region` and `batch` hold the maximum tag name in their category, `unq_reason` and
    `investigation_on_hold` are flags, and `decision` lists the decision tags, one entry per link.
    """
    return _profiles(open_tables(spark, source))


def tag_profile_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cutoff: datetime = INITIAL_BUILD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the `profiles` table and return the changed rows.

    If the table does not exist, it is first built as of `cutoff`. After that, the `profiles_cutoff`
    table stores the `synced_at` high-water mark of the last refresh. Only objects with a link
    synced, or a link or tag deleted, since then are recomputed, and only changed rows are merged.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    keys = list(OBJECT_KEY)
    profiles_table = StoredTable(spark, output, "profiles", keys)
    watermark_table = StoredTable(spark, output, "profiles_cutoff")
    if not (watermark_table.exists() and profiles_table.exists()):
        watermark_table.replace(spark.range(1).select(F.lit(cutoff).alias("cutoff")))
    watermark = F.timestamp_micros(
        F.lit(watermark_table.read().select(F.unix_micros("cutoff")).first()[0])
    )
    stored_profiles = profiles_table.read_or_create(
        lambda: _profiles(_snapshot_as_of(tables, watermark))
    )

    changed_objects = broadcast_if_small(stage(_get_changed_objects(tables, watermark)))
    profile_struct = F.struct(*PROFILE_FIELDS)
    old_profiles = stored_profiles.join(changed_objects, keys, "left_semi").select(
        *keys, profile_struct.alias("old")
    )
    new_profiles = _profiles(
        tables.replacing(
            model_tags=lookup_join(tables.model_tags, changed_objects, keys)
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = stage(
        old_profiles.join(
            new_profiles.select(*keys, profile_struct.alias("new")), keys, "full"
        )
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*keys, change_type.alias("change_type"), "new.*")
    )
    is_delete = F.col("change_type") == "delete"
    profiles_table.merge(
        changes.where(~is_delete).drop("change_type"), remove=changes.where(is_delete)
    )
    watermark_table.replace(
        tables.model_tags.agg(F.greatest(F.max("synced_at"), watermark).alias("cutoff"))
    )
    return changes


def _profiles(tables: Tables) -> DataFrame:
    return full_profiles(
        filter_links_by_type(tables.model_tags, *OBJECT_TYPES), tables.tags
    )


def _snapshot_as_of(tables: Tables, cutoff: Column) -> Tables:
    """Return a point-in-time snapshot of the links and tags as of `cutoff`."""
    deleted_at_as_of_cutoff = F.when(F.col("deleted_at") < cutoff, F.col("deleted_at"))
    synced_links = tables.model_tags.where(F.col("synced_at") < cutoff)
    return tables.replacing(
        model_tags=synced_links.withColumn("deleted_at", deleted_at_as_of_cutoff),
        tags=tables.tags.withColumn("deleted_at", deleted_at_as_of_cutoff),
    )


def _get_changed_objects(tables: Tables, cutoff: Column) -> DataFrame:
    links = join_tag_details(
        filter_links_by_type(tables.model_tags, *OBJECT_TYPES), tables.tags
    )
    last_changed_at = F.greatest("synced_at", "deleted_at", "tag_deleted_at")
    return links.where(last_changed_at >= cutoff).select(*OBJECT_KEY).distinct()
