"""Apply tags to objects with the same semantics as a CRM import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.tags import filter_live_rows
from batchwright.sources.tables import Tables
from batchwright.storage.staging import pin, stage


def resolve_tag_ids(tags: DataFrame, *keys: str) -> DataFrame:
    """Resolve `keys` to the minimum `tag_id` among matching live tags, as an import does."""
    return filter_live_rows(tags).groupBy(*keys).agg(F.min("id").alias("tag_id"))


def build_tag_links(assignments: DataFrame) -> DataFrame:
    """Build live `model_tags` rows, timestamped now, from `model_type`, `model_id` and `tag_id`."""
    return assignments.select(
        "model_type",
        "model_id",
        "tag_id",
        F.lit(None).cast("timestamp").alias("deleted_at"),
        F.current_timestamp().alias("created_at"),
        F.current_timestamp().alias("synced_at"),
    )


def with_added_tags(tables: Tables, assignments: DataFrame) -> Tables:
    """Return a copy of `tables` with `assignments` added as active tags, leaving the source as is.

    `assignments` has the columns `model_type`, `model_id`, `name` and `tag_category_id`. Tags
    missing from the catalog are created. Only the new rows are stored, and they are unioned with
    the source on read.
    """
    tag_key = ["name", "tag_category_id"]
    assignments = stage(assignments)
    missing_tags = (
        assignments.select(tag_key)
        .distinct()
        .join(filter_live_rows(tables.tags), tag_key, "left_anti")
    )
    new_id = F.monotonically_increasing_id() + _get_next_tag_id(tables)
    tags = tables.tags.unionByName(
        pin(missing_tags.withColumn("id", new_id)), allowMissingColumns=True
    )
    links = build_tag_links(
        assignments.join(broadcast_if_small(resolve_tag_ids(tags, *tag_key)), tag_key)
    )
    return tables.replacing(
        tags=tags, model_tags=tables.model_tags.unionByName(stage(links))
    )


def _get_next_tag_id(tables: Tables) -> int:
    """Return the next unused tag id, skipping ids of orphaned links to avoid reactivating them."""
    used_ids = tables.tags.select("id").union(tables.model_tags.select("tag_id"))
    return (used_ids.agg(F.max("id")).first()[0] or 0) + 1
