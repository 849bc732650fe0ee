"""Link table maintenance: compaction and merging of imported tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_live
from batchwright.operators.batches import reset_to_current_batch, plan_next_batches
from batchwright.operators.cases import exported_cases, add_batch_tags
from batchwright.operators.contacts import contact_records
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.tagging import build_tag_links, resolve_tag_ids
from batchwright.operators.tags import ID_COLUMNS, OBJECT_KEY, resolve_tags
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable
from batchwright.vocabulary import CASE, CONTACT, ENTITY


def tag_link_compaction(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate live links to one row per object and tag, and archive soft-deleted links.

    Writes the `compact_links` and `archived_links` tables and returns `compact_links`.
    """
    links = open_tables(spark, source).model_tags
    output = resolve_output_folder(spark, output)
    compacted_links = links.groupBy(*OBJECT_KEY, "tag_id").agg(
        F.min(F.when(is_live(), F.col("created_at"))).alias("created_at"),
        F.min(F.when(is_live(), F.col("synced_at"))).alias("synced_at"),
        F.count_if(is_live()).alias("n_live"),
        F.count_if(~is_live()).alias("n_deleted"),
    )
    StoredTable(spark, output, "archived_links").replace(links.where(~is_live()))
    live_links = compacted_links.where(F.col("n_live") > 0)
    return StoredTable(spark, output, "compact_links").replace(live_links).read()


def import_tag_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the tag strings of the case and contact exports into a stored copy of the links.

    Returns one row per object and tag name, with the `action` taken. A link is `inserted` into
    the `model_tags` table unless the name is already `present` for that object, so the merge is
    idempotent. Rows marked `unknown_tag` are written to the `unknown_tags` table.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    imported_tags = stage(_get_imported_tag_names(tables, settings))
    links_table = StoredTable(spark, output, "model_tags")
    links = links_table.read_or_create(lambda: tables.model_tags)

    actions = stage(_compute_merge_actions(imported_tags, links, tables.tags))
    unknown_tags = actions.where(F.col("action") == "unknown_tag").select(
        *OBJECT_KEY, "tag_name"
    )
    StoredTable(spark, output, "unknown_tags").replace(unknown_tags)
    links_table.merge(build_tag_links(actions.where(F.col("action") == "inserted")))
    return actions


def _get_imported_tag_names(tables: Tables, settings: ExportSettings) -> DataFrame:
    """Explode the exported tag strings into distinct (object, tag name) rows.

    Like the CRM, this splits on every comma, including commas inside a region name.
    """
    case_plan = plan_next_batches(tables, rule=settings.batch_rule)
    contact_plan = reset_to_current_batch(case_plan)

    def build_tag_struct(model_type: str, tag_column: str) -> Column:
        return F.struct(
            F.lit(model_type).alias("model_type"),
            F.col(ID_COLUMNS[model_type]).alias("model_id"),
            F.split(tag_column, ",").alias("tag_names"),
        )

    case_export_tags = add_batch_tags(
        exported_cases(tables, "region"), case_plan
    ).select(
        F.inline(
            F.array(
                build_tag_struct(ENTITY, "entity_tags"),
                build_tag_struct(CASE, "case_tags"),
            )
        )
    )
    contact_export_tags = contact_records(tables, contact_plan).select(
        F.inline(F.array(build_tag_struct(CONTACT, "contact_tags")))
    )
    return (
        case_export_tags.union(contact_export_tags)
        .select(*OBJECT_KEY, F.explode("tag_names").alias("tag_name"))
        .where(F.col("model_id").isNotNull() & (F.col("tag_name") != ""))
        .distinct()
    )


def _compute_merge_actions(
    imported_tags: DataFrame, links: DataFrame, tags: DataFrame
) -> DataFrame:
    join_keys = [*OBJECT_KEY, "tag_name"]
    tag_names = imported_tags.select(F.col("tag_name").alias("name")).distinct()
    matching_tags = tags.join(tag_names, "name", "left_semi")
    existing_links = (
        resolve_tags(links, matching_tags)
        .select(*join_keys, F.lit(True).alias("present"))
        .distinct()
    )
    tag_ids = resolve_tag_ids(tags, "name").withColumnRenamed("name", "tag_name")
    action = (
        F.when(F.col("tag_id").isNull(), "unknown_tag")
        .when(F.col("present"), "present")
        .otherwise("inserted")
    )
    return (
        imported_tags.join(existing_links, join_keys, "left")
        .join(broadcast_if_small(tag_ids), "tag_name", "left")
        .select(*join_keys, "tag_id", action.alias("action"))
    )
