"""Aggregate polymorphic tag links into one profile per object.

An object is identified by `model_type` and `model_id`, since ids are not unique across types. Its
active tags are those with a live link to a live tag. If it has several names for one profile
field, the maximum is used. Jobs must filter on a field only after this aggregation.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright import vocabulary
from batchwright.functions.labels import is_batch_label, label_sort_key
from batchwright.functions.nulls import is_live
from batchwright.operators.joins import broadcast_if_small
from batchwright.settings import BATCH_ORDERS
from batchwright.sources.tables import Tables
from batchwright.storage.staging import pin

OBJECT_KEY = ("model_type", "model_id")
SINGLE_VALUE_FIELDS = (
    "country",
    "region",
    "batch",
    "unq_reason",
    "investigation_on_hold",
)
PROFILE_FIELDS = (*SINGLE_VALUE_FIELDS, "decision")

# The join key column that `model_id` maps to for each object type.
ID_COLUMNS = {
    vocabulary.ENTITY: "entity_id",
    vocabulary.CASE: "id",
    vocabulary.CONTACT: "contact_id",
}

OBJECT_COUNTS = {
    "n_entities": vocabulary.ENTITY,
    "n_cases": vocabulary.CASE,
    "n_contacts": vocabulary.CONTACT,
}

_FIELD_CATEGORIES = {
    "country": vocabulary.COUNTRY_CATEGORY,
    "region": vocabulary.REGION_CATEGORY,
    "batch": vocabulary.BATCH_CATEGORY,
    "decision": vocabulary.DECISION_CATEGORY,
}
_FIELD_TAG_NAMES = {
    "unq_reason": vocabulary.UNQUALIFIED_TAGS,
    "investigation_on_hold": (vocabulary.ON_HOLD_TAG,),
}


def filter_live_rows(df: DataFrame) -> DataFrame:
    """Keep the rows of a CRM table that are not soft-deleted."""
    return df.where(is_live())


def filter_links_by_type(model_tags: DataFrame, *model_types: str) -> DataFrame:
    """Keep links that reference objects of the given types."""
    return model_tags.where(F.col("model_type").isin(*model_types))


def filter_batch_tags(tags: DataFrame) -> DataFrame:
    """Keep tags whose name is a batch label, regardless of category."""
    return tags.where(is_batch_label(F.col("name")))


def select_tag_columns(tags: DataFrame) -> DataFrame:
    """Prefix `id`, `name` and `deleted_at` with `tag_` for joining to links."""
    return tags.withColumnsRenamed(
        {"id": "tag_id", "name": "tag_name", "deleted_at": "tag_deleted_at"}
    )


def join_tag_details(
    model_tags: DataFrame, tags: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each link's `tag_name`, `tag_category_id` and `tag_deleted_at`, keeping deleted rows."""
    return model_tags.join(broadcast_if_small(select_tag_columns(tags)), "tag_id", how)


def resolve_tags(model_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Join live links to the details of their live tags. Duplicate links are preserved."""
    return join_tag_details(filter_live_rows(model_tags), filter_live_rows(tags))


def get_active_links(tables: Tables, *model_types: str) -> DataFrame:
    """Return the resolved links for the given object types, defaulting to all three."""
    links = filter_links_by_type(
        tables.model_tags, *(model_types or vocabulary.OBJECT_TYPES)
    )
    return resolve_tags(links, tables.tags)


def feeds(field: str) -> Column:
    """Return whether a link's tag provides a value for the profile field. Requires tag details."""
    tag_name = F.col("tag_name")
    if field in _FIELD_TAG_NAMES:
        return tag_name.isin(*_FIELD_TAG_NAMES[field])
    return (F.col("tag_category_id") == _FIELD_CATEGORIES[field]) & tag_name.isNotNull()


def matches_any_field(fields: Sequence[str]) -> Column:
    """Return whether a link's tag provides a value for any of `fields`. Requires tag details."""
    return reduce(operator.or_, map(feeds, fields))


def greatest_name(field: str) -> Column:
    """Return the aggregate for a single-value field: the maximum matching tag name."""
    return F.max(F.when(feeds(field), F.col("tag_name"))).alias(field)


def pivot_tags(
    links: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot links into the single-value `fields` for each object that has at least one of them.

    Links that match none of the fields are filtered out before the shuffle.
    """
    return (
        links.where(matches_any_field(fields))
        .groupBy(*keys)
        .agg(*map(greatest_name, fields))
    )


def get_ranked_tags(tables: Tables) -> DataFrame:
    """Return live, named tags with an `<order>_rank` column for each batch sort order.

    Spark uses a sort aggregate for the maximum of a string, but a hash aggregate for an integer.
    Links are therefore aggregated by rank, and `replace_rank_with_name` restores the name.
    """
    return tables.derived(_rank_tags)


def replace_rank_with_name(
    df: DataFrame, col_name: str, tables: Tables, order: str = "text"
) -> DataFrame:
    """Replace the ranks from `get_ranked_tags` in `col_name` with their tag names."""
    name_lookup = (
        get_ranked_tags(tables).select(f"{order}_rank", "name").toDF("_rank", "_name")
    )
    joined = df.join(
        broadcast_if_small(name_lookup), F.col(col_name) == F.col("_rank"), "left"
    )
    return joined.withColumn(col_name, F.col("_name")).drop("_rank", "_name")


def build_profiles(tables: Tables, model_type: str, *fields: str) -> DataFrame:
    """Build the `pivot_tags` result for one object type, keyed by its column in `ID_COLUMNS`."""
    links = resolve_tags(
        filter_links_by_type(tables.model_tags, model_type), get_ranked_tags(tables)
    )
    profiles = (
        links.where(matches_any_field(fields))
        .groupBy(F.col("model_id").alias(ID_COLUMNS[model_type]))
        .agg(
            *[
                F.max(F.when(feeds(field), F.col("text_rank"))).alias(field)
                for field in fields
            ]
        )
    )
    for field in fields:
        profiles = replace_rank_with_name(profiles, field, tables)
    return profiles


def collect_batch_sets(tables: Tables, model_type: str) -> DataFrame:
    """Collect the distinct `batches` per batched object. The tag catalog bounds the set size."""
    return (
        get_active_links(tables, model_type)
        .where(feeds("batch"))
        .groupBy(F.col("model_id").alias(ID_COLUMNS[model_type]))
        .agg(F.collect_set("tag_name").alias("batches"))
    )


def object_count_aggregates() -> list[Column]:
    """Return the `OBJECT_COUNTS` aggregates. Each object must appear at most once per group."""
    return [
        F.count_if(F.col("model_type") == model_type).alias(col_name)
        for col_name, model_type in OBJECT_COUNTS.items()
    ]


def _rank_tags(tables: Tables) -> DataFrame:
    """Rank tags in one partition without a shuffle, as the catalog does not grow with the CRM."""
    name = F.col("name")
    window = Window.partitionBy(name.isNotNull())
    rank_cols = {
        f"{order}_rank": F.row_number().over(
            window.orderBy(label_sort_key(name, order), "id")
        )
        for order in BATCH_ORDERS
    }
    return pin(
        filter_live_rows(tables.tags)
        .where(name.isNotNull())
        .coalesce(1)
        .withColumns(rank_cols)
    )
