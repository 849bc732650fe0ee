"""Build full profiles, consisting of the single-value fields and the decision list.

The list repeats a decision once per link. Links are counted rather than collected, so even an
object with a billion links needs only a few counters until its list is formatted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.operators.tags import (
    OBJECT_KEY,
    PROFILE_FIELDS,
    SINGLE_VALUE_FIELDS,
    feeds,
    matches_any_field,
    greatest_name,
    filter_live_rows,
    resolve_tags,
    select_tag_columns,
)

MAX_RANKED_TAGS = 2000
MAX_COUNTED_DECISIONS = 40

_SEPARATOR = ", "


def full_profiles(model_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute all `PROFILE_FIELDS` for every object that has a live link to a live tag.

    For a typical tag catalog this is a single aggregation over integers, which Spark runs with
    whole-stage codegen and without sorting the links. Larger catalogs fall back to `profile_parts`.
    """
    profile_tags = select_tag_columns(filter_live_rows(tags)).where(
        matches_any_field(PROFILE_FIELDS)
    )
    tag_rows = profile_tags.select("tag_id", "tag_name", feeds("decision")).take(
        MAX_RANKED_TAGS + 1
    )
    decisions = {
        tag_id: name for tag_id, name, is_decision in sorted(tag_rows) if is_decision
    }
    if len(tag_rows) > MAX_RANKED_TAGS or len(decisions) > MAX_COUNTED_DECISIONS:
        return assemble_profiles(profile_parts(resolve_tags(model_tags, tags)))

    sorted_names = F.lit(sorted({tag.tag_name for tag in tag_rows})).cast(
        "array<string>"
    )
    ranked_tags = tags.withColumn(
        "rank", F.array_position(sorted_names, F.col("name")).cast("int")
    )
    counters = {f"links_to_{i}": tag_id for i, tag_id in enumerate(decisions)}
    aggregated = (
        resolve_tags(model_tags, ranked_tags)
        .groupBy(*OBJECT_KEY)
        .agg(
            *[
                F.max(F.when(feeds(f), F.col("rank"))).alias(f)
                for f in SINGLE_VALUE_FIELDS
            ],
            *[
                F.count_if(F.col("tag_id") == tag_id).alias(c)
                for c, tag_id in counters.items()
            ],
        )
    )
    segments = [
        _repeat_per_link(F.lit(decisions[tag_id]), F.col(c))
        for c, tag_id in counters.items()
    ]
    return aggregated.select(
        *OBJECT_KEY,
        *[
            F.element_at(sorted_names, F.col(field)).alias(field)
            for field in SINGLE_VALUE_FIELDS
        ],
        _format_decision_list(F.concat(F.lit(""), *segments)),
    )


def profile_parts(links: DataFrame) -> DataFrame:
    """Aggregate resolved links to one row per object and decision tag, plus one for its other tags.

    The schema does not depend on the tag catalog, so the result can be used as streaming state.
    """
    decision_id = F.when(feeds("decision"), F.col("tag_id")).alias("decision_id")
    return links.groupBy(*OBJECT_KEY, decision_id).agg(
        *map(greatest_name, PROFILE_FIELDS), F.count("*").alias("n_links")
    )


def assemble_profiles(parts: DataFrame) -> DataFrame:
    """Merge `profile_parts` rows into profiles. Rows per object are bounded by the catalog size."""
    segment = _repeat_per_link(F.col("decision"), F.col("n_links")).alias("listed")
    sorted_segments = F.sort_array(F.collect_list(F.struct("decision_id", segment)))[
        "listed"
    ]
    return parts.groupBy(*OBJECT_KEY).agg(
        *[F.max(field).alias(field) for field in SINGLE_VALUE_FIELDS],
        _format_decision_list(F.array_join(sorted_segments, "")),
    )


def _repeat_per_link(name: Column, n_links: Column) -> Column:
    return F.repeat(F.concat(F.lit(_SEPARATOR), name), n_links)


def _format_decision_list(joined_names: Column) -> Column:
    """Strip the leading separator, returning null if the list is empty."""
    return F.substr(
        F.nullif(joined_names, F.lit("")), F.lit(len(_SEPARATOR) + 1)
    ).alias("decision")
