"""Tag suggestions for companies and cases, based on tag co-occurrence.

The model is a table of association rules from an antecedent tag (`clue`) to a consequent tag
(`tag_id`), scored by confidence: the share of objects with the antecedent that also have the
consequent. A suggestion takes the highest score among the rules that produce it. Rules exist only
for co-occurring pairs, so unused tags affect neither the cost nor the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright import vocabulary
from batchwright.functions.labels import is_batch_label
from batchwright.functions.nulls import total
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.operators.ordered import top_n_per_group
from batchwright.operators.partitions import repartition_for_row_count
from batchwright.operators.tags import (
    OBJECT_KEY,
    feeds,
    filter_links_by_type,
    filter_live_rows,
    select_tag_columns,
)
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.staging import stage

# Smoothing pseudo-count added to each rule's denominator to down-weight rare antecedents.
_PRIOR_OBJECTS = 20
# These tags record a legal status or a launch step, so they must never be added from a prediction.
_EXCLUDED_TAGS = (
    *vocabulary.UNQUALIFIED_TAGS,
    vocabulary.ON_HOLD_TAG,
    vocabulary.CLIENT_APPROVED_TAG,
    vocabulary.SEND_EMAILS_TAG,
)


def tag_suggestions(
    spark: SparkSession, source: Source, *, size: int = 3, min_score: float = 0.02
) -> DataFrame:
    """Suggest up to `size` descriptive tags per live company and case, plus a region if missing.

    `kind` is `region` or `descriptive`, and `place` is the rank within each object and kind.
    `score`, at most 1, estimates the share of similarly tagged objects that have the tag.
    """
    tables = open_tables(spark, source)
    catalog = broadcast_if_small(_build_catalog(tables.tags))
    baskets = stage(_build_baskets(tables, catalog))
    rules = _mine_association_rules(_explode_antecedents(baskets)).where(
        F.col("score") >= min_score
    )
    ranked_rules = stage(_rank_rules(rules, catalog, size))

    is_region = F.col("kind") == "region"
    candidates = (
        _generate_candidates(baskets, ranked_rules)
        .groupBy(*OBJECT_KEY, "has_region", "tag_id")
        .agg(F.max("score").alias("score"))
        .join(catalog, "tag_id")
        .where(~(is_region & F.col("has_region")))
    )
    ranked = top_n_per_group(
        candidates, [*OBJECT_KEY, "kind"], [F.desc("score"), F.asc("tag_id")], size
    )
    return ranked.where(~is_region | (F.col("place") == 1)).select(
        *OBJECT_KEY, "kind", "place", "tag_id", "tag_name", "score"
    )


def _build_catalog(tags: DataFrame) -> DataFrame:
    """Return the live tags, with `kind` set for those that may be suggested."""
    name = F.col("tag_name")
    category = F.col("tag_category_id")
    is_descriptive = (
        (category.isNull() | (category == vocabulary.OTHER_CATEGORY))
        & ~F.lower(F.trim(name)).isin([excluded.lower() for excluded in _EXCLUDED_TAGS])
        & ~is_batch_label(name)
    )
    kind = (
        F.when(name == "", None)
        .when(feeds("region"), "region")
        .when(is_descriptive, "descriptive")
    )
    return select_tag_columns(filter_live_rows(tags)).select(
        "tag_id", name, category, kind.alias("kind")
    )


def _build_baskets(tables: Tables, catalog: DataFrame) -> DataFrame:
    """Collect each live object's distinct `tags` and their `suggestible` subset.

    The array sizes are bounded by the tag catalog.
    """

    def build_for_type(model_type: str, objects: DataFrame) -> DataFrame:
        return (
            filter_live_rows(filter_links_by_type(tables.model_tags, model_type))
            .join(catalog, "tag_id")
            .groupBy("model_id")
            .agg(
                F.collect_set("tag_id").alias("tags"),
                F.collect_set(F.when(F.isnotnull("kind"), F.col("tag_id"))).alias(
                    "suggestible"
                ),
                (F.count_if(feeds("region")) > 0).alias("has_region"),
            )
            .join(
                filter_live_rows(objects).select(F.col("id").alias("model_id")),
                "model_id",
            )
            .withColumn("model_type", F.lit(model_type))
        )

    return build_for_type(vocabulary.ENTITY, tables.entities).union(
        build_for_type(vocabulary.CASE, tables.cases)
    )


def _explode_antecedents(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("clue", F.explode("tags")).drop("tags")


def _mine_association_rules(antecedents: DataFrame) -> DataFrame:
    """Score each co-occurring (`clue`, `tag_id`) pair by smoothed confidence, per `model_type`."""
    keys = ["model_type", "clue"]
    antecedent_counts = antecedents.groupBy(keys).agg(F.count("*").alias("n_objects"))
    pairs = antecedents.select(*keys, F.explode("suggestible").alias("tag_id")).where(
        "tag_id != clue"
    )
    score = F.col("count") / (F.col("n_objects") + _PRIOR_OBJECTS)
    pair_counts = lookup_join(
        pairs.groupBy(*keys, "tag_id").count(), antecedent_counts, keys
    )
    return pair_counts.select(*keys, "n_objects", "tag_id", score.alias("score"))


def _rank_rules(rules: DataFrame, catalog: DataFrame, size: int) -> DataFrame:
    """Collect the `rules` for each antecedent and `kind`, sorted by descending score.

    `n_places` is the number of rules, capped at the suggestion limit for that kind.
    """
    rule = F.struct((-F.col("score")).alias("order"), "tag_id", "score")
    max_suggestions = F.when(F.col("kind") == "region", 1).otherwise(max(size, 0))
    return (
        rules.join(catalog, "tag_id")
        .groupBy("model_type", "clue", "n_objects", "kind")
        .agg(F.sort_array(F.collect_set(rule)).alias("rules"))
        .withColumn("n_places", F.least(F.size("rules"), max_suggestions).cast("int"))
    )


def _generate_candidates(baskets: DataFrame, ranked_rules: DataFrame) -> DataFrame:
    """Return the top `n_places` rules per object, antecedent and kind for tags the object lacks.

    Lower-ranked rules can be pruned safely, since the same antecedent already supplies enough
    higher-ranked candidates.
    """
    n_candidates = ranked_rules.agg(
        total(F.col("n_objects") * F.col("n_places"))
    ).first()[0]
    antecedents = _explode_antecedents(
        repartition_for_row_count(baskets, OBJECT_KEY, n_candidates)
    )
    top_rules = F.slice("rules", 1, F.col("n_places") + F.size("suggestible"))
    missing_tag_rules = F.filter(
        top_rules, lambda rule: ~F.array_contains("suggestible", rule["tag_id"])
    )
    candidates = (
        lookup_join(
            antecedents, broadcast_if_small(ranked_rules), ["model_type", "clue"]
        )
        .where(~((F.col("kind") == "region") & F.col("has_region")))
        .select(
            *OBJECT_KEY,
            "has_region",
            F.inline(F.slice(missing_tag_rules, 1, F.col("n_places")))
        )
    )
    # A broadcast join preserves the existing partitioning, in which case Spark skips this shuffle.
    return repartition_for_row_count(candidates.drop("order"), OBJECT_KEY, n_candidates)
