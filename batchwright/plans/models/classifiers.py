"""Classifiers that use an object's tags and campaigns as features."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import is_batch_label
from batchwright.functions.nulls import is_true
from batchwright.operators.campaigns import get_live_targets
from batchwright.operators.joins import flag_matches
from batchwright.operators.tags import (
    get_active_links,
    filter_live_rows,
    build_profiles,
)
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage
from batchwright.vocabulary import (
    BATCH_CATEGORY,
    CASE,
    CLIENT_APPROVED_TAG,
    COUNTRY_CATEGORY,
    ENTITY,
)

PROPENSITY_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
COUNTRY_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)

# Precision of the Gaussian prior on each weight; regularization weakens as the training set grows.
_PRIOR_PRECISION = 2.0
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-4


def approval_propensity(
    spark: SparkSession, source: Source, *, cutoff: datetime = PROPENSITY_CUTOFF
) -> DataFrame:
    """Predict the probability of client approval for live cases created since `cutoff`.

    The model is trained on earlier cases and their tags. Tags that an import adds after approval
    are excluded to prevent target leakage.
    """
    tables = open_tables(spark, source)
    tag_name = F.col("tag_name")
    is_post_approval_tag = is_true(
        (F.col("tag_category_id") == BATCH_CATEGORY)
        | is_batch_label(tag_name)
        | (tag_name == CLIENT_APPROVED_TAG)
    )
    tag_features = (
        get_active_links(tables, CASE)
        .where(~is_post_approval_tag)
        .select(
            F.col("model_id").alias("id"), F.col("tag_id").cast("string").alias("clue")
        )
    )
    valid_cases = (
        filter_live_rows(tables.cases).select("id", "case_id", "created_at").dropna()
    )
    labelled = flag_matches(valid_cases, tables.approvals, "case_id", "approved")
    cases = stage(_add_features(labelled, tag_features, "id"))
    train_df = cases.where(F.col("created_at") < cutoff)
    inference_df = cases.where(F.col("created_at") >= cutoff)

    n_cases, n_approved = train_df.agg(F.count("*"), F.count_if("approved")).first()
    if n_approved in (0, n_cases):
        base_rate = (n_approved + 1) / (n_cases + 2)
        return inference_df.select("id", "approved", F.lit(base_rate).alias("score"))
    examples = train_df.withColumn("label", F.col("approved").cast("double"))
    model = _build_classifier(examples, n_cases).fit(examples)
    score = vector_to_array("probability")[1]
    return model.transform(inference_df).select("id", "approved", score.alias("score"))


def entity_country_inference(
    spark: SparkSession, source: Source, *, cutoff: datetime = COUNTRY_CUTOFF
) -> DataFrame:
    """Predict the country of live companies from their non-country tags and their campaigns.

    The model is trained on companies that have a country and were created before `cutoff`, and
    scores all others. Predictions can be used to impute a missing country or flag a suspect one.
    """
    tables = open_tables(spark, source)
    tag_features = (
        get_active_links(tables, ENTITY)
        .where(~is_true(F.col("tag_category_id") == COUNTRY_CATEGORY))
        .select("model_id", F.concat(F.lit("tag "), "tag_id"))
    )
    campaign_features = get_live_targets(tables).select(
        "entity_id", F.concat(F.lit("campaign "), "campaign_id").alias("clue")
    )
    tagged_countries = build_profiles(tables, ENTITY, "country").toDF(
        "entity_id", "tagged_country"
    )
    live_entities = filter_live_rows(tables.entities).select(
        F.col("id").alias("entity_id"), "created_at"
    )
    labelled = live_entities.join(tagged_countries, "entity_id", "left")
    entities = stage(
        _add_features(labelled, campaign_features.union(tag_features), "entity_id")
    )
    is_training_row = is_true(
        F.col("tagged_country").isNotNull() & (F.col("created_at") < cutoff)
    )
    train_df = entities.where(is_training_row)
    inference_df = entities.where(~is_training_row)

    n_train = train_df.count()
    if n_train == 0:
        predictions = inference_df.withColumn(
            "predicted_country", F.lit(None).cast("string")
        )
        confidence = F.lit(None).cast("double")
    else:
        label_indexer = StringIndexer(inputCol="tagged_country", outputCol="label").fit(
            train_df
        )
        model = _build_classifier(train_df, n_train).fit(
            label_indexer.transform(train_df)
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_country",
            labels=label_indexer.labels,
        )
        predictions = label_converter.transform(model.transform(inference_df))
        confidence = F.array_max(vector_to_array("probability"))
    return predictions.select(
        "entity_id",
        "tagged_country",
        "predicted_country",
        confidence.alias("confidence"),
    )


def _add_features(objects: DataFrame, features: DataFrame, join_key: str) -> DataFrame:
    """Add each object's distinct feature tokens as the `clues` array column.

    The array size is bounded by the tag and campaign catalogs. Objects with no features get a
    placeholder token, so the vocabulary is never empty.
    """
    feature_sets = features.groupBy(join_key).agg(F.collect_set("clue").alias("clues"))
    return objects.join(feature_sets, join_key, "left").withColumn(
        "clues", F.coalesce("clues", F.array(F.lit("none")))
    )


def _build_classifier(examples: DataFrame, n_examples: int) -> Pipeline:
    """Build a logistic regression pipeline predicting `label` from the full `clues` vocabulary."""
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    vocab_size = examples.select(F.explode("clues")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="clues", outputCol="features", vocabSize=max(vocab_size, 1)
    )
    return Pipeline(stages=[vectorizer, regression])
