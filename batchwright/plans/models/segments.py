"""Company segmentation by size using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.campaigns import get_live_entity_ids
from batchwright.operators.cases import count_cases_by_entity
from batchwright.operators.contacts import count_live_contacts
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage

_FEATURE_COLUMNS = ("n_cases", "n_contacts", "approved_machines")
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (0, 1, 2)


def entity_segments(
    spark: SparkSession, source: Source, *, n_segments: int = 6
) -> DataFrame:
    """Cluster live companies by their numbers of cases, contacts and approved machines.

    Features are log-transformed and standardised. k-means is fitted on the distinct feature
    combinations, weighted by company count, to avoid scanning every company on each iteration.
    """
    tables = open_tables(spark, source)
    positive_approvals = tables.approvals.where(F.col("approved_machines_quantity") > 0)
    companies = stage(
        get_live_entity_ids(tables)
        .join(count_cases_by_entity(tables, positive_approvals), "entity_id", "left")
        .join(count_live_contacts(tables), "entity_id", "left")
        .select("entity_id", *_FEATURE_COLUMNS)
        .fillna(0)
    )
    combinations = stage(
        companies.groupBy(*_FEATURE_COLUMNS).count().orderBy(*_FEATURE_COLUMNS)
    )
    if combinations.count() < 2:
        return companies.withColumn("segment", F.lit(0))

    feature_vector = _build_standardised_vector(companies)
    train_df = combinations.withColumn("features", feature_vector)
    k_means = KMeans(k=n_segments, weightCol="count", predictionCol="segment", tol=1e-2)
    models = [k_means.setSeed(seed).fit(train_df) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(companies.withColumn("features", feature_vector)).drop(
        "features"
    )


def _build_standardised_vector(companies: DataFrame) -> Column:
    log_cols = [F.log1p(name) for name in _FEATURE_COLUMNS]
    moments = companies.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_cols, moments)
    ]
    return array_to_vector(F.array(*scaled))
