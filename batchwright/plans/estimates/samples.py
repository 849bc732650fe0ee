"""Samples for manual review of a launch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.cases import exported_cases
from batchwright.operators.ordered import top_n_per_group
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage


def export_review_sample(
    spark: SparkSession, source: Source, *, size: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample `size` exported cases per country for review before a launch.

    Selects the cases with the lowest seeded hash of their id, so the sample does not depend on
    row order or partitioning.
    """
    population = stage(exported_cases(open_tables(spark, source)))
    population_counts = population.groupBy("country").agg(
        F.count("*").alias("n_population")
    )
    sample_hash = F.xxhash64(F.lit(seed), "id")
    return (
        top_n_per_group(population, ["country"], [sample_hash, F.col("id")], size)
        .join(population_counts, "country")
        .select("id", "case_id", "entity_id", "country", "n_population")
    )
