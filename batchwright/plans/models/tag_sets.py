"""Frequent itemset mining on case tags."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.cases import get_live_cases
from batchwright.operators.tags import get_active_links
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.staging import stage
from batchwright.vocabulary import CASE


def frequent_tag_sets(
    spark: SparkSession, source: Source, *, min_percent: int = 1
) -> DataFrame:
    """Find all sets of two or more tags present on at least `min_percent`% of tagged live cases.

    These sets are candidates for campaign segments. FP-growth finds them without enumerating the
    subsets of each case's tags.
    """
    tables = open_tables(spark, source)
    # The size of each case's tag set is bounded by the tag catalog.
    baskets = stage(
        get_active_links(tables, CASE)
        .groupBy(F.col("model_id").alias("id"))
        .agg(F.collect_set("tag_id").alias("items"))
        .join(get_live_cases(tables), "id", "left_semi")
    )
    n_baskets = max(baskets.count(), 1)
    min_cases = max((n_baskets * min_percent + 99) // 100, 1)
    # FPGrowth converts minSupport to a count by rounding up; subtract 0.5 to keep that count exact.
    model = FPGrowth(minSupport=(min_cases - 0.5) / n_baskets).fit(baskets)
    return model.freqItemsets.where(F.size("items") > 1).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias("tag_ids"),
        F.size("items").alias("n_tags"),
        F.col("freq").alias("n_cases"),
        (F.col("freq") / n_baskets).alias("support"),
    )
