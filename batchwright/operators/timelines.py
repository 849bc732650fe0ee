"""Interval merging and as-of lookups using time-ordered windows instead of range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.ordered import MAX_GROUP_ROWS, order_groups


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Merge the intervals of each key that overlap or are at most `max_gap` apart.

    The input and output have the columns `keys`, `start`, `end` and `weight`. `start` and `end`
    are non-null numbers with `start <= end`. The weights of merged intervals are summed.
    """

    def aggregate_periods(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, "period_start")
            .agg(F.max("end").alias("end"), F.sum("weight").alias("weight"))
            .withColumnRenamed("period_start", "start")
        )

    is_new_period = F.col("reach").isNull() | (
        F.col("start") - max_gap > F.col("reach")
    )
    return (
        order_groups(intervals, keys, ["start"], max_rows)
        .with_max_before("reach", F.col("end"))
        .with_max_so_far("period_start", F.when(is_new_period, F.col("start")))
        .rows(aggregate_periods)
    )


def max_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """For each row in `probes`, find the maximum `value` of its key's events at or before `at`.

    `events` has the columns `keys`, `at` and `value`. `probes` has `keys`, `at` and any other
    columns, and is returned with `value` added (null if no event matches). `at` must not be null.
    """
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        events.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    groups = order_groups(timeline, keys, ["at", "_is_probe"], max_rows)
    with_running_max = groups.with_max_before("value", F.col("value")).rows()
    return with_running_max.where("_is_probe").drop("_is_probe")
