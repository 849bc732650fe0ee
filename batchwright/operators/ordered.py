"""Sorting, row numbering and running aggregates for groups too large for one task.

A window partitioned by a key sends all of that key's rows to one task. This module instead
range-partitions large groups into consecutive slices. Slices are processed in parallel, and one
summary row per slice carries over the aggregate of the preceding slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchwright.operators.joins import broadcast_if_small, null_safe_join
from batchwright.operators.partitions import repartition_for_row_count
from batchwright.storage.staging import pin, stage

MAX_GROUP_ROWS = 100_000

ROW_ID = "_row_id"
SLICE = "_slice"
POSITION = "_position"

_PROBES_PER_LARGE_GROUP = 100
# Group sizes and range bounds are estimates, so slices target half the maximum group size.
_SLICES_PER_LARGE_GROUP = 2


def sort_by_keys(
    df: DataFrame, keys: Sequence[str], n_slices: int | None = None
) -> DataFrame:
    """Sort ascending with nulls last, the sort order used for all output files.

    Uses `n_slices` range partitions if given; otherwise Spark chooses the partition count.
    """
    sort_cols = [F.asc_nulls_last(key) for key in keys]
    if n_slices is None:
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(n_slices, *sort_cols).sortWithinPartitions(*sort_cols)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based rank in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit within
    each task before the shuffle, so a large group never ends up whole in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `ROW_ID` and stage the result, unless `df` already has that column.

    As the final sort key, the id is a tiebreaker that lets a sort spread equal rows across tasks.
    Staging keeps the ids stable across task retries.
    """
    if ROW_ID in df.columns:
        return df
    return stage(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def sort_into_slices(
    df: DataFrame, order_by: Sequence[str], n_slices: int | None = None
) -> DataFrame:
    """Sort and stage `df`, adding each row's `SLICE` and consecutive `POSITION` within it."""
    sorted_df = sort_by_keys(with_row_ids(df), [*order_by, ROW_ID], n_slices).drop(
        ROW_ID
    )
    position_cols = {
        SLICE: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(position_cols))


def add_row_numbers_from_slices(
    sliced: DataFrame, keys: Sequence[str], hold: Callable[[DataFrame], DataFrame] = pin
) -> DataFrame:
    """Replace `SLICE` and `POSITION` with `row_no`, a 1-based row number per group of `keys`.

    `hold` materializes the per-slice offsets so that their size is known before the join.
    """
    slice_stats = sliced.groupBy(*keys, SLICE).agg(
        F.count("*").alias("n_rows"), F.max(POSITION).alias("last_position")
    )
    running_count = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy(SLICE))
    offsets = slice_stats.select(
        *keys, SLICE, (running_count - F.col("last_position")).alias("_shift")
    )
    return (
        null_safe_join(
            sliced, broadcast_if_small(hold(offsets)), [*keys, SLICE], "inner"
        )
        .withColumn("row_no", F.col(POSITION) + F.col("_shift"))
        .drop(SLICE, POSITION, "_shift")
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based `row_no` per group of `keys`, ordered by `order_by` with nulls last."""
    return add_row_numbers_from_slices(sort_into_slices(df, [*keys, *order_by]), keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by the non-null columns `order`; see `order_groups`.

    Attributes:
        ordinary: Rows of the groups that fit in one task.
        sliced: Rows of the large groups with their `SLICE`, or None if there are no large groups.
    """

    ordinary: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    def with_max_before(self, col_name: str, value: Column) -> "OrderedGroups":
        """Add the maximum `value` over the group's preceding rows, or null on its first row."""
        return self._with_running_max(
            col_name, value, _preceding_rows_window(*self.order)
        )

    def with_max_so_far(self, col_name: str, value: Column) -> "OrderedGroups":
        """Add the group's running maximum of `value`, including the current row and its ties."""
        return self._with_running_max(col_name, value, Window.orderBy(*self.order))

    def rows(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return all rows after a per-group `transform`, which reuses the window's shuffle."""
        if self.sliced is None:
            return transform(self.ordinary)
        return transform(self.ordinary).unionByName(transform(self.sliced.drop(SLICE)))

    def _with_running_max(
        self, col_name: str, value: Column, window: WindowSpec
    ) -> "OrderedGroups":
        ordinary = self.ordinary.withColumn(
            col_name, F.max(value).over(window.partitionBy(*self.keys))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_key = [*self.keys, SLICE]
        preceding_max = F.max("slice_max").over(
            _preceding_rows_window(SLICE).partitionBy(*self.keys)
        )
        carryover = pin(
            self.sliced.groupBy(slice_key)
            .agg(F.max(value).alias("slice_max"))
            .select(*slice_key, preceding_max.alias("_carried"))
        )
        with_local_max = self.sliced.withColumn(
            col_name, F.max(value).over(window.partitionBy(slice_key))
        )
        sliced = (
            null_safe_join(
                with_local_max, broadcast_if_small(carryover), slice_key, "left"
            )
            .withColumn(col_name, F.greatest(col_name, "_carried"))
            .drop("_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def order_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
) -> OrderedGroups:
    """Prepare groups for running aggregates, slicing those with more than about `max_rows` rows.

    Smaller groups need only a single window shuffle. Group sizes are estimated by sampling, which
    affects only whether a group is sliced and the number of tasks. No rows are dropped and the
    result is the same either way.
    """
    fraction = min(1.0, _PROBES_PER_LARGE_GROUP / max_rows)
    group_sizes = pin(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(
            (F.count("*") / fraction).alias("_n_rows"),
            (F.grouping_id() > 0).alias("_is_total"),
        )
        .where(F.col("_is_total") | (F.col("_n_rows") > max_rows))
    )
    row_counts = dict(group_sizes.groupBy("_is_total").sum("_n_rows").collect())
    n_rows = row_counts.get(True, 0)
    n_hot_rows = row_counts.get(False, 0)
    if not n_hot_rows:
        return OrderedGroups(
            repartition_for_row_count(df, keys, n_rows), None, keys, order_by
        )

    hot_keys = broadcast_if_small(group_sizes.where(~F.col("_is_total")).select(*keys))
    ordinary = repartition_for_row_count(
        null_safe_join(df, hot_keys, keys, "left_anti"), keys, n_rows - n_hot_rows
    )
    hot_rows = null_safe_join(df, hot_keys, keys, "left_semi")
    n_slices = math.ceil(n_hot_rows / max_rows * _SLICES_PER_LARGE_GROUP)
    sliced = sort_into_slices(hot_rows, [*keys, *order_by], n_slices).drop(POSITION)
    return OrderedGroups(
        ordinary,
        repartition_for_row_count(sliced, [*keys, SLICE], n_hot_rows),
        keys,
        order_by,
    )


def _preceding_rows_window(*order_by: str) -> WindowSpec:
    return Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
