"""Scale the number of shuffle partitions with the row count to bound memory use per task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_for_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition `df` by `keys` ahead of a sort or aggregation over about `n_rows` rows.

    Spark uses at most `spark.sql.shuffle.partitions` partitions and coalesces them by compressed
    size, which is a poor predictor of memory use for narrow rows or rows yet to be exploded. This
    targets about `ROWS_PER_TASK` rows per task instead. Windows and aggregations on `keys` reuse
    the shuffle.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if n_partitions <= 1:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_partitions, n_cores), *keys)
