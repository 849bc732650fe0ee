"""Materialize DataFrames so that they are computed once and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.storage.folders import new_staging_folder

MAX_PINNED_ROWS = 10_000


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` below `spark.checkpoint.dir` and return a scan of the written table.

    This cuts the lineage like `DataFrame.checkpoint`, but later steps can prune the table's
    columns and plan their joins with its true size. The scan belongs to `spark` if given, else
    to the frame's own session.
    """
    spark = spark or frame.sparkSession
    path = new_staging_folder(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def pin(frame: DataFrame, max_rows: int = MAX_PINNED_ROWS) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, such as one row per country.

    Up to `max_rows` rows are collected into a local relation, which can be validated and broadcast
    without another Spark job. Larger DataFrames fall back to `stage`.
    """
    head = frame.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return stage(frame)
    return frame.sparkSession.createDataFrame(head, frame.schema)
