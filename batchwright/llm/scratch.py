"""Checkpoint intermediate tables for operators whose shuffles are as large as the corpus.

Each step is written under `spark.checkpoint.dir`, so it survives executor loss. Its shuffle files
are then no longer needed, so Spark is asked to delete them immediately rather than at a later
garbage collection. Peak disk usage is that of the largest step, not the sum of all steps.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from batchwright.storage.folders import new_staging_folder, staging_scope, join_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint `frame` to a new Parquet table in `folder` or the staging area and read it back."""
    spark = frame.sparkSession
    path = join_path(folder, uuid.uuid4().hex) if folder else new_staging_folder(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Most columns are hashes or text, which do not benefit from dictionary encoding.
        frame.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables checkpointed in this block on exit.

    Yields a function that checkpoints a DataFrame outside the block's scope, so it is retained.
    """
    result_folder = new_staging_folder(spark)
    with staging_scope(spark):
        yield lambda frame: settle(frame, result_folder)
