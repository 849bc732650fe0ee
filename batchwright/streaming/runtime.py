"""Helpers for running streaming queries and writing micro-batches idempotently.

Spark can replay the last micro-batch after a restart. In column and field names, "delivery" means
micro-batch.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from batchwright.sources.schemas import LONG, columns
from batchwright.storage.folders import exists, staging_scope, join_path
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming query.

    Attributes:
        every: processing-time interval, such as `5 minutes`, at which to poll for new files
            indefinitely. By default the job processes the available files and returns.
        files_per_delivery: maximum files per micro-batch; the rest go to later micro-batches.
    """

    every: str | None = None
    files_per_delivery: int = 1000


AVAILABLE_NOW = Pace()


def for_each_micro_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its ID.

    The micro-batch is staged and passed to `handler` in the job's own SparkSession. This computes
    it only once, lets a small micro-batch be broadcast in joins with large tables, and enables
    adaptive query execution, which Spark disables in stateful streams. Staged data is cleaned up
    when the micro-batch ends.
    """
    spark = stream.sparkSession

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        with staging_scope(spark):
            handler(stage(df, spark), micro_batch_id)

    return stream.writeStream.outputMode(mode).foreachBatch(process_micro_batch)


def run_streams(output: str, trigger_config: Pace, **writers: DataStreamWriter) -> None:
    """Start the named `writers` and block until all queries finish or one fails."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            checkpoint = join_path(output, "checkpoints", name)
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct value of `keys` once, in its first micro-batch. Requires update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew one task. Relies on `current_timestamp` being constant within a
    micro-batch.
    """
    return (
        stream.withColumn("seen", F.current_timestamp())
        .groupBy(*keys)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .where("is_new")
        .select(*keys)
    )


def open_stream_table(
    spark: SparkSession,
    output: str,
    name: str,
    keys: Sequence[str] = (),
    ordered_by: str | None = None,
) -> StoredTable:
    """Open a table that expires superseded versions, since every micro-batch writes to it."""
    return StoredTable(spark, output, name, keys, ordered_by, expire=True)


def read_or_empty(table: StoredTable, schema: StructType | str) -> DataFrame:
    """Read `table`, or return an empty DataFrame with `schema` if it does not exist yet."""
    return table.read() if table.exists() else table.spark.createDataFrame([], schema)


@dataclass(frozen=True)
class MicroBatchLog:
    """An idempotent append-only table: a replayed micro-batch overwrites its own partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, micro_batch_id: int) -> None:
        """Write `df` to the partitions for `micro_batch_id`."""
        output_df = df.select(
            *self.schema.names, F.lit(micro_batch_id).alias("delivery")
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by, "delivery").parquet(self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all micro-batches, or only those with an ID less than `before`."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored_schema = StructType([*self.schema, *columns(delivery=LONG)])
        df = self.spark.read.schema(stored_schema).parquet(self.path)
        if before is not None:
            df = df.where(F.col("delivery") < before)
        return df.select(self.schema.names)
