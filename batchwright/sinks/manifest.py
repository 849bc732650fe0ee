"""The manifest of an export folder: one row per output, including empty outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import output_name
from batchwright.sinks.layouts import OUTPUT_KEY, ExportLayout
from batchwright.storage.stored_table import StoredTable


def count_output_rows(
    records: DataFrame, plan: DataFrame, layout: ExportLayout, prefix: str
) -> DataFrame:
    """Return `country`, `kind`, `batch`, `output_name` and `n_rows` for each output in `plan`."""
    zero_counts = plan.select(*OUTPUT_KEY, F.lit(0).alias("n_rows"))
    row_counts = (
        records.select(*OUTPUT_KEY, F.lit(1).alias("n_rows"))
        .union(zero_counts)
        .groupBy(*OUTPUT_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    name = output_name(prefix, F.col("country"), F.col("batch"), layout.kind)
    kind = F.lit(layout.kind).alias("kind")
    return row_counts.select(
        "country", kind, "batch", name.alias("output_name"), "n_rows"
    )


def get_manifest_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the manifest table of the export folder `output`."""
    return StoredTable(spark, output, "manifest", keys=["kind", *OUTPUT_KEY])


def record_outputs(outputs: DataFrame, output: str) -> None:
    """Upsert completed `outputs` into the folder's manifest with the next `run` number."""
    manifest = get_manifest_table(outputs.sparkSession, output)
    last_run = (
        manifest.read().agg(F.max("run")).first()[0] if manifest.exists() else None
    )
    manifest.merge(outputs.withColumn("run", F.lit((last_run or 0) + 1)).coalesce(1))
