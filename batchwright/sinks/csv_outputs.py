"""Scalable CSV sink for import files, with one sorted output per country and batch.

An output is the partition folder `<layout.folder>/country=<country>/batch=<n>`. Each file starts
with the header, and rows are in sort order when the files are read by part number. The sort uses
range partitioning, so a large country, company or run of duplicate rows is written by many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.ordered import (
    POSITION,
    ROW_ID,
    SLICE,
    add_row_numbers_from_slices,
    sort_by_keys,
    with_row_ids,
)
from batchwright.settings import ExportSettings
from batchwright.sinks.layouts import OUTPUT_KEY, ExportLayout
from batchwright.sinks.manifest import count_output_rows, record_outputs
from batchwright.sources.schemas import LONG, TEXT
from batchwright.storage.folders import join_path
from batchwright.storage.staging import pin, stage

# RFC 4180 quoting, with whitespace preserved. Null is an empty field; an empty string is `""`.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's CSV reader also parses `""` as null unless `nullValue` is set to another string.
_NULL_SENTINEL = "\x00null\x00"


def write_outputs(
    records: DataFrame,
    plan: DataFrame,
    layout: ExportLayout,
    output: str,
    settings: ExportSettings,
) -> DataFrame:
    """Write one output per row of `plan` and return their row counts from `count_output_rows`.

    An existing partition for the same country and batch is overwritten; other partitions are
    unchanged. A country without records gets a header-only file.
    """
    records = with_row_ids(records)
    output_counts = pin(count_output_rows(records, plan, layout, settings.file_prefix))
    folder = join_path(output, layout.folder)

    sorted_records = layout.fill(
        sort_by_keys(records, [*OUTPUT_KEY, *layout.order, ROW_ID]), settings
    )
    _overwrite_partitions(
        sorted_records.select(*OUTPUT_KEY, *layout.under_headers()), folder, header=True
    )

    empty_outputs = output_counts.where(F.col("n_rows") == 0)
    if not empty_outputs.isEmpty():
        header_row = [F.lit(header).alias(header) for header in layout.headers]
        _overwrite_partitions(
            empty_outputs.select(*OUTPUT_KEY, *header_row), folder, header=False
        )
    return output_counts


def publish_outputs(
    records: DataFrame,
    plan: DataFrame,
    layout: ExportLayout,
    output: str,
    settings: ExportSettings,
) -> DataFrame:
    """Write the outputs, record them in the manifest and return the written records."""
    staged_records = with_row_ids(records)
    record_outputs(
        write_outputs(staged_records, plan, layout, output, settings), output
    )
    return staged_records.drop(ROW_ID)


def read_outputs(spark: SparkSession, layout: ExportLayout, output: str) -> DataFrame:
    """Read the CSV outputs in a folder, adding a 1-based `row_no` within each output."""
    df = (
        spark.read.schema(layout.schema.add("country", TEXT).add("batch", LONG))
        .options(header=True, multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS)
        .csv(join_path(output, layout.folder))
    )
    # A multi-line CSV file is not splittable, so a single task reads all of its rows in order.
    file_name = F.col("_metadata.file_name")
    part_number = F.regexp_extract(file_name, r"^part-([0-9]+)", 1).try_cast("bigint")
    file_sort_key = F.struct(part_number.alias("part"), file_name.alias("name"))
    indexed_df = df.withColumns(
        {SLICE: file_sort_key, POSITION: F.monotonically_increasing_id()}
    )
    return add_row_numbers_from_slices(stage(indexed_df), OUTPUT_KEY).select(
        *OUTPUT_KEY, "row_no", *layout.columns
    )


def _overwrite_partitions(df: DataFrame, folder: str, header: bool) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*OUTPUT_KEY).options(header=header, **_CSV_OPTIONS).csv(folder)
