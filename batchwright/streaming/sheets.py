"""Streaming ingestion of approval sheets."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.sources.sheets import decode_sheets, get_rejected_files, sheet_rows
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder, join_path
from batchwright.streaming.runtime import (
    AVAILABLE_NOW,
    MicroBatchLog,
    Pace,
    for_each_micro_batch,
    run_streams,
)


def stream_approval_files(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append the typed rows of each incoming sheet to the `sheet_rows` table, exactly once.

    Rejected files are recorded in the `quarantine` table with the rejection reason.
    """
    output = resolve_output_folder(spark, output)
    files = open_tables(spark, source).stream("approval_files", pace.files_per_delivery)
    decoded = decode_sheets(files)
    row_schema = sheet_rows(decoded).drop("bad_count").schema
    rows_log = MicroBatchLog(spark, join_path(output, "sheet_rows"), row_schema)
    quarantine_log = MicroBatchLog(
        spark, join_path(output, "quarantine"), get_rejected_files(decoded).schema
    )

    def ingest_sheets(micro_batch: DataFrame, micro_batch_id: int) -> None:
        rows_log.append(sheet_rows(micro_batch), micro_batch_id)
        quarantine_log.append(get_rejected_files(micro_batch), micro_batch_id)

    run_streams(
        output, pace, approval_files=for_each_micro_batch(decoded, ingest_sheets)
    )
    return rows_log.read()
