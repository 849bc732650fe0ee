"""Ingestion and validation of the approval files sent by the client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.joins import lookup_join
from batchwright.sources.sheets import (
    decode_sheets,
    get_file_statuses,
    load_sheets,
    detect_sheet_format,
)
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable


def approval_workbook_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse the first worksheet of every `.xlsx` file into the `sheet_rows` table.

    Rejected files are recorded in the `quarantine` table with the rejection reason.
    """
    return _ingest_sheets(
        open_tables(spark, source), resolve_output_folder(spark, output), "xlsx"
    )


def approval_csv_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse every `.csv` file into the `sheet_rows` table.

    Rejected files are recorded in the `quarantine` table with the rejection reason.
    """
    return _ingest_sheets(
        open_tables(spark, source), resolve_output_folder(spark, output), "csv"
    )


def approvals_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse all received files into the `sheet_rows` table, regardless of format.

    Rejected files, including those in unknown formats, are recorded in the `quarantine` table.
    """
    return _ingest_sheets(
        open_tables(spark, source), resolve_output_folder(spark, output)
    )


def approval_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each received file's load status, its size, and whether it is a duplicate.

    `copy_of` is the earliest file with identical content. Only digests are shuffled, not content.
    """
    files = open_tables(spark, source).approval_files.withColumns(
        {
            "n_bytes": F.length("content").cast("bigint"),
            "digest": F.sha2("content", 256),
        }
    )
    file_statuses = stage(get_file_statuses(decode_sheets(files)))
    earliest_file = F.min_by("file_name", F.struct("received_at", "file_name")).alias(
        "original"
    )
    return lookup_join(
        file_statuses, file_statuses.groupBy("digest").agg(earliest_file), "digest"
    ).select(
        "file_name",
        "status",
        "n_rows",
        "n_bytes",
        F.nullif(F.col("original"), F.col("file_name")).alias("copy_of"),
    )


def _ingest_sheets(
    tables: Tables, output: str, file_format: str | None = None
) -> DataFrame:
    files = tables.approval_files
    if file_format is not None:
        files = files.where(detect_sheet_format(F.col("file_name")) == file_format)
    sheet_rows = load_sheets(files, output)
    return StoredTable(tables.spark, output, "sheet_rows").replace(sheet_rows).read()
