"""Approval validation and upsert of the latest approval for each case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.nulls import is_live
from batchwright.functions.text import is_case_key
from batchwright.operators.joins import flag_matches, lookup_join
from batchwright.sources.sheets import load_sheets
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable

_APPROVAL_COLUMNS = (
    "case_id",
    "machines_approved_for_engagement",
    "approved_machines_quantity",
    "all_time_machines",
    "received_at",
)
# Sort key for approval versions: the highest is the current version, and nulls sort lowest.
_VERSION_ORDER = (
    "received_at",
    "source_file",
    "row_no",
    "approved_machines_quantity",
    "all_time_machines",
    "machines_approved_for_engagement",
)


def approvals_validation(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Assign each approval a `status`: `ok`, or the first key or quantity check it fails.

    Writes valid rows to the `valid_approvals` table and the rest to `quarantined_approvals`.
    Returns the union of both, which contains exactly the input rows.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    known_keys = tables.cases.groupBy("case_id").agg(
        F.bool_or(is_live()).alias("has_live_case")
    )
    key = F.col("case_id")
    quantity = F.col("approved_machines_quantity")
    status = (
        F.when(key.isNull() | (key == ""), "missing_key")
        .when(~is_case_key(key), "malformed_key")
        .when(F.col("has_live_case").isNull(), "unknown_case")
        .when(~F.col("has_live_case"), "deleted_case")
        .when(quantity.isNull(), "missing_quantity")
        .when(quantity < 1, "bad_quantity")
        .when(quantity > F.col("all_time_machines"), "exceeds_total")
        .otherwise("ok")
    )
    joined = lookup_join(tables.approvals, known_keys, "case_id", "left")
    checked = stage(joined.select(*_APPROVAL_COLUMNS, status.alias("status")))
    is_valid = F.col("status") == "ok"
    valid_table = StoredTable(spark, output, "valid_approvals").replace(
        checked.where(is_valid)
    )
    quarantine_table = StoredTable(spark, output, "quarantined_approvals").replace(
        checked.where(~is_valid)
    )
    return valid_table.read().union(quarantine_table.read())


def approvals_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert loaded approvals and received sheets, keeping the latest version per case key.

    Each run merges `approvals` and the sheet rows into the `current_approvals` table. A stored row
    is replaced only by a later version, so the merge is idempotent and order-independent. `action`
    is relative to the current `approvals` input: the key was `inserted` or `updated` by a sheet,
    or `kept` unchanged.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    table = StoredTable(spark, output, "current_approvals", keys=["case_id"])
    loaded_approvals = tables.approvals.withColumns(
        {
            "source_file": F.lit(None).cast("string"),
            "row_no": F.lit(None).cast("bigint"),
        }
    )
    _upsert_latest(table, _get_latest_versions(loaded_approvals))
    sheet_rows = load_sheets(tables.approval_files, output)
    _upsert_latest(
        table,
        _get_latest_versions(sheet_rows.withColumnRenamed("file_name", "source_file")),
    )

    action = (
        F.when(~F.col("is_loaded"), "inserted")
        .when(F.col("source_file").isNotNull(), "updated")
        .otherwise("kept")
    )
    current_approvals = flag_matches(
        table.read(), tables.approvals, "case_id", "is_loaded"
    )
    return current_approvals.select(
        *_APPROVAL_COLUMNS, "source_file", action.alias("action")
    )


def _upsert_latest(table: StoredTable, updates: DataFrame) -> None:
    if table.exists():
        version = F.struct(*_VERSION_ORDER)
        stored_versions = table.read().select("case_id", version.alias("stored"))
        is_newer = F.col("stored").isNull() | (version > F.col("stored"))
        updates = (
            updates.join(stored_versions, "case_id", "left")
            .where(is_newer)
            .drop("stored")
        )
    table.merge(updates)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.where(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.max(F.struct(*_VERSION_ORDER)).alias("newest"))
        .select("case_id", "newest.*")
    )
