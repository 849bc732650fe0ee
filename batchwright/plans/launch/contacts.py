"""Contact export jobs that generate import records tagging approved cases' contacts for a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.batches import plan_current_batches
from batchwright.operators.contacts import contact_records, get_requested_contacts
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.ordered import add_row_numbers, with_row_ids
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sinks.csv_outputs import publish_outputs, read_outputs
from batchwright.sinks.layouts import CONTACT_LAYOUT, OUTPUT_KEY
from batchwright.sinks.workbooks import (
    publish_workbooks,
    assign_workbook_positions,
    read_workbooks,
    write_workbooks,
)
from batchwright.sources.schemas import SCHEMAS
from batchwright.sources.sheets import load_approvals, load_sheets
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import pin
from batchwright.storage.stored_table import StoredTable


def export_contacts(
    tables: Tables,
    plan: DataFrame,
    output: str,
    settings: ExportSettings,
    include_batched: bool = False,
) -> DataFrame:
    """Write the contact outputs for the given batch plan and return their rows."""
    records = contact_records(tables, plan, include_batched=include_batched)
    return publish_outputs(records, plan, CONTACT_LAYOUT, output, settings)


def contact_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tag the unbatched contacts of approved companies with their country's current batch.

    The batch number is not incremented, because this runs after the case import has created
    the new batch. Writes one sorted output per country and batch, registers each in the output
    folder's manifest and returns the records.
    """
    tables = open_tables(spark, source)
    plan = plan_current_batches(tables, settings.batch_rule)
    return export_contacts(tables, plan, resolve_output_folder(spark, output), settings)


def contact_export_including_batched(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tag all live contacts of approved companies, including those from an earlier batch."""
    tables = open_tables(spark, source)
    plan = plan_current_batches(tables, settings.batch_rule)
    output = resolve_output_folder(spark, output)
    return export_contacts(tables, plan, output, settings, include_batched=True)


def contact_export_for_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Tag the unbatched contacts for the cases listed in each of the `export_requests`.

    A request specifies its own country and batch, and requires neither an approval nor a planned
    country. It covers the companies of its cases, live or deleted, whose country matches exactly.
    """
    return get_requested_contacts(open_tables(spark, source))


def contact_request_files(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one sorted contact workbook for each of the `export_requests`.

    Workbooks are named by request ID, so reprocessing a request overwrites its workbook. A request
    with no matching contacts produces a header-only workbook. Requests missing a country, batch or
    case list produce no file and go to the `incomplete_requests` table. Returns the workbook rows.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    requests = tables.export_requests
    records = with_row_ids(get_requested_contacts(tables))
    is_complete = (
        F.isnotnull("country") & F.isnotnull("batch") & F.isnotnull("case_ids")
    )
    output_name = F.format_string(
        "%s - Request %d - Contacts", F.lit(settings.file_prefix), "request_id"
    )
    outputs = pin(
        requests.where(is_complete)
        .select("request_id", *OUTPUT_KEY, output_name.alias("output_name"))
        .join(
            records.groupBy("request_id").agg(F.count("*").alias("n_rows")),
            "request_id",
            "left",
        )
        .fillna({"n_rows": 0})
    )
    positioned = assign_workbook_positions(
        add_row_numbers(records, ["request_id"], CONTACT_LAYOUT.order), output_name
    )
    files = write_workbooks(positioned, outputs, CONTACT_LAYOUT, output)
    StoredTable(spark, output, "incomplete_requests").replace(
        requests.where(~is_complete)
    )

    request_id = F.regexp_extract(
        "file_name", r"(?s).* - Request (-?[0-9]+) - ", 1
    ).cast("bigint")
    return read_workbooks(files, CONTACT_LAYOUT, output).select(
        request_id.alias("request_id"), "row_no", "file_name", *CONTACT_LAYOUT.columns
    )


def build_single_request(
    spark: SparkSession, country: str, batch: int, case_ids: Sequence[str]
) -> DataFrame:
    """Build an `export_requests` DataFrame containing a single request."""
    return spark.createDataFrame(
        [(1, country, batch, list(case_ids))], SCHEMAS["export_requests"]
    )


def contact_workbooks_from_sheets(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Convert the client's approval sheets into one named contact workbook per country.

    Rejected sheets go to the output folder's quarantine table. Returns the rows read back from
    the published workbooks.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = plan_current_batches(tables, settings.batch_rule)
    tables = tables.replacing(approvals=load_approvals(tables.approval_files, output))
    records = contact_records(tables, plan)
    files = publish_workbooks(records, plan, CONTACT_LAYOUT, output, settings)
    return read_workbooks(files, CONTACT_LAYOUT, output)


def contact_export_from_key_sheets(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the contact export from sheets whose first column contains case keys.

    The first row is always skipped. Unsupported file types and files that cannot be decoded go
    to the output folder's quarantine table. Returns the rows read back from the written outputs.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    tables.verify(["cases", "contacts"])
    plan = plan_current_batches(tables, settings.batch_rule)
    case_keys = load_sheets(tables.approval_files, output, keys_only=True).select(
        "case_id"
    )
    export_contacts(tables.replacing(approvals=case_keys), plan, output, settings)
    output_keys = broadcast_if_small(plan.select(*OUTPUT_KEY))
    return read_outputs(spark, CONTACT_LAYOUT, output).join(
        output_keys, list(OUTPUT_KEY), "left_semi"
    )
