"""Steps that format, sort and write import records to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.batches import (
    reset_to_current_batch,
    plan_current_batches,
    plan_next_batches,
)
from batchwright.operators.cases import case_records
from batchwright.operators.contacts import contact_records
from batchwright.operators.ordered import add_row_numbers
from batchwright.plans.launch.cases import export_cases
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sinks.csv_outputs import read_outputs
from batchwright.sinks.layouts import CASE_LAYOUT, CONTACT_LAYOUT, OUTPUT_KEY
from batchwright.sinks.manifest import count_output_rows
from batchwright.sinks.workbooks import (
    assign_workbooks,
    publish_workbooks,
    list_workbooks,
)
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder


def import_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot case records to one row per cell, with its column position and dotted header."""
    header_column_pairs = zip(CASE_LAYOUT.headers, CASE_LAYOUT.columns)
    cells = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(header).alias("header"),
            F.col(column).cast("string").alias("value"),
        )
        for position, (header, column) in enumerate(header_column_pairs, start=1)
    ]
    return _build_filled_case_records(open_tables(spark, source)).select(
        "id", F.inline(F.array(*cells))
    )


def drop_helpers(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact records without the helper columns used only for partitioning and sorting."""
    return _build_contact_records(open_tables(spark, source)).select(
        CONTACT_LAYOUT.columns
    )


def sort_by_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Number each country's contact records in file order: by company, then contact."""
    records = _build_contact_records(open_tables(spark, source))
    return add_row_numbers(records, OUTPUT_KEY, CONTACT_LAYOUT.order)


def sort_whole_row(spark: SparkSession, source: Source) -> DataFrame:
    """Number each country's case records, sorted by all import columns in order, nulls last."""
    records = _build_filled_case_records(open_tables(spark, source)).drop("id")
    return add_row_numbers(records, OUTPUT_KEY, CASE_LAYOUT.columns)


def export_file_name(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the workbook file name and line number each contact record would be written to."""
    records = _build_contact_records(open_tables(spark, source), settings)
    assigned_records = assign_workbooks(records, CONTACT_LAYOUT, settings.file_prefix)
    return assigned_records.select("contact_id", "file_name", "line")


def export_manifest(
    spark: SparkSession, source: Source, *, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the case and contact export workbooks with their row counts, without writing them."""
    tables = open_tables(spark, source)
    prefix = settings.file_prefix
    case_plan = plan_next_batches(tables, rule=settings.batch_rule)
    contact_plan = reset_to_current_batch(case_plan)
    cases = case_records(tables, case_plan)
    contacts = contact_records(tables, contact_plan)
    case_outputs = count_output_rows(cases, case_plan, CASE_LAYOUT, prefix)
    contact_outputs = count_output_rows(contacts, contact_plan, CONTACT_LAYOUT, prefix)
    return list_workbooks(case_outputs.union(contact_outputs))


def partitioned_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the case export as sorted, partitioned CSV files and read them back."""
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    export_cases(
        tables, plan_next_batches(tables, rule=settings.batch_rule), output, settings
    )
    return read_outputs(spark, CASE_LAYOUT, output)


def workbook_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the case export for the loaded approvals as named workbooks and list them."""
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = plan_next_batches(tables, rule=settings.batch_rule)
    records = case_records(tables, plan)
    return publish_workbooks(records, plan, CASE_LAYOUT, output, settings)


def _build_filled_case_records(tables: Tables) -> DataFrame:
    filled_records = CASE_LAYOUT.fill(
        case_records(tables, plan_next_batches(tables)), DEFAULT_SETTINGS
    )
    return filled_records.select("id", *OUTPUT_KEY, *CASE_LAYOUT.columns)


def _build_contact_records(
    tables: Tables, settings: ExportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return contact_records(tables, plan_current_batches(tables, settings.batch_rule))
