"""Case export jobs that generate import records assigning approved cases to a batch.

Every job computes and validates the batch numbers before writing any output.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.labels import batch_number
from batchwright.operators.batches import latest_batches, plan_next_batches
from batchwright.operators.campaigns import get_live_entity_ids
from batchwright.operators.cases import case_records, get_planned_cases, to_case_records
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.settings import DEFAULT_SETTINGS, BatchRule, ExportSettings
from batchwright.sinks.case_fields import approval_value_columns
from batchwright.sinks.csv_outputs import publish_outputs, read_outputs
from batchwright.sinks.layouts import CASE_LAYOUT, OUTPUT_KEY
from batchwright.sinks.manifest import get_manifest_table
from batchwright.sinks.workbooks import publish_workbooks, read_workbooks
from batchwright.sources.sheets import load_approvals
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import pin

FIRST_RUN_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)

_STRICT_RULE = BatchRule(order="numeric", pick="highest_batch")
_DISQUALIFYING_FIELDS = ("batch", "unq_reason", "investigation_on_hold")


def export_cases(
    tables: Tables, plan: DataFrame, output: str, settings: ExportSettings
) -> DataFrame:
    """Write the case outputs for the given batch plan and return their rows."""
    published = publish_outputs(
        case_records(tables, plan), plan, CASE_LAYOUT, output, settings
    )
    return CASE_LAYOUT.fill(published, settings).select(
        *OUTPUT_KEY, *CASE_LAYOUT.columns
    )


def case_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export approved cases into each country's next batch, with owner, tags and opportunity.

    Writes one sorted output per country and batch, registers each in the output folder's
    manifest and returns the records.
    """
    tables = open_tables(spark, source)
    plan = plan_next_batches(tables, rule=settings.batch_rule)
    return export_cases(tables, plan, resolve_output_folder(spark, output), settings)


def case_export_with_holds(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export approved cases, reusing the current batch for countries in `holds`."""
    tables = open_tables(spark, source)
    plan = plan_next_batches(tables, tables.holds, settings.batch_rule)
    records = export_cases(tables, plan, resolve_output_folder(spark, output), settings)
    hold_flags = broadcast_if_small(plan.select("country", "held"))
    return records.join(hold_flags, "country").select(
        *OUTPUT_KEY, "held", *CASE_LAYOUT.columns
    )


def case_export_rerun(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Export approvals received before `cutoff`, then all approvals with holds, to one folder.

    The second run overwrites only the outputs for its own (country, batch) keys, so a held
    country also retains its output from the first run. Returns the final contents of the
    output files, with the `run` that wrote each row.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan_with_holds = plan_next_batches(tables, tables.holds, settings.batch_rule)
    plan_without_holds = plan_with_holds.withColumn("batch", F.col("current_batch") + 1)
    first_run_tables = tables.replacing(
        approvals=tables.approvals.where(F.col("received_at") < cutoff)
    )

    export_cases(first_run_tables, plan_without_holds, output, settings)
    export_cases(tables, plan_with_holds, output, settings)

    manifest = (
        get_manifest_table(spark, output)
        .read()
        .where(F.col("kind") == CASE_LAYOUT.kind)
    )
    return (
        read_outputs(spark, CASE_LAYOUT, output)
        .join(broadcast_if_small(manifest), list(OUTPUT_KEY))
        .select(*OUTPUT_KEY, "row_no", "run", "entity_id", "case_id")
    )


def case_export_strict(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export each approved case once, excluding flagged, already batched and orphaned cases.

    Approvals are deduplicated to the latest per case. The batch number is one above the highest
    in any of the country's campaigns, regardless of `settings.batch_rule`, so no number is
    issued twice. A country with no batch number starts at 1.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = _build_strict_plan(tables)
    eligible_cases = (
        get_planned_cases(tables, "region", *_DISQUALIFYING_FIELDS)
        .where(F.coalesce(*_DISQUALIFYING_FIELDS).isNull())
        .drop(*_DISQUALIFYING_FIELDS)
    )
    approved_cases = lookup_join(
        eligible_cases, _get_latest_approvals(tables.approvals), "case_id"
    )
    cases_with_entity = lookup_join(
        approved_cases, get_live_entity_ids(tables), "entity_id"
    )
    records = to_case_records(cases_with_entity, plan, tables.countries)
    published = publish_outputs(records, plan, CASE_LAYOUT, output, settings)
    return published.select(
        "id",
        *OUTPUT_KEY,
        "entity_id",
        "case_id",
        "entity_tags",
        "case_tags",
        "account_manager",
        "quantity",
        "total_machines",
        "years",
    )


def case_workbooks_from_sheets(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Convert the client's approval sheets into one named case workbook per country.

    Holds are applied, and rejected sheets go to the output folder's quarantine table. Returns
    the main columns read back from the published workbooks.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = plan_next_batches(tables, tables.holds, settings.batch_rule)
    tables = tables.replacing(approvals=load_approvals(tables.approval_files, output))
    records = case_records(tables, plan)
    files = publish_workbooks(records, plan, CASE_LAYOUT, output, settings)
    return read_workbooks(files, CASE_LAYOUT, output).select(
        "file_name",
        "row_no",
        "entity_id",
        "case_id",
        "entity_tags",
        "case_tags",
        *approval_value_columns(),
    )


def _build_strict_plan(tables: Tables) -> DataFrame:
    planned_countries = tables.countries.select("country")
    highest_batch = F.coalesce(batch_number(F.col("batch_name")), F.lit(0))
    latest = planned_countries.join(
        latest_batches(tables, planned_countries, _STRICT_RULE), "country", "left"
    )
    return pin(latest.select("country", (highest_batch + 1).alias("batch")))


def _get_latest_approvals(approvals: DataFrame) -> DataFrame:
    version = F.struct(
        "received_at",
        "approved_machines_quantity",
        "all_time_machines",
        "machines_approved_for_engagement",
    )
    latest = approvals.groupBy("case_id").agg(F.max(version).alias("latest"))
    return latest.select("case_id", "latest.*")
