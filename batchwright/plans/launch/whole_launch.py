"""End-to-end launch jobs that run both the case and contact exports."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.errors import InputError, raise_if_any_rows
from batchwright.functions.labels import format_batch_label
from batchwright.operators.batches import (
    apply_batch_plan,
    plan_current_batches,
    plan_next_batches,
)
from batchwright.operators.cases import case_records, exported_cases
from batchwright.operators.contacts import contact_records
from batchwright.operators.joins import broadcast_if_small
from batchwright.operators.tagging import with_added_tags
from batchwright.plans.launch.cases import export_cases
from batchwright.plans.launch.contacts import export_contacts
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sinks.csv_outputs import write_outputs
from batchwright.sinks.layouts import (
    ALL_CONTACTS_LAYOUT,
    CASE_LAYOUT,
    CONTACT_LAYOUT,
    OUTPUT_KEY,
    ExportLayout,
)
from batchwright.sinks.manifest import get_manifest_table
from batchwright.sinks.workbooks import publish_workbooks, read_workbooks
from batchwright.sources.schemas import CRM_SCHEMAS
from batchwright.sources.tables import Source, Tables, open_tables
from batchwright.storage.folders import resolve_output_folder, join_path
from batchwright.storage.stored_table import StoredTable
from batchwright.vocabulary import (
    BATCH_CATEGORY,
    COUNTRY_CATEGORY,
    ENTITY,
    REGION_CATEGORY,
)

_LAUNCH_TABLES = (*CRM_SCHEMAS, "approvals", "countries", "holds")


def launch_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export cases and contacts with the same batch numbers, then write and return the manifest.

    Each output folder holds one launch. The batch plan and each completed output kind are
    checkpointed there, so a rerun resumes with the same batch numbers even if the CRM data has
    changed. The manifest is written only after all outputs are complete.

    Raises:
        InputError: the launch in the output folder was started with different settings.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    progress_path = join_path(output, "progress")
    tables.verify(_LAUNCH_TABLES)
    settings_columns = {
        "settings": F.lit(json.dumps(asdict(settings), default=str, sort_keys=True))
    }
    plan = StoredTable(spark, progress_path, "plan").read_or_create(
        lambda: plan_next_batches(
            tables, tables.holds, settings.batch_rule
        ).withColumns(settings_columns)
    )
    mismatches = (
        plan.select("settings")
        .where(F.col("settings") != settings_columns["settings"])
        .limit(1)
    )
    raise_if_any_rows(
        mismatches,
        InputError,
        "the launch in this folder was started with other settings",
    )

    def write_if_missing(records: DataFrame, layout: ExportLayout) -> DataFrame:
        return StoredTable(spark, progress_path, layout.folder).read_or_create(
            lambda: write_outputs(records, plan, layout, output, settings)
        )

    cases = case_records(tables, plan)
    contacts = contact_records(tables, plan)
    outputs = write_if_missing(cases, CASE_LAYOUT).union(
        write_if_missing(contacts, CONTACT_LAYOUT)
    )

    manifest = get_manifest_table(spark, output).merge(
        outputs.withColumn("run", F.lit(1))
    )
    return (
        manifest.read()
        .join(plan, list(OUTPUT_KEY))
        .select("country", "kind", "batch", "held", "output_name", "n_rows")
    )


def launch_workbooks(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a launch as per-country workbooks of cases, unbatched contacts and all contacts.

    All three kinds use the batch plan with holds applied. Returns the rows read back, each with
    the company or contact ID as `record_id`, its `tags` and, for cases, the `case_id`.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    tables.verify(_LAUNCH_TABLES)
    plan = plan_next_batches(tables, tables.holds, settings.batch_rule)

    def publish_and_read(
        records: DataFrame, layout: ExportLayout, column_prefix: str
    ) -> DataFrame:
        files = publish_workbooks(records, plan, layout, output, settings)
        outputs = broadcast_if_small(files.select("file_name", *OUTPUT_KEY))
        case_id = (
            F.col("case_id") if layout is CASE_LAYOUT else F.lit(None).cast("string")
        )
        return (
            read_workbooks(files, layout, output)
            .join(outputs, "file_name")
            .select(
                "country",
                F.lit(layout.kind).alias("kind"),
                "row_no",
                "batch",
                "file_name",
                F.col(f"{column_prefix}_id").alias("record_id"),
                case_id.alias("case_id"),
                F.col(f"{column_prefix}_tags").alias("tags"),
            )
        )

    all_contacts = contact_records(tables, plan, include_batched=True)
    return (
        publish_and_read(case_records(tables, plan), CASE_LAYOUT, "entity")
        .union(
            publish_and_read(contact_records(tables, plan), CONTACT_LAYOUT, "contact")
        )
        .union(publish_and_read(all_contacts, ALL_CONTACTS_LAYOUT, "contact"))
    )


def launch_cycle_contacts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export cases, then export contacts from the simulated CRM state after the case import.

    The import's company tags are applied to a copy of the tag links and the batches are
    recomputed. Returns the contact records. If `contact_batch` differs from `case_batch`, running
    the two exports sequentially would put a company and its contacts in different batches.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    case_plan = plan_next_batches(tables, rule=settings.batch_rule)
    export_cases(tables, case_plan, output, settings)

    post_import_tables = with_added_tags(tables, _build_company_tags(tables, case_plan))
    contact_plan = plan_current_batches(post_import_tables, settings.batch_rule)
    case_batches = case_plan.select("country", F.col("batch").alias("case_batch"))
    return (
        export_contacts(post_import_tables, contact_plan, output, settings)
        .withColumnRenamed("batch", "contact_batch")
        .join(broadcast_if_small(case_batches), "country")
        .select(
            "country",
            "case_batch",
            "contact_batch",
            "entity_id",
            "contact_id",
            "contact_tags",
        )
    )


def _build_company_tags(tables: Tables, plan: DataFrame) -> DataFrame:
    """Build the country, region and batch tags that the case import adds to companies."""
    names_by_category = {
        COUNTRY_CATEGORY: F.col("country"),
        REGION_CATEGORY: F.col("region"),
        BATCH_CATEGORY: format_batch_label(F.col("batch")),
    }
    tags = [
        F.struct(name.alias("name"), F.lit(category).alias("tag_category_id"))
        for category, name in names_by_category.items()
    ]
    return (
        apply_batch_plan(exported_cases(tables, "region"), plan)
        .select(
            F.lit(ENTITY).alias("model_type"),
            F.col("entity_id").alias("model_id"),
            F.inline(F.array(*tags)),
        )
        .dropna()
        .distinct()
    )
