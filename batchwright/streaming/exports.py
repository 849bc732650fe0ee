"""Streaming case and contact exports, driven by incoming approvals.

Batch numbers are persisted on the first run and reused across restarts. The static CRM data is
staged once per run, so each micro-batch only has to join against it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.batches import plan_current_batches, plan_next_batches
from batchwright.operators.cases import (
    enrich_with_approvals,
    get_planned_cases,
    to_case_records,
)
from batchwright.operators.contacts import get_approved_entity_ids, contact_records
from batchwright.operators.joins import lookup_join
from batchwright.settings import DEFAULT_SETTINGS, ExportSettings
from batchwright.sinks.case_fields import approval_value_columns
from batchwright.sinks.layouts import CASE_LAYOUT, OUTPUT_KEY
from batchwright.sources.sheets import SHEET_HEADERS
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder, join_path
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable
from batchwright.streaming.runtime import (
    AVAILABLE_NOW,
    MicroBatchLog,
    Pace,
    deduplicate_stream,
    for_each_micro_batch,
    run_streams,
    open_stream_table,
)


def stream_case_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming approvals and convert them to case import records.

    Approvals are deduplicated on their key and three value columns, with no time limit. Full
    records are appended to `case_records`, partitioned by country and batch; the main columns
    are returned.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = StoredTable(spark, output, "case_plan").read_or_create(
        lambda: plan_next_batches(tables, rule=settings.batch_rule)
    )
    cases = stage(get_planned_cases(tables, "region"))

    def build_records(approvals: DataFrame) -> DataFrame:
        approved_cases = enrich_with_approvals(cases, approvals)
        records = CASE_LAYOUT.fill(
            to_case_records(approved_cases, plan, tables.countries), settings
        )
        return records.select("id", *OUTPUT_KEY, *CASE_LAYOUT.columns)

    approval_stream = tables.stream("approvals", pace.files_per_delivery)
    deduplicated = deduplicate_stream(approval_stream, list(SHEET_HEADERS))
    schema = build_records(deduplicated).schema
    log = MicroBatchLog(spark, join_path(output, "case_records"), schema, OUTPUT_KEY)

    def export_cases(approvals: DataFrame, micro_batch_id: int) -> None:
        log.append(build_records(approvals), micro_batch_id)

    run_streams(
        output,
        pace,
        case_export=for_each_micro_batch(deduplicated, export_cases, "update"),
    )
    return log.read().select(
        "id",
        *OUTPUT_KEY,
        "entity_id",
        "case_id",
        "entity_tags",
        "case_tags",
        F.col("entity_account_manager").alias("account_manager"),
        *approval_value_columns(),
    )


def stream_contact_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: ExportSettings = DEFAULT_SETTINGS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Tag a company's unbatched contacts exactly once, when its first case is approved.

    Records are appended to `contact_records`, partitioned by country and batch. The
    `served_entities` table tracks exported companies, and each micro-batch looks up only the
    companies it contains.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    plan = StoredTable(spark, output, "contact_plan").read_or_create(
        lambda: plan_current_batches(tables, settings.batch_rule)
    )
    entities_with_cases = tables.cases.select("entity_id").distinct()
    pending_contacts = stage(
        contact_records(tables, plan, entities=entities_with_cases)
    )
    log = MicroBatchLog(
        spark, join_path(output, "contact_records"), pending_contacts.schema, OUTPUT_KEY
    )
    exported_table = open_stream_table(
        spark, output, "served_entities", ["entity_id"], "entity_id"
    )

    def export_contacts(approvals: DataFrame, micro_batch_id: int) -> None:
        new_entities = stage(
            get_approved_entity_ids(tables.replacing(approvals=approvals))
        )
        if exported_table.exists():
            already_exported = exported_table.read_around(new_entities).where(
                F.col("delivery") < micro_batch_id
            )
            new_entities = stage(
                new_entities.join(already_exported, "entity_id", "left_anti")
            )
        log.append(
            lookup_join(pending_contacts, new_entities, "entity_id"), micro_batch_id
        )
        exported_table.merge(
            new_entities.withColumn("delivery", F.lit(micro_batch_id).cast("bigint"))
        )

    case_ids = tables.stream("approvals", pace.files_per_delivery).select("case_id")
    run_streams(
        output, pace, contact_export=for_each_micro_batch(case_ids, export_contacts)
    )
    return log.read()
