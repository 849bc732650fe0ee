"""Upsert of the company fields that are set when the case export is imported."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.operators.cases import get_cases_with_profile
from batchwright.operators.joins import broadcast_if_small, lookup_join
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.stored_table import StoredTable

# Maps each company field to its source approval column, listed in sort key order.
_APPROVAL_FIELDS = {
    "years": "machines_approved_for_engagement",
    "actionable_machines": "approved_machines_quantity",
    "total_machines": "all_time_machines",
}


def entity_fields_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert the case export into the `entity_fields` table, keeping the last record per company.

    Files are imported by country number and rows in file order, each overwriting its company's
    fields. `n_rows` is the number of records for the company before deduplication.
    """
    tables = open_tables(spark, source)
    approval_sort_key = F.struct(
        *[
            _nulls_last_key(column).alias(field)
            for field, column in _APPROVAL_FIELDS.items()
        ]
    )
    last_approvals = tables.approvals.groupBy("case_id").agg(
        F.max(approval_sort_key).alias("approval"), F.count("*").alias("n_rows")
    )
    cases = (
        get_cases_with_profile(tables, "country")
        .where(F.col("entity_id").isNotNull())
        .join(broadcast_if_small(tables.countries), "country")
    )
    import_sort_key = F.struct(
        "country_no", "case_id", "approval", "country", "manager_name"
    )
    updates = (
        lookup_join(cases, last_approvals, "case_id")
        .groupBy("entity_id")
        .agg(F.max(import_sort_key).alias("last"), F.sum("n_rows").alias("n_rows"))
        .select(
            "entity_id",
            "last.country",
            "last.case_id",
            F.col("last.manager_name").alias("account_manager"),
            *[
                F.col(f"last.approval.{field}.value").alias(field)
                for field in _APPROVAL_FIELDS
            ],
            "n_rows",
        )
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "entity_fields", keys=["entity_id"]
    )
    return table.merge(updates).read()


def _nulls_last_key(column: str) -> Column:
    return F.struct(
        F.col(column).isNull().alias("is_null"), F.col(column).alias("value")
    )
