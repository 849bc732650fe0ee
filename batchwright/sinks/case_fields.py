"""Map case records to the CRM's import fields, most of which are copied columns or constants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.settings import ExportSettings


def add_constant_fields(df: DataFrame, settings: ExportSettings) -> DataFrame:
    """Add the import fields that are constant across a launch."""
    return df.withColumns(
        {
            "case_investigation_status": F.lit(settings.investigation_status),
            "revenue_opportunity_recipient_type": F.lit(settings.recipient_type),
            "revenue_opportunity_status": F.lit(settings.opportunity_status),
            "revenue_opportunity_invoice_item_0_product": F.lit(settings.product),
            "revenue_opportunity_invoice_item_0_term": F.lit(settings.term),
            "revenue_opportunity_effective_date": F.lit(
                settings.launch_date.isoformat()
            ),
        }
    )


def fill_approval_fields(df: DataFrame) -> DataFrame:
    """Copy the approval's key and values into the corresponding CRM import fields."""
    return df.withColumns(
        {
            "entity_years_machines_approved_for_engagement": F.col("years"),
            "case_years_machines_approved_for_engagement": F.col("years"),
            "revenue_opportunity_invoice_item_0_quantity": F.col("quantity"),
            "entity_total_machines": F.col("total_machines"),
            "entity_actionable_machines": F.col("quantity"),
            "entity_case_id": F.col("case_id"),
        }
    )


def approval_value_columns() -> list[Column]:
    """Return columns that map import fields back to `years`, `quantity` and `total_machines`."""
    return [
        F.col("case_years_machines_approved_for_engagement").alias("years"),
        F.col("revenue_opportunity_invoice_item_0_quantity").alias("quantity"),
        F.col("entity_total_machines").alias("total_machines"),
    ]


def fill_manager_fields(df: DataFrame) -> DataFrame:
    """Copy the account manager's details into the owner fields.

    Despite its name, `entity_account_managers` holds an email address.
    """
    return df.withColumns(
        {
            "entity_account_manager": F.col("account_manager"),
            "entity_account_managers": F.col("manager_email"),
            "entity_account_manager_phone": F.col("manager_phone"),
            "entity_account_manager_email": F.col("manager_email"),
            "revenue_opportunity_ro_account_manager": F.col("account_manager"),
        }
    )


def fill_case_fields(records: DataFrame, settings: ExportSettings) -> DataFrame:
    """Add the manager, approval and constant import fields to case records."""
    return add_constant_fields(
        fill_approval_fields(fill_manager_fields(records)), settings
    )
