"""Export layouts for case and contact import files: columns, headers and sort order."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from batchwright.settings import ExportSettings
from batchwright.sinks.case_fields import fill_case_fields
from batchwright.sources.schemas import INT, LONG, TEXT, columns


@dataclass(frozen=True)
class ExportLayout:
    """The layout of one type of CRM import file.

    Attributes:
        kind: the suffix of the output names.
        folder: the subfolder of the export folder that CSV outputs are written to.
        headers: the dotted CRM field names, in file order, mapped to their data types.
            DataFrame column names use underscores in place of the dots.
        order: the sort columns, ascending with nulls last.
        fill: adds the remaining export columns. This projection is applied after the sort, so
            that duplicated and constant columns are never shuffled.
    """

    kind: str
    folder: str
    headers: dict[str, DataType]
    order: tuple[str, ...]
    fill: Callable[[DataFrame, ExportSettings], DataFrame]

    @property
    def schema(self) -> StructType:
        """The export schema, using DataFrame column names."""
        return columns(
            **{header.replace(".", "_"): t for header, t in self.headers.items()}
        )

    @property
    def columns(self) -> list[str]:
        """The DataFrame column names, in file order."""
        return self.schema.names

    def under_headers(self) -> list[Column]:
        """Return the columns aliased to their headers, for the final `select` before a write."""
        return [
            F.col(name).alias(header)
            for name, header in zip(self.columns, self.headers)
        ]


# The headers are the field names of the CRM's bulk import, in the order that it expects.
CASE_LAYOUT = ExportLayout(
    kind="Entities, Cases and RO",
    folder="cases",
    headers={
        "entity.id": LONG,
        "case.id": TEXT,
        "case.investigation_status": TEXT,
        "entity.account_manager": TEXT,
        "entity.account_managers": TEXT,
        "entity.account_manager_phone": TEXT,
        "entity.account_manager_email": TEXT,
        "entity.tags": TEXT,
        "entity.years_machines_approved_for_engagement": TEXT,
        "case.years_machines_approved_for_engagement": TEXT,
        "case.tags": TEXT,
        "revenue_opportunity.recipient_type": TEXT,
        "revenue_opportunity.status": TEXT,
        "revenue_opportunity.invoice_item.0.product": TEXT,
        "revenue_opportunity.invoice_item.0.term": INT,
        "revenue_opportunity.invoice_item.0.quantity": LONG,
        "revenue_opportunity.ro_account_manager": TEXT,
        "revenue_opportunity.effective_date": TEXT,
        "entity.total_machines": LONG,
        "entity.actionable_machines": LONG,
        "entity.case_id": TEXT,
    },
    order=(
        "entity_id",
        "case_id",
        "entity_tags",
        "years",
        "quantity",
        "total_machines",
    ),
    fill=fill_case_fields,
)

CONTACT_LAYOUT = ExportLayout(
    kind="Contacts",
    folder="contacts",
    headers={"contact.id": LONG, "contact.tags": TEXT},
    order=("entity_id", "contact_id"),
    fill=lambda records, _: records,
)
ALL_CONTACTS_LAYOUT = replace(
    CONTACT_LAYOUT, kind="All Contacts", folder="all_contacts"
)

# The key columns that partition records into outputs.
OUTPUT_KEY = ("country", "batch")
