"""Launch configuration. Countries, managers and holds are configured through input tables."""

from dataclasses import dataclass
from datetime import date

from batchwright.errors import InputError

BATCH_ORDERS = ("text", "numeric")
BATCH_PICKS = ("last_campaign", "highest_batch")


@dataclass(frozen=True)
class BatchRule:
    """Rule for selecting a country's latest batch label from the labels of its campaigns.

    Attributes:
        order: `text` compares labels by code point, so `Batch 9` sorts after `Batch 10`.
            `numeric` compares their trailing numbers; labels without one rank lowest.
        pick: `last_campaign` considers only the campaign whose name sorts last.
            `highest_batch` considers all of the country's campaigns.
    """

    order: str = "text"
    pick: str = "last_campaign"

    def __post_init__(self) -> None:
        if self.order not in BATCH_ORDERS:
            raise InputError(
                f"batch order must be one of {BATCH_ORDERS}, not {self.order!r}"
            )
        if self.pick not in BATCH_PICKS:
            raise InputError(
                f"batch pick must be one of {BATCH_PICKS}, not {self.pick!r}"
            )


@dataclass(frozen=True)
class ExportSettings:
    """Settings shared by all import records and file names in a launch."""

    product: str = "Product A"
    launch_date: date = date(2025, 1, 15)
    file_prefix: str = "Export"
    batch_rule: BatchRule = BatchRule()

    # Values the CRM expects on a case entering outreach and on its revenue opportunity.
    investigation_status: str = "Ready for Engagement"
    recipient_type: str = "Client"
    opportunity_status: str = "01. Notification (System)"
    term: int = 3


DEFAULT_RULE = BatchRule()
DEFAULT_SETTINGS = ExportSettings()
