"""Column expressions for batch labels and the tag strings and file names derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchwright.vocabulary import BATCH_PREFIX, CLIENT_APPROVED_TAG, SEND_EMAILS_TAG

# Matches the full trailing number, if it has at most 18 digits, so adding one still fits a BIGINT.
_TRAILING_NUMBER_PATTERN = r"(?<![0-9])([0-9]{1,18})\z"


def is_batch_label(tag_name: Column) -> Column:
    """Check whether a tag name is a batch label. The tag's category is ignored."""
    return tag_name.startswith(BATCH_PREFIX)


def batch_number(label: Column) -> Column:
    """Extract a label's trailing number (8 for `Batch No. 08`), or null if there is none."""
    return F.regexp_extract(label, _TRAILING_NUMBER_PATTERN, 1).try_cast("bigint")


def format_batch_label(batch: Column) -> Column:
    """Format a batch number as `Batch <n>`."""
    return F.concat(F.lit(f"{BATCH_PREFIX} "), batch.cast("string"))


def label_sort_key(label: Column, order: str) -> Column:
    """Return the sort key of a label for the given `BatchRule.order`."""
    return label if order == "text" else F.struct(batch_number(label), label)


def next_batch(current_batch: Column, is_held: Column) -> Column:
    """Return the batch number to launch, reusing the current one if it was held and never sent."""
    return F.when(is_held, current_batch).otherwise(current_batch + 1)


def format_outreach_tags(country: Column, region: Column, batch: Column) -> Column:
    """Build a company or contact tag string. A null region is skipped; an empty one is kept."""
    tags = F.concat_ws(
        ",", country, region, format_batch_label(batch), F.lit(SEND_EMAILS_TAG)
    )
    return F.when(country.isNotNull() & batch.isNotNull(), tags)


def case_tags(batch: Column) -> Column:
    """Build the tag string for a case."""
    return F.concat(F.lit(f"{CLIENT_APPROVED_TAG},"), format_batch_label(batch))


def output_name(prefix: str, country: Column, batch: Column, kind: str) -> Column:
    """Format an output name as `<prefix> - <country> - Batch <n> - <kind>`."""
    return F.concat_ws(
        " - ", F.lit(prefix), country, format_batch_label(batch), F.lit(kind)
    )


def format_export_file_name(base_name: Column, part: Column) -> Column:
    """Build a workbook file name. Parts after the first get the suffix ` (2)`, ` (3)` and so on."""
    suffix = F.when(part > 1, F.format_string(" (%d)", part)).otherwise("")
    return F.concat(base_name, suffix, F.lit(".xlsx"))
