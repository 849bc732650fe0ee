"""Explicit schemas for all input tables. Schemas are never inferred from the data."""

from collections.abc import Container, Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from batchwright.errors import InputError

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CRM_SCHEMAS = {
    "tags": columns(id=LONG, name=TEXT, tag_category_id=INT, deleted_at=TIMESTAMP),
    "model_tags": columns(
        model_type=TEXT,
        model_id=LONG,
        tag_id=LONG,
        deleted_at=TIMESTAMP,
        created_at=TIMESTAMP,
        synced_at=TIMESTAMP,
    ),
    "entities": columns(id=LONG, deleted_at=TIMESTAMP, created_at=TIMESTAMP),
    "campaigns": columns(id=LONG, name=TEXT, deleted_at=TIMESTAMP),
    "campaign_targets": columns(campaign_id=LONG, entity_id=LONG, deleted_at=TIMESTAMP),
    "cases": columns(
        id=LONG,
        case_id=TEXT,
        entity_id=LONG,
        deleted_at=TIMESTAMP,
        created_at=TIMESTAMP,
    ),
    "contacts": columns(
        id=LONG, parent_entity_id=LONG, deleted_at=TIMESTAMP, created_at=TIMESTAMP
    ),
}

SCHEMAS = {
    **CRM_SCHEMAS,
    "approvals": columns(
        case_id=TEXT,
        machines_approved_for_engagement=TEXT,
        approved_machines_quantity=LONG,
        all_time_machines=LONG,
        received_at=TIMESTAMP,
    ),
    "approval_files": columns(
        file_name=TEXT, received_at=TIMESTAMP, content=BinaryType()
    ),
    "export_requests": columns(
        request_id=LONG, country=TEXT, batch=LONG, case_ids=ArrayType(TEXT)
    ),
    "countries": columns(
        country_no=LONG,
        country=TEXT,
        manager_name=TEXT,
        manager_email=TEXT,
        manager_phone=TEXT,
    ),
    "holds": columns(country_no=LONG),
}

# Creation and ingestion timestamps. No export reads these, so a table may omit them.
OPTIONAL_COLUMNS = ("created_at", "synced_at", "received_at")


def resolve_schema(
    table: str,
    actual_columns: Iterable[str],
    optional: Container[str] = OPTIONAL_COLUMNS,
) -> StructType:
    """Return the declared schema of `table`, restricted to `actual_columns`.

    Raises:
        InputError: a column that is not `optional` is missing.
    """
    present = {name.lower() for name in actual_columns}
    missing = [
        name
        for name in SCHEMAS[table].names
        if not (name in present or name in optional)
    ]
    if missing:
        raise InputError(f"table {table} lacks the columns {', '.join(missing)}")
    return StructType([column for column in SCHEMAS[table] if column.name in present])
