"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

# Deduplication key: rows of a Bronze table that match on these columns are duplicates.
RECORD_KEY = ("source_id", "event_timestamp")


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _shop_schema(**columns: DataType) -> StructType:
    return struct(**columns, event_time=TIMESTAMP, received_at=TIMESTAMP)


def _bronze_schema(**columns: DataType) -> StructType:
    return struct(
        source_id=LONG,
        event_timestamp=TIMESTAMP,
        **columns,
        _ingested_at=TIMESTAMP,
        _source_path=TEXT,
        _pipeline_version=TEXT,
    )


SCHEMAS = {
    "shop_orders": _shop_schema(
        order_id=TEXT,
        user_id=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        quantity=INT,
        amount=DOUBLE,
        status=TEXT,
    ),
    "cart_events": _shop_schema(
        event_id=TEXT,
        user_id=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        action=TEXT,
        quantity=INT,
    ),
    "pageviews": _shop_schema(
        view_id=TEXT, user_id=TEXT, product_id=TEXT, category=TEXT, page_type=TEXT
    ),
    "shop_messages": struct(
        message_id=LONG, topic=TEXT, received_at=TIMESTAMP, payload=TEXT
    ),
    "leads_raw": _bronze_schema(
        channel=TEXT,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        job_title=TEXT,
        company=TEXT,
        industry=TEXT,
        employees=INT,
        country=TEXT,
        territory=TEXT,
        lead_status=TEXT,
        notes=TEXT,
    ),
    "activities_raw": _bronze_schema(
        lead_id=LONG, activity_type=TEXT, campaign_id=LONG, score_delta=INT, detail=TEXT
    ),
    "email_events_raw": _bronze_schema(
        lead_id=LONG, activity_type=TEXT, campaign_id=LONG, variant=TEXT, detail=TEXT
    ),
    "campaigns_raw": _bronze_schema(
        program_id=LONG,
        campaign_name=TEXT,
        variants=ArrayType(TEXT),
        control_variant=TEXT,
    ),
    "programs_raw": _bronze_schema(program_name=TEXT, channel=TEXT),
    "data_dictionary": struct(field_name=TEXT, raw_value=TEXT, canonical_value=TEXT),
    "webhook_deliveries": struct(
        delivery_id=LONG, received_at=TIMESTAMP, body=TEXT, signature=TEXT
    ),
    "export_files": struct(
        file_id=LONG,
        entity=TEXT,
        file_name=TEXT,
        received_at=TIMESTAMP,
        content=TEXT,
        signature=TEXT,
    ),
    "mart_refreshes": struct(
        refresh_id=LONG, mart=TEXT, refreshed_at=TIMESTAMP, status=TEXT
    ),
}

EVENT_TABLES = ("activities_raw", "email_events_raw")

# Tables of raw, unparsed payloads. The first column of each is a unique ID.
PAYLOAD_TABLES = ("shop_messages", "webhook_deliveries", "export_files")

# Map column that captures schema drift: any number of undeclared source fields, keyed by name.
ADDED_FIELDS = "_added_fields"

# Extra columns on appended rows: the delivery or file ID, the position in it, and undeclared fields.
LINEAGE_SCHEMA = struct(
    _payload_id=LONG, _record_no=LONG, **{ADDED_FIELDS: MapType(TEXT, TEXT)}
)


def get_load_schema(table: str) -> StructType:
    """Return the schema that the loaders populate. Both event tables use the union of their fields."""
    tables = EVENT_TABLES if table in EVENT_TABLES else [table]
    return struct(
        **{field.name: field.dataType for name in tables for field in SCHEMAS[name]}
    )
