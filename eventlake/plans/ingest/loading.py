"""Idempotent loading of valid records into Bronze and rejected ones into dead-letter queues."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import DataType

from eventlake.operators.snapshots import earliest
from eventlake.session import run_concurrently, materialize, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.logs import AppendOnlyLog
from eventlake.sources.schemas import (
    EVENT_TABLES,
    LONG,
    RECORD_KEY,
    TEXT,
    TIMESTAMP,
    get_load_schema,
    struct,
)

# The Bronze tables for each entity. Each event is stored in only one of the two event tables.
ENTITY_TABLES = {
    "leads": ("leads_raw",),
    "activities": EVENT_TABLES,
    "campaigns": ("campaigns_raw",),
    "programs": ("programs_raw",),
}

# The ``record_no`` used for callbacks and for files that are rejected as a whole.
WHOLE_PAYLOAD_RECORD_NO = 0

# A fully rejected export file also keeps its entity and file name so that it can be replayed.
DEAD_LETTER_SCHEMA = struct(
    payload_id=LONG,
    record_no=LONG,
    received_at=TIMESTAMP,
    reason=TEXT,
    payload=TEXT,
    signature=TEXT,
    entity=TEXT,
    file_name=TEXT,
)


def get_source_columns(entity: str) -> dict[str, DataType]:
    """Return the names and types of the source columns expected for an entity."""
    schema = get_load_schema(ENTITY_TABLES[entity][0])
    return {
        field.name: field.dataType for field in schema if not field.name.startswith("_")
    }


def append_records(
    lake: Lake,
    records: DataFrame,
    entities: Sequence[str],
    get_entity_columns: Callable[[str], list[Column]],
) -> None:
    """Append the earliest record per entity and key, skipping keys that already exist in Bronze.

    ``records`` must have ``entity``, ``activity_type``, the record key, ``received_at``,
    ``payload_id``, ``record_no`` and ``_source_path``. ``get_entity_columns`` returns the source
    columns to select for an entity. Late-arriving events are appended with no cutoff. The call is
    idempotent: a retry after a failure appends only the missing records.
    """
    days = daily_layout("event_timestamp").touched_by(records)
    if not days:
        return
    entity_by_table = {
        table: entity for entity in entities for table in ENTITY_TABLES[entity]
    }
    tables = {name: lake.bronze_table(name) for name in entity_by_table}
    existing_keys = union_all(
        table.keys_near(records, days).withColumn("entity", lit(entity_by_table[name]))
        for name, table in tables.items()
    )
    dedup_key = ["entity", *RECORD_KEY]
    # Existing keys sort first, so one aggregation deduplicates within the batch and against Bronze.
    matched_keys = existing_keys.join(records.select(dedup_key), dedup_key, "left_semi")
    candidates = union_all([records, matched_keys]).withColumn(
        "_is_new", col("payload_id").isNotNull()
    )
    deduplicated = earliest(
        candidates, dedup_key, ["_is_new", "received_at", "payload_id", "record_no"]
    )
    new_records = materialize(
        deduplicated.filter("_is_new").withColumn("_table", _bronze_table_name()),
        "records",
    )
    loaded_at = datetime.now(timezone.utc)

    def append_to_table(name: str) -> None:
        rows = new_records.filter(col("_table") == name).select(
            *get_entity_columns(entity_by_table[name]),
            "_source_path",
            col("payload_id").alias("_payload_id"),
            col("record_no").alias("_record_no"),
        )
        tables[name].append(rows, loaded_at)

    target_tables = new_records.select("_table").distinct().collect()
    run_concurrently(
        lake.spark, [partial(append_to_table, name) for (name,) in target_tables]
    )


def read_appended_rows(lake: Lake, entities: Sequence[str], *columns: str) -> DataFrame:
    """Read key, lineage and ``columns`` of all appended rows, plus ``entity`` and ``bronze_table``."""
    return union_all(
        lake.bronze_table(name)
        .appended()
        .select(
            lit(entity).alias("entity"),
            *RECORD_KEY,
            lit(name).alias("bronze_table"),
            "_payload_id",
            "_record_no",
            *columns,
        )
        for entity in entities
        for name in ENTITY_TABLES[entity]
    )


def dead_letters(lake: Lake, queue: str) -> AppendOnlyLog:
    key = ["payload_id", "record_no"]
    return lake.log(
        f"dead_letters/{queue}", DEAD_LETTER_SCHEMA, key, daily_layout("received_at")
    )


def write_dead_letters(lake: Lake, queue: str, validated_df: DataFrame) -> None:
    """Write rows with a rejection ``reason`` to a dead-letter queue, keeping the raw payload."""
    defaults = {
        "record_no": lit(WHOLE_PAYLOAD_RECORD_NO),
        "entity": lit(None),
        "file_name": lit(None),
    }
    missing_columns = {
        name: value.cast(DEAD_LETTER_SCHEMA[name].dataType)
        for name, value in defaults.items()
        if name not in validated_df.columns
    }
    rejected_df = (
        validated_df.dropna(subset="reason")
        .withColumns(missing_columns)
        .select(DEAD_LETTER_SCHEMA.names)
    )
    dead_letters(lake, queue).append_new(rejected_df)


def _bronze_table_name() -> Column:
    is_email = (col("entity") == "activities") & col("activity_type").startswith(
        "email_"
    )
    return when(is_email, "email_events_raw").otherwise(concat("entity", lit("_raw")))
