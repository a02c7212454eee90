"""Bulk ingestion: land export files and load their records into Bronze with schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    when,
)
from pyspark.sql.types import DataType

from eventlake.functions.text import quoted
from eventlake.operators.snapshots import earliest
from eventlake.plans.ingest import loading
from eventlake.plans.ingest.landing import land_exports, landing_zone
from eventlake.plans.ingest.loading import ENTITY_TABLES, WHOLE_PAYLOAD_RECORD_NO
from eventlake.plans.ingest.records import (
    INTEGER_COLUMNS,
    export_records,
    record_rejection_reason,
    undeclared_fields,
    parse_field,
)
from eventlake.plans.ingest.signing import EXPORT
from eventlake.session import cached, run_concurrently, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import ADDED_FIELDS, RECORD_KEY, TEXT
from eventlake.streaming.runner import CATCH_UP, for_each_batch

SCHEMA_ALERTS = "alerts/export_schema"

# Lead files may have text columns that share a name with other entities' integer columns.
LEAD_INTEGERS = {"employees": INTEGER_COLUMNS["employees"]}


def ingest_bulk_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the export files that arrived since the last run, and return the records in Bronze.

    Files with a bad signature and records that violate their schema are quarantined with a reason.
    """
    lake = Lake(spark, data_dir, out_dir)
    load_exports(lake)
    appended = loading.read_appended_rows(lake, list(ENTITY_TABLES))
    records = appended.withColumnsRenamed(
        {"_payload_id": "file_id", "_record_no": "record_no"}
    )
    return records.filter(col("record_no") != WHOLE_PAYLOAD_RECORD_NO)


def evolve_lead_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shown: Sequence[str] = ("email", "notes", "industry_code"),
) -> DataFrame:
    """Load lead exports, add new columns to the Bronze schema, and return the ``shown`` columns.

    New and removed columns raise an alert. Gold reads only the declared columns, so a new column
    must be approved before it appears there; see ``promote_reviewed_columns``.
    """
    lake = Lake(spark, data_dir, out_dir)
    load_lead_exports(lake)
    leads = lake.bronze_table("leads_raw", approved=shown)

    def select_output(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*RECORD_KEY, lit(is_new).alias("is_new"), *map(quoted, shown))

    loaded = leads.with_loads(leads.given.limit(0))
    return (
        select_output(leads.given, False)
        .distinct()
        .unionByName(select_output(loaded, True))
    )


def load_lead_exports(lake: Lake) -> None:
    load_exports(lake, ["leads"], LEAD_INTEGERS)


def load_exports(
    lake: Lake,
    entities: Sequence[str] = (),
    integer_columns: Mapping[str, DataType] = INTEGER_COLUMNS,
) -> None:
    """Land new files, then load unprocessed landed files, optionally filtered to ``entities``."""
    land_exports(lake, CATCH_UP, entities)
    files = landing_zone(lake, EXPORT).stream()
    if entities:
        files = files.filter(col("entity").isin(*entities))
    target_entities = list(entities or ENTITY_TABLES)

    def process_batch(batch: DataFrame, _: int) -> None:
        valid_df = batch.filter(col("reason").isNull()).drop(
            "reason", "payload", "signature"
        )
        with cached(batch):
            run_concurrently(
                lake.spark,
                [
                    lambda: _append_valid(lake, valid_df, target_entities),
                    lambda: loading.write_dead_letters(lake, "export_records", batch),
                ],
            )

    checkpoint = lake.checkpoint("-".join(["ingest_exports", *entities]))
    for_each_batch(
        _validate_records(files, integer_columns), process_batch, checkpoint, CATCH_UP
    )


def _validate_records(
    files: DataFrame, integer_columns: Mapping[str, DataType]
) -> DataFrame:
    """Split files into records with a rejection ``reason``. Only rejected ones keep the raw text."""
    source_path = concat_ws("#", "_file_path", "file_name").alias("_source_path")
    records = export_records(
        files.select("entity", "payload_id", "received_at", source_path, "payload")
    )
    is_known_entity = col("entity").isin(*ENTITY_TABLES)
    reason = when(is_known_entity, record_rejection_reason(integer_columns)).otherwise(
        "unknown_entity"
    )
    derived_columns = {
        "activity_type": parse_field("activity_type"),
        "payload": when(col("reason").isNotNull(), col("record")),
        "signature": lit(None).cast(TEXT),
    }
    return (
        records.withColumn("reason", reason).withColumns(derived_columns).drop("record")
    )


def _append_valid(lake: Lake, valid_df: DataFrame, entities: Sequence[str]) -> None:
    def get_entity_columns(entity: str) -> list[Column]:
        declared_columns = loading.get_source_columns(entity)
        typed_columns = [
            parse_field(name, data_type).alias(name)
            for name, data_type in declared_columns.items()
        ]
        return [*typed_columns, undeclared_fields(declared_columns).alias(ADDED_FIELDS)]

    _alert_on_changed_headers(lake, valid_df, entities)
    loading.append_records(lake, valid_df, entities, get_entity_columns)


def _alert_on_changed_headers(
    lake: Lake, records: DataFrame, entities: Sequence[str]
) -> None:
    """Record the first file that added or omitted each column. New columns are pending review."""
    declared_columns = lit(None)
    for entity in entities:
        columns = lit(list(loading.get_source_columns(entity)))
        declared_columns = when(col("entity") == entity, columns).otherwise(
            declared_columns
        )
    schema_diff = create_map(
        lit("new"),
        array_except("header", declared_columns),
        lit("removed"),
        array_except(declared_columns, "header"),
    )
    lineage_columns = ["received_at", "payload_id"]
    changes = (
        records.select("entity", "header", *lineage_columns)
        .distinct()
        .select(
            "entity", explode(schema_diff).alias("drift", "names"), *lineage_columns
        )
        .select(
            "entity", explode("names").alias("field_name"), "drift", *lineage_columns
        )
    )

    alerts = lake.table(SCHEMA_ALERTS)
    existing_alerts = [alerts.read()] if alerts.exists else []
    alerts.overwrite(
        earliest(
            union_all([changes, *existing_alerts]),
            ["entity", "field_name", "drift"],
            lineage_columns,
        )
    )
