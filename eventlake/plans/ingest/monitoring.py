"""Health reports for the webhook and bulk export ingestion paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    bool_or,
    col,
    count,
    count_if,
    explode,
    json_object_keys,
    lit,
    to_date,
    when,
)

from eventlake.operators.joins import filter_new_keys
from eventlake.plans.ingest.callbacks import (
    CALLBACK_FIELDS,
    decode_callbacks,
    validate_callbacks,
    has_event_key,
    parse_callbacks,
)
from eventlake.plans.ingest.records import export_records, parse_field
from eventlake.plans.ingest.signing import (
    EXPORT,
    WEBHOOK,
    SigningKeys,
    to_callback_payloads,
    to_export_payloads,
    is_authentic,
    payload_rejection_reason,
)
from eventlake.session import create_literal_df, materialize, union_all
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import EVENT_TABLES, LONG, RECORD_KEY

MAX_BACKLOG = 10_000

DEAD_LETTER_REASONS = (
    (WEBHOOK, "no_payload"),
    (WEBHOOK, "bad_signature"),
    (WEBHOOK, "malformed"),
    (WEBHOOK, "bad_fields"),
    (EXPORT, "no_payload"),
    (EXPORT, "bad_signature"),
)


def dead_letter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per source and reason, with an alarm for any nonzero count."""
    lake = Lake(spark, data_dir)
    signing_key = SigningKeys.of(spark).current
    callbacks = validate_callbacks(
        to_callback_payloads(lake.read("webhook_deliveries")), signing_key
    )
    files = to_export_payloads(lake.read("export_files")).withColumn(
        "reason", payload_rejection_reason(signing_key)
    )
    return dead_letter_depths(union_all([callbacks, files]))


def dead_letter_depths(dead_letters: DataFrame) -> DataFrame:
    """Return the queue depth for every possible ``source`` and ``reason``, including zero counts."""
    grouped = dead_letters.groupBy("source", "reason")
    depths = grouped.agg(
        count("*").alias("depth"), F.min("received_at").alias("oldest_received_at")
    )
    all_reasons = create_literal_df(
        dead_letters.sparkSession, ["source", "reason"], DEAD_LETTER_REASONS
    )
    report = all_reasons.join(depths, ["source", "reason"], "left").fillna({"depth": 0})
    return report.withColumn("alarm", col("depth") > 0)


def schema_drift_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily schema drift alerts for unexpected and missing fields in callback bodies."""
    lake = Lake(spark, data_dir, out_dir)
    deliveries = to_callback_payloads(lake.read("webhook_deliveries"))
    bodies = parse_callbacks(deliveries).filter(col("_json").isNotNull())
    # Most bodies share a few field sets, so aggregate by field set before exploding.
    field_set_counts = bodies.groupBy(
        to_date("received_at").alias("received_date"),
        json_object_keys("payload").alias("names"),
    ).count()
    expected_fields = lit(list(CALLBACK_FIELDS))
    exploded = field_set_counts.withColumn(
        "field_name", explode(array_union("names", expected_fields))
    )
    has_field = array_contains("names", col("field_name"))
    field_counts = exploded.groupBy("received_date", "field_name").agg(
        F.sum(when(has_field, col("count")).otherwise(0)).alias("n_with_field"),
        F.sum("count").alias("n_listed"),
    )
    # Expected fields are added to every field set, so their n_listed is the day's total body count.
    n_bodies = F.max("n_listed").over(Window.partitionBy("received_date"))
    is_expected = col("field_name").isin(*CALLBACK_FIELDS)
    drift = when(~is_expected, "new").when(col("n_with_field") == 0, "removed")
    report = field_counts.select(
        "received_date",
        "field_name",
        drift.alias("drift"),
        "n_with_field",
        n_bodies.alias("n_bodies"),
    )
    return lake.publish("alerts/callback_schema", report.dropna(subset="drift"))


def union_ingest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union authenticated callback and activity export events into one schema, including retries."""
    lake = Lake(spark, data_dir)
    is_authenticated = is_authentic(SigningKeys.of(spark).current)
    callbacks = decode_callbacks(
        to_callback_payloads(lake.read("webhook_deliveries")).filter(is_authenticated)
    )
    files = to_export_payloads(lake.read("export_files"))
    files = files.filter((col("entity") == "activities") & is_authenticated)
    records = export_records(files).withColumns(
        {
            "lead_id": parse_field("lead_id", LONG),
            "activity_type": parse_field("activity_type"),
            "variant": parse_field("variant"),
        }
    )
    columns = [
        col("source").alias("ingest_path"),
        "payload_id",
        *RECORD_KEY,
        "lead_id",
        "activity_type",
        "variant",
    ]
    return (
        callbacks.select(columns)
        .unionByName(records.select(columns))
        .filter(has_event_key())
    )


def reconcile_ingest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day received through both paths, by webhook only, and by export only."""
    events = (
        union_ingest_paths(spark, data_dir)
        .groupBy(*RECORD_KEY)
        .agg(
            *[
                bool_or(col("ingest_path") == path).alias(path)
                for path in (WEBHOOK, EXPORT)
            ]
        )
    )
    in_webhook = col(WEBHOOK)
    in_export = col(EXPORT)
    return events.groupBy(to_date("event_timestamp").alias("event_date")).agg(
        count_if(in_webhook & in_export).alias("n_both"),
        count_if(~in_export).alias("n_webhook_only"),
        count_if(~in_webhook).alias("n_export_only"),
    )


def ingest_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_backlog: int = MAX_BACKLOG,
) -> DataFrame:
    """Count accepted events not yet in Bronze per topic, with an alert above ``max_backlog``."""
    lake = Lake(spark, data_dir, out_dir)
    existing_keys = union_all(
        lake.bronze(table).select(*RECORD_KEY) for table in EVENT_TABLES
    )
    payloads = to_callback_payloads(lake.read("webhook_deliveries"))
    decoded = decode_callbacks(
        payloads.filter(is_authentic(SigningKeys.of(spark).current))
    )
    accepted = decoded.filter(has_event_key() & col("topic").isNotNull())
    events = accepted.groupBy("topic", *RECORD_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    events = materialize(events, "accepted")

    pending_counts = (
        filter_new_keys(events, existing_keys, RECORD_KEY)
        .groupBy("topic")
        .agg(
            count("*").alias("n_pending"),
            F.min("received_at").alias("oldest_pending_at"),
        )
    )
    accepted_counts = events.groupBy("topic").agg(count("*").alias("n_accepted"))
    report = accepted_counts.join(pending_counts, "topic", "left").fillna(
        {"n_pending": 0}
    )
    return report.withColumn("alert", col("n_pending") > max_backlog)
