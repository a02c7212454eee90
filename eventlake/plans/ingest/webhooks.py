"""Webhook ingestion: validate, route, deduplicate, load into Bronze and replay dead letters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.functions.text import folder_name
from eventlake.operators.joins import skew_safe_lookup
from eventlake.plans.ingest import loading
from eventlake.plans.ingest.callbacks import (
    decode_callbacks,
    validate_callbacks,
    has_event_key,
)
from eventlake.plans.ingest.loading import WHOLE_PAYLOAD_RECORD_NO
from eventlake.plans.ingest.signing import WEBHOOK, SigningKeys, to_callback_payloads
from eventlake.session import cached, run_concurrently, union_all
from eventlake.sources.files import FileSystem
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.sources.schemas import (
    ADDED_FIELDS,
    EVENT_TABLES,
    LINEAGE_SCHEMA,
    RECORD_KEY,
)
from eventlake.streaming.current import ChangelogTable, maintain_streaming_aggregate
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    await_all,
    for_each_batch,
    start_parquet_sink,
)

TOPICS_FOLDER = "topics/marketing"
DEAD_LETTER_TOPIC = "dead_letter"


def validate_webhooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split deliveries into valid and rejected by payload, listing every invalid field."""
    lake = Lake(spark, data_dir, out_dir)
    deliveries = to_callback_payloads(lake.read("webhook_deliveries")).drop("source")
    is_valid = size("errors") == 0
    with cached(decode_callbacks(deliveries).drop("topic")) as decoded:
        rejected = decoded.filter(~is_valid).select(*deliveries.columns, "errors")
        tables = run_concurrently(
            spark,
            [
                lambda: lake.publish("validated/webhooks", decoded.filter(is_valid)),
                lambda: lake.publish("dead_letters/webhook_bodies", rejected),
            ],
        )
    return union_all(tables).select(
        col("payload_id").alias("delivery_id"), is_valid.alias("is_valid"), "errors"
    )


def route_webhooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Route authenticated callbacks by event type, and send the rest to the dead-letter topic."""
    lake = Lake(spark, data_dir, out_dir)
    routing_query, schema = _start_routing(lake, trigger)
    await_all([routing_query])
    routed = spark.read.schema(schema).parquet(lake.path(TOPICS_FOLDER))
    return routed.select("payload_id", "topic", "payload").toDF(
        "delivery_id", "topic", "message"
    )


def stream_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Deduplicate to one row per event, with its first delivery, delivery count and conflict flag.

    State is never evicted, so a retry is matched to its event no matter how late it arrives.
    Payload conflicts are detected by comparing the min and max digests, which keeps the state
    smaller than collecting a set of digests would.
    """
    lake = Lake(spark, data_dir, out_dir)
    digest = unhex(sha2("payload", 256))
    deliveries = decode_callbacks(_read_delivery_stream(lake, trigger)).filter(
        has_event_key()
    )
    delivery_stats = (
        deliveries.withColumn("digest", digest)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min(struct("received_at", "payload_id")).alias("first"),
            count("*").alias("n_deliveries"),
            (F.min("digest") != F.max("digest")).alias("has_conflict"),
        )
    )
    events = delivery_stats.select(
        *RECORD_KEY,
        col("first.payload_id").alias("first_delivery_id"),
        col("first.received_at").alias("first_received_at"),
        "n_deliveries",
        "has_conflict",
    )
    table_name = "validated/deduplicated_events"
    layout = daily_layout("event_timestamp")
    return maintain_streaming_aggregate(
        ChangelogTable(lake, table_name, RECORD_KEY, layout), events, trigger
    )


def ingest_webhooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Stream callbacks into the Bronze event tables and return the appended rows.

    With the ``LIVE`` trigger, the query keeps running and processes a micro-batch every 30 seconds.
    """
    lake = Lake(spark, data_dir, out_dir)
    load_callbacks(lake, trigger)
    output_columns = [
        "lead_id",
        "activity_type",
        "campaign_id",
        "variant",
        "score_delta",
    ]
    appended = loading.read_appended_rows(lake, ["activities"], *output_columns)
    return appended.filter(col("_record_no") == WHOLE_PAYLOAD_RECORD_NO).select(
        *RECORD_KEY,
        "bronze_table",
        col("_payload_id").alias("delivery_id"),
        *output_columns,
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revalidate and load dead letters, accepting the retired signing key and quoted integers.

    Returns the outcome for every dead letter. Those that still fail go to a separate table.
    """
    lake = Lake(spark, data_dir, out_dir)
    signing_keys = SigningKeys.of(spark)
    validated = validate_callbacks(
        to_callback_payloads(lake.read("webhook_deliveries")), signing_keys.current
    )
    with cached(validated.dropna(subset="reason")) as failed:
        loading.write_dead_letters(lake, WEBHOOK, failed)

    dlq = loading.dead_letters(lake, WEBHOOK)
    dead_letters = dlq.read().drop("reason").withColumn("_source_path", lit(dlq.path))
    with cached(
        validate_callbacks(
            dead_letters, signing_keys.current, signing_keys.retired, or_quoted=True
        )
    ) as replayed:
        append_callbacks(lake, replayed)
        unrecovered = replayed.dropna(subset="reason").select(
            loading.DEAD_LETTER_SCHEMA.names
        )
        lake.table("dead_letters/webhook_unrecovered").overwrite(unrecovered)
        return lake.publish(
            "dead_letters/webhook_replay", _get_replay_outcomes(lake, replayed)
        )


def load_callbacks(
    lake: Lake,
    trigger: TriggerConfig,
    on_batch_loaded: Callable[[], None] = lambda: None,
    needs_topic: bool = False,
) -> None:
    """Route deliveries to their topics, then append new events from the topics to Bronze.

    Each load consumes everything available in the topics, so in a catch-up run the retry that
    survives deduplication does not depend on the trigger settings. Invalid deliveries are
    dead-lettered. With ``needs_topic``, so are those whose empty event type maps to no topic.
    """

    def load_batch(batch: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark,
            [
                lambda: append_callbacks(lake, batch),
                lambda: loading.write_dead_letters(lake, WEBHOOK, batch),
            ],
        )
        on_batch_loaded()

    routing_query, schema = _start_routing(lake, trigger)
    if trigger.interval is None:
        await_all([routing_query])
    routed = lake.spark.readStream.schema(schema).parquet(lake.path(TOPICS_FOLDER))
    if needs_topic:
        unrouted_reason = when(col("topic") == DEAD_LETTER_TOPIC, "bad_fields")
        routed = routed.withColumn("reason", coalesce("reason", unrouted_reason))
    # In live mode, use a short trigger so routed batches load without waiting another full interval.
    load_trigger = TriggerConfig(interval=trigger.interval and "1 second")
    for_each_batch(
        routed,
        load_batch,
        lake.checkpoint("ingest_webhooks"),
        load_trigger,
        fed_by=[routing_query],
    )


def _start_routing(
    lake: Lake, trigger: TriggerConfig
) -> tuple[StreamingQuery, StructType]:
    """Start the routing query. Messages include the payload and decoded fields to avoid reparsing."""
    validated = validate_callbacks(
        _read_delivery_stream(lake, trigger), SigningKeys.of(lake.spark).current
    )
    topic = when(~col("reason").eqNullSafe("bad_signature"), col("topic"))
    messages = validated.withColumn("topic", coalesce(topic, lit(DEAD_LETTER_TOPIC)))
    messages = messages.drop("source", "errors").withColumn(
        "destination", folder_name(col("topic"))
    )
    topics_path = lake.path(TOPICS_FOLDER)
    checkpoint = lake.checkpoint("route_webhooks")
    FileSystem(lake.spark, topics_path).make_folder(topics_path)
    return (
        start_parquet_sink(messages, topics_path, checkpoint, trigger, ["destination"]),
        messages.schema,
    )


def _read_delivery_stream(lake: Lake, trigger: TriggerConfig) -> DataFrame:
    deliveries = lake.stream("webhook_deliveries", **trigger.options)
    return to_callback_payloads(
        deliveries.withColumn("_source_path", col("_metadata.file_path"))
    )


def append_callbacks(lake: Lake, judged: DataFrame) -> None:
    """Append events from the valid callbacks in ``judged``, skipping those already in Bronze."""
    source_columns = [col(name) for name in loading.get_source_columns("activities")]
    records = judged.filter(col("reason").isNull()).select(
        *source_columns,
        lit("activities").alias("entity"),
        "received_at",
        "payload_id",
        lit(WHOLE_PAYLOAD_RECORD_NO).cast("bigint").alias("record_no"),
        "_source_path",
    )
    null_added_fields = (
        lit(None).cast(LINEAGE_SCHEMA[ADDED_FIELDS].dataType).alias(ADDED_FIELDS)
    )
    loading.append_records(
        lake, records, ["activities"], lambda _: [*source_columns, null_added_fields]
    )


def _get_replay_outcomes(lake: Lake, replayed: DataFrame) -> DataFrame:
    """Flag whether each dead letter was recovered and its event was already in the input tables."""
    is_recovered = col("reason").isNull()
    events = replayed.select(
        col("payload_id").alias("delivery_id"),
        is_recovered.alias("recovered"),
        *[
            when(is_recovered, col(name)).alias(name)
            for name in (*RECORD_KEY, "lead_id")
        ],
    )
    input_keys = union_all(
        lake.read(table).select(*RECORD_KEY) for table in EVENT_TABLES
    )
    matched_keys = input_keys.join(events, list(RECORD_KEY), "left_semi").distinct()
    flagged = skew_safe_lookup(
        events, matched_keys.withColumn("_stored", lit(True)), RECORD_KEY
    )
    already_stored = when(col("recovered"), col("_stored").isNotNull())
    return flagged.select(*events.columns, already_stored.alias("already_stored"))
