"""Publish per-minute results to topics and upsert them into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from eventlake.functions.money import to_cents
from eventlake.functions.times import MINUTE, floor_timestamp
from eventlake.operators.snapshots import newest
from eventlake.plans.shop import metrics
from eventlake.session import union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.sources.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, struct
from eventlake.sources.tables import Table
from eventlake.streaming.destinations import StreamSink, to_json_messages
from eventlake.streaming.restating import merge_batch_summaries, make_summary_merger
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_batch,
    is_batch_applied,
)

REVENUE_TOPIC = "results.revenue"
VIEWS_TOPIC = "results.views"
RESULT_KEY = ("topic", "window_start", "category")

# ``revision`` increases with every update to a key, so consumers can deduplicate resent messages.
MESSAGE_SCHEMA = struct(
    topic=TEXT,
    window_start=TIMESTAMP,
    category=TEXT,
    n_events=LONG,
    total_revenue=DOUBLE,
    revision=LONG,
)


def publish_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    extra_sinks: Sequence[StreamSink] = (),
) -> DataFrame:
    """Upsert revenue and views per minute and category, and publish a message for every change.

    Messages are written to one directory per topic and to ``extra_sinks``, for example Kafka.
    Returns the latest message for each key, which matches the contents of the keyed table.
    """
    lake = Lake(spark, data_dir, out_dir)
    results_table = lake.table("shop/minute_results", hourly_layout("window_start"))
    topic_tables = {
        name: lake.table(f"topics/{name}") for name in (REVENUE_TOPIC, VIEWS_TOPIC)
    }
    merge_totals = make_summary_merger(
        RESULT_KEY, n_events=F.sum, cents=F.sum, revision=F.max
    )

    def merge_results(df: DataFrame) -> DataFrame:
        return metrics.with_revenue(merge_totals(df))

    def publish_changes(name: str, topic_table: Table, batch_id: int) -> None:
        changed_hours = results_table.changed_since(topic_table.bookmark("results", 0))
        is_changed = (col("topic") == name) & (col("revision") == batch_id)
        changed_df = (
            results_table.read(changed_hours)
            .filter(is_changed)
            .select(MESSAGE_SCHEMA.names)
        )
        messages = to_json_messages(changed_df, RESULT_KEY, "topic")
        for sink in extra_sinks:
            sink.send(messages)
        topic_table.append(
            messages, batch=batch_id, results=results_table.version.number
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("revision", lit(batch_id).cast(LONG))
        merge_batch_summaries(
            results_table, merge_results(versioned_df), merge_results, batch_id
        )
        for name, topic_table in topic_tables.items():
            if not is_batch_applied(topic_table, batch_id):
                publish_changes(name, topic_table, batch_id)

    orders = metrics.placed(lake.stream("shop_orders", **pace.options))
    views = lake.stream("pageviews", **pace.options).withColumn(
        "amount", lit(None).cast(DOUBLE)
    )
    events = _to_result_rows(orders, REVENUE_TOPIC).unionByName(
        _to_result_rows(views, VIEWS_TOPIC)
    )
    for_each_batch(events, process_batch, lake.checkpoint("publish_results"), pace)
    return get_latest_messages(
        union_all(table.read() for table in topic_tables.values())
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and return the latest revision for each key."""
    decoded = messages.select(
        from_json("value", MESSAGE_SCHEMA).alias("result")
    ).select("result.*")
    return newest(decoded, RESULT_KEY, ["revision"]).drop("revision")


def _to_result_rows(events: DataFrame, topic: str) -> DataFrame:
    return events.filter(col("event_time").isNotNull()).select(
        lit(topic).alias("topic"),
        floor_timestamp("event_time", MINUTE).alias("window_start"),
        "category",
        lit(1).alias("n_events"),
        to_cents("amount").alias("cents"),
    )
