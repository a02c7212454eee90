"""Ingest the shop's raw JSON topics into typed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from eventlake.functions.json_fields import JsonField, with_json_object
from eventlake.functions.times import SHOP_TIME_PATTERN, parse_time
from eventlake.plans.shop import metrics
from eventlake.session import union_all
from eventlake.sources.files import FileSystem
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import DOUBLE, INT, SCHEMAS, TIMESTAMP
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    await_all,
    start_parquet_sink,
)


@dataclass(frozen=True)
class Topic:
    """A source topic, the table that defines its schema, and its record ID and event type fields."""

    name: str
    table: str
    id_field: str
    kind_field: str

    @property
    def fields(self) -> list[StructField]:
        return [field for field in SCHEMAS[self.table] if field.name != "received_at"]


ORDERS = Topic("shop.orders", "shop_orders", "order_id", "status")
CART = Topic("shop.cart", "cart_events", "event_id", "action")
PAGEVIEWS = Topic("shop.pageviews", "pageviews", "view_id", "page_type")
TOPICS = (ORDERS, CART, PAGEVIEWS)


def ingest_shop_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode each of the three topics into a typed table, and quarantine invalid messages.

    The tables are written to ``<out_dir>/shop``, which the other shop jobs can use as their input
    directory. Pass ``messages`` to read from another source, such as a Kafka stream, instead of the
    stored topics. Returns one row per message with its outcome.
    """
    lake = Lake(spark, data_dir, out_dir)
    if messages is None:
        messages = lake.stream("shop_messages", **pace.options)
    await_all(start_decoding(lake, pace, messages))
    outputs = _build_outputs(messages)

    def read_output(name: str) -> DataFrame:
        return spark.read.schema(outputs[name].schema).parquet(_folder(lake, name))

    outcome_dfs = [
        read_output("quarantine").select(
            "message_id", "topic", col("reason").alias("outcome")
        )
    ]
    for topic in TOPICS:
        column_renames = {topic.id_field: "record_id", topic.kind_field: "kind"}
        literal_cols = {"topic": lit(topic.name), "outcome": lit("ok")}
        outcome_dfs.append(
            read_output(topic.table)
            .withColumnsRenamed(column_renames)
            .withColumns(literal_cols)
        )
    return union_all(outcome_dfs).select(
        "message_id",
        "topic",
        "outcome",
        "record_id",
        "user_id",
        "product_id",
        "product_name",
        "category",
        "kind",
        "quantity",
        "amount",
        "event_time",
    )


def stream_live_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Append all valid orders from the orders topic, including cancelled ones, to the live feed."""
    lake = Lake(spark, data_dir, out_dir)
    if messages is None:
        messages = lake.stream("shop_messages", **pace.options)
    feed = metrics.order_feed(decode_topic(messages, ORDERS))
    output_path = lake.path("shop/live_orders")
    await_all(
        [start_parquet_sink(feed, output_path, lake.checkpoint("live_orders"), pace)]
    )
    return spark.read.schema(feed.schema).parquet(output_path)


def start_decoding(
    lake: Lake, pace: TriggerConfig, messages: DataFrame | None = None
) -> list[StreamingQuery]:
    """Start one streaming query per topic table and one for the quarantine table."""
    if messages is None:
        messages = lake.stream("shop_messages", **pace.options)
    queries = []
    for name, df in _build_outputs(messages).items():
        output_path = _folder(lake, name)
        FileSystem(lake.spark, output_path).make_folder(output_path)
        queries.append(
            start_parquet_sink(df, output_path, lake.checkpoint(f"topics/{name}"), pace)
        )
    return queries


def decode_topic(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse a topic's valid messages into its schema. Supports batch and streaming DataFrames."""
    parsed = _parse_payload(messages.filter(col("topic") == topic.name))
    field_cols = [
        _extract_field_value(field).alias(field.name) for field in topic.fields
    ]
    return parsed.filter(_decode_error_reason(topic).isNull()).select(
        *field_cols, "received_at", "message_id"
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return raw messages that fail to decode or have an unknown topic, with the rejection reason."""
    reason = lit("unknown_topic")
    for topic in TOPICS:
        reason = when(
            col("topic") == topic.name, _decode_error_reason(topic)
        ).otherwise(reason)
    return (
        _parse_payload(messages)
        .select(*messages.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def _build_outputs(messages: DataFrame) -> dict[str, DataFrame]:
    decoded = {topic.table: decode_topic(messages, topic) for topic in TOPICS}
    return decoded | {"quarantine": get_rejected_messages(messages)}


def _folder(lake: Lake, name: str) -> str:
    return lake.path(f"shop/{name}.parquet")


def _parse_payload(messages: DataFrame) -> DataFrame:
    return with_json_object(messages, "payload", into="_json")


def _extract_field_value(field: StructField) -> Column:
    json_field = JsonField(col("_json"), field.name)
    if field.dataType == INT:
        return json_field.integer("int")
    if field.dataType == DOUBLE:
        return json_field.number()
    if field.dataType == TIMESTAMP:
        return parse_time(json_field.text(), SHOP_TIME_PATTERN)
    return json_field.text()


def _decode_error_reason(topic: Topic) -> Column:
    """Return the reason a message of this topic fails to decode, or null if it is valid."""
    schema = StructType(topic.fields)
    reason = when(col("_json").isNull(), "malformed")
    for field in schema:
        if field.dataType in (INT, DOUBLE):
            has_value = JsonField(col("_json"), field.name).has_value()
            reason = reason.when(
                has_value & _extract_field_value(field).isNull(), "bad_type"
            )
    return reason.when(_extract_field_value(schema["event_time"]).isNull(), "bad_time")
