"""Streaming jobs that maintain per-user lifetime spend and browsing sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlake.functions.money import from_cents, to_cents
from eventlake.operators.changelog import build_running_total_changelog
from eventlake.plans.shop import metrics
from eventlake.plans.shop.metrics import SESSION_GAP
from eventlake.plans.shop.topics import ORDERS, decode_topic
from eventlake.sources.lake import Lake
from eventlake.streaming.current import ChangelogTable, maintain_streaming_aggregate
from eventlake.streaming.runner import CATCH_UP, TriggerConfig, write_each_result
from eventlake.streaming.sessions import maintain_sessions


def stream_lifetime_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain one row per user with the count and total spend of all placed orders."""
    lake = Lake(spark, data_dir, out_dir)
    orders = lake.stream("shop_orders", **pace.options)
    return _maintain_lifetime_spend(lake, "lifetime_spend", orders, pace)


def stream_topic_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Maintain each user's lifetime totals directly from the raw order topic.

    Offsets and totals are checkpointed every micro-batch (every 30 seconds with the ``LIVE``
    trigger). A restart reads only uncommitted messages, and replaying a batch is idempotent.
    ``messages`` overrides the stored topics, for example with a Kafka stream.
    """
    lake = Lake(spark, data_dir, out_dir)
    if messages is None:
        messages = lake.stream("shop_messages", **pace.options)
    return _maintain_lifetime_spend(
        lake, "topic_spend", decode_topic(messages, ORDERS), pace
    )


def stream_spend_changelog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append each micro-batch's changes to the users' lifetime totals to a changelog.

    A new user emits ``+I``; an existing user emits ``-U`` with the old totals and ``+U`` with the
    new. This lets downstream aggregations, such as users per spend band, retract the old row.
    """
    lake = Lake(spark, data_dir, out_dir)
    orders = metrics.placed(lake.stream("shop_orders", **pace.options))
    spend = orders.withColumn("cents", to_cents("amount"))
    changes = build_running_total_changelog(spend, "user_id", "cents").select(
        "user_id",
        "op",
        col("n_rows").alias("lifetime_orders"),
        from_cents(col("total")).alias("lifetime_spend"),
    )
    changelog = lake.table("shop/spend_changelog")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint")), batch=batch_id
        )

    write_each_result(
        changes,
        "update",
        changelog,
        append_batch,
        lake.checkpoint("spend_changelog"),
        pace,
    )
    return changelog.read()


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Sessionize each user's page views, writing a session after five minutes of inactivity.

    A late-arriving view can still extend a session or merge two sessions.
    """
    lake = Lake(spark, data_dir, out_dir)
    views = lake.stream("pageviews", **pace.options)
    table_name = "shop/user_sessions"
    return maintain_sessions(
        lake, table_name, views, "user_id", "event_time", SESSION_GAP, pace
    )


def _maintain_lifetime_spend(
    lake: Lake, name: str, orders: DataFrame, pace: TriggerConfig
) -> DataFrame:
    spend_table = ChangelogTable(lake, f"shop/{name}", ["user_id"])
    return maintain_streaming_aggregate(
        spend_table, metrics.lifetime_spend(orders), pace
    )
