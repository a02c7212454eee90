"""Stream-stream conversion and abandonment detection, exact for arbitrarily late events.

Events are buffered for matching in Spark's state store for about an hour, which bounds the state
size. Rows that arrive later are reconciled against the affected hourly partitions in storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventlake.operators.deadlines import Deadline
from eventlake.plans.shop import metrics
from eventlake.plans.shop.metrics import (
    CONVERSION_WINDOW,
    USER_PRODUCT_KEY,
    STREAM_SALT_BUCKETS,
)
from eventlake.sources.lake import Lake
from eventlake.streaming.alerts import maintain_active_alerts, log_alerts
from eventlake.streaming.pairs import IntervalJoinSpec, maintain_interval_join
from eventlake.streaming.runner import ALLOWED_LATENESS, CATCH_UP, TriggerConfig

ALERT_TOPIC = "topics/abandonment_alerts"

CART_DEADLINE = Deadline(
    USER_PRODUCT_KEY, "added_at", CONVERSION_WINDOW, ALLOWED_LATENESS
)
VIEW_DEADLINE = replace(CART_DEADLINE, time="viewed_at", details=["category"])


def stream_cart_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Join cart adds to orders for the same user and product within the next ten minutes.

    Each match is appended by the first micro-batch in which both sides have arrived.
    """
    return keep_conversions(Lake(spark, data_dir, out_dir), pace).select(
        *USER_PRODUCT_KEY, "amount"
    )


def stream_views_without_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Alert on product views not followed by an order of any status within ten minutes.

    An alert is inserted once both streams have passed the view's deadline, and is deleted if a
    matching order arrives late. Returns the alert table's distinct users, products and categories.
    """
    alerts = keep_unconverted_views(Lake(spark, data_dir, out_dir), pace)
    return alerts.select(*USER_PRODUCT_KEY, "category").distinct()


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Alert on cart adds not followed by a placed order or a removal within ten minutes."""
    lake = Lake(spark, data_dir, out_dir)
    action = col("action")
    is_add = (action == "add") & CART_DEADLINE.has_key()
    starts_timer_by_table = {
        "cart_events": when(is_add, True).when(action == "remove", False),
        "shop_orders": when(col("status") == "placed", False),
    }
    inputs = [
        _to_deadline_events(
            lake.stream(table, **pace.options), CART_DEADLINE, starts_timer
        )
        for table, starts_timer in starts_timer_by_table.items()
    ]
    alerts = maintain_active_alerts(
        lake, "shop/abandoned_carts", inputs, CART_DEADLINE, pace
    )
    abandoned_at = col("added_at") + lit(CONVERSION_WINDOW)
    return alerts.select(*CART_DEADLINE.event, abandoned_at.alias("abandoned_at"))


def send_abandonment_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Write an append-only changelog of abandoned product views for email and push systems.

    Timers run on ``received_at``, and both inputs must arrive in that order. A view's timer fires
    ten minutes and five seconds after its event time, or on arrival if that is later. If no
    matching order was received by then, the view is emitted as ``+I``. It is retracted with ``-D``
    if the order arrives afterwards, however late. Returns the stored messages.
    """
    lake = Lake(spark, data_dir, out_dir)
    inputs = _read_views_and_orders(lake, pace, "received_at")
    return log_alerts(
        lake, ALERT_TOPIC, inputs, VIEW_DEADLINE, pace, arrival="received_at"
    ).read()


def keep_conversions(lake: Lake, pace: TriggerConfig) -> DataFrame:
    """Maintain the interval join of cart adds and orders, with ``added_at`` and ``ordered_at``."""
    adds = metrics.filter_cart_adds(lake.stream("cart_events", **pace.options))
    orders = lake.stream("shop_orders", **pace.options)
    joined = maintain_interval_join(
        lake,
        "shop/cart_conversion",
        adds.select(*USER_PRODUCT_KEY, "event_time"),
        orders.select(*USER_PRODUCT_KEY, "event_time", "amount"),
        IntervalJoinSpec(
            USER_PRODUCT_KEY, "event_time", CONVERSION_WINDOW, STREAM_SALT_BUCKETS
        ),
        pace,
    )
    return joined.withColumnsRenamed(
        {"event_time": "added_at", "followed_at": "ordered_at"}
    )


def keep_unconverted_views(lake: Lake, pace: TriggerConfig) -> DataFrame:
    """Maintain the distinct product views whose conversion window expired without an order."""
    inputs = _read_views_and_orders(lake, pace)
    return maintain_active_alerts(
        lake, "shop/views_without_order", inputs, VIEW_DEADLINE, pace
    )


def _read_views_and_orders(
    lake: Lake, pace: TriggerConfig, *extra_cols: str
) -> list[DataFrame]:
    views, orders = (
        lake.stream(table, **pace.options) for table in ("pageviews", "shop_orders")
    )
    starts_timer = when(col("page_type") == "product", True)
    return [
        _to_deadline_events(
            views, VIEW_DEADLINE, starts_timer, "category", *extra_cols
        ),
        _to_deadline_events(orders, VIEW_DEADLINE, lit(False), *extra_cols),
    ]


def _to_deadline_events(
    events: DataFrame, deadline: Deadline, starts_timer: Column, *extra_cols: str
) -> DataFrame:
    event_time = col("event_time").alias(deadline.time)
    return events.select(
        *deadline.key, event_time, starts_timer.alias("waits"), *extra_cols
    )
