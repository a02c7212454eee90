"""Batch jobs that compute the shop's core metrics from historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from eventlake.functions.money import from_cents, to_cents
from eventlake.functions.times import HOUR, floor_timestamp, timestamp_literal
from eventlake.operators.sessions import sessionize
from eventlake.plans.shop import metrics
from eventlake.plans.shop.metrics import USER_PRODUCT_KEY
from eventlake.session import union_all
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of placed orders per minute and category."""
    return metrics.revenue_by_category(Lake(spark, data_dir).read("shop_orders"))


def pageviews_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per minute and category."""
    return metrics.pageviews_by_category(Lake(spark, data_dir).read("pageviews"))


def cart_add_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantities added to and removed from carts per product in five-minute windows."""
    return metrics.cart_add_remove(Lake(spark, data_dir).read("cart_events"))


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed orders per product in five-minute windows that slide every minute."""
    orders = Lake(spark, data_dir).read("shop_orders")
    return metrics.sliding_order_counts(metrics.orders_per_step(orders))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most ordered products in each sliding five-minute window."""
    return metrics.trending_products(product_order_counts(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest product order counts across all sliding five-minute windows."""
    return metrics.top_products(product_order_counts(spark, data_dir)).drop(
        "window_start"
    )


def unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct buyer count and revenue per hour."""
    return metrics.unique_buyers(
        metrics.spend_per_buyer(Lake(spark, data_dir).read("shop_orders"))
    )


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's cumulative revenue at every minute, resetting each hour."""
    orders = Lake(spark, data_dir).read("shop_orders")
    return metrics.cumulative_revenue(metrics.revenue_per_step(orders))


def lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total spend of each user's placed orders."""
    return metrics.lifetime_spend(Lake(spark, data_dir).read("shop_orders"))


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cart adds to orders for the same user and product within the next ten minutes."""
    lake = Lake(spark, data_dir)
    adds = metrics.filter_cart_adds(lake.read("cart_events"))
    joined = metrics.join_adds_to_orders(adds, lake.read("shop_orders"))
    return joined.select(*USER_PRODUCT_KEY, "amount")


def views_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who viewed a product page and did not order that product within ten minutes."""
    lake = Lake(spark, data_dir)
    views = metrics.filter_product_views(lake.read("pageviews"))
    unconverted = metrics.find_unmatched_events(views, lake.read("shop_orders"))
    return unconverted.select(*USER_PRODUCT_KEY, "category").distinct()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across all three streams with a five-minute inactivity gap."""
    lake = Lake(spark, data_dir)
    events = union_streams(
        lake.read("pageviews"), lake.read("cart_events"), lake.read("shop_orders")
    )
    is_placed = col("status") == "placed"
    sessions = sessionize(
        events,
        "user_id",
        "event_time",
        metrics.SESSION_GAP,
        n_views=(col("stream_name") == "pageviews").cast("int"),
        n_cart_events=(col("stream_name") == "cart").cast("int"),
        n_orders=when(is_placed, 1).otherwise(0),
        revenue=coalesce(when(is_placed, to_cents("amount")), lit(0)),
    )
    return sessions.withColumn("revenue", from_cents(col("revenue")))


def backfill_shop_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_hour: str | None = None,
    last_hour: str | None = None,
) -> DataFrame:
    """Write views, cart quantities, orders and revenue per product, partitioned by date and hour.

    With ``first_hour`` or ``last_hour``, such as ``2025-03-14 19:00``, only events in that range
    are read and only its partitions are overwritten, including those that no longer have events.
    """
    lake = Lake(spark, data_dir, out_dir)
    cart = lake.read("cart_events").filter(col("action").isin("add", "remove"))
    events = union_streams(
        lake.read("pageviews"), cart, metrics.placed(lake.read("shop_orders"))
    )
    if first_hour:
        events = events.filter(
            col("event_time") >= floor_timestamp(timestamp_literal(first_hour), HOUR)
        )
    if last_hour:
        end = floor_timestamp(timestamp_literal(last_hour), HOUR) + lit(HOUR)
        events = events.filter(col("event_time") < end)

    table = lake.table("shop/hourly_products", hourly_layout("window_start"))
    first = table.layout.containing(first_hour) if first_hour else -math.inf
    last = table.layout.containing(last_hour) if last_hour else math.inf
    partitions = table.partitions() if table.exists else ()
    return table.replace(
        {hour for hour in partitions if first <= hour <= last}, hourly_products(events)
    ).read()


def hourly_products(events: DataFrame) -> DataFrame:
    """Aggregate the unioned streams per hour and product in one pass, avoiding joins."""
    timestamped = events.filter(col("event_time").isNotNull())
    grouped = timestamped.groupBy(
        floor_timestamp("event_time", HOUR).alias("window_start"), "product_id"
    )
    totals = grouped.agg(
        count_if(col("stream_name") == "pageviews").alias("view_count"),
        F.sum(metrics.quantity_for_action("add")).alias("added"),
        F.sum(metrics.quantity_for_action("remove")).alias("removed"),
        count_if(col("stream_name") == "orders").alias("num_orders"),
        from_cents(F.sum(to_cents("amount"))).alias("total_revenue"),
    )
    return totals.fillna(0, ["added", "removed", "total_revenue"])


def union_streams(views: DataFrame, cart: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the three streams, tagged by ``stream_name``. Spark prunes unused columns on read."""
    streams = {"pageviews": views, "cart": cart, "orders": orders}
    return union_all(
        df.withColumn("stream_name", lit(name)) for name, df in streams.items()
    )
