"""Batch reports on conversion and revenue over historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from eventlake.functions.money import from_cents, to_cents
from eventlake.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    to_micros,
    time_bucket_index,
)
from eventlake.operators.changelog import build_changelog
from eventlake.operators.intervals import flag_followed_by
from eventlake.operators.joins import null_safe_join
from eventlake.operators.ranking import top_k_per_group
from eventlake.plans.shop import metrics
from eventlake.plans.shop.metrics import CONVERSION_WINDOW, USER_PRODUCT_KEY
from eventlake.sources.lake import Lake


def cart_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cart adds ordered within ten minutes, per user and per product."""
    lake = Lake(spark, data_dir)
    cart_adds = flag_converted_adds(lake.read("cart_events"), lake.read("shop_orders"))
    counts = cart_adds.groupingSets(
        [["user_id"], ["product_id"]], *USER_PRODUCT_KEY
    ).agg(count("*").alias("n_adds"), count_if("converted").alias("n_converted"))
    return counts.select(
        when(col("user_id").isNull(), "product").otherwise("user").alias("grouped_by"),
        coalesce(*USER_PRODUCT_KEY).alias("group_id"),
        "n_adds",
        "n_converted",
        (col("n_converted") / col("n_adds")).alias("conversion_rate"),
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product views per hour and category, and those that led to a cart add and an order."""
    lake = Lake(spark, data_dir)
    views = metrics.filter_product_views(lake.read("pageviews")).filter(
        col("event_time").isNotNull()
    )
    cart_adds = flag_converted_adds(lake.read("cart_events"), lake.read("shop_orders"))
    flagged_views = _flag_within_conversion_window(
        views, cart_adds, carted=lit(True), ordered=col("converted")
    )
    return flagged_views.groupBy(
        floor_timestamp("event_time", HOUR).alias("window_start"), "category"
    ).agg(
        count("*").alias("n_views"),
        count_if("carted").alias("n_carted"),
        count_if("ordered").alias("n_ordered"),
    )


def traffic_vs_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views with placed orders for every category and minute that has views."""
    lake = Lake(spark, data_dir)
    views = metrics.pageviews_by_category(lake.read("pageviews"))
    orders = metrics.revenue_by_category(lake.read("shop_orders")).drop("total_revenue")
    joined_df = null_safe_join(views, orders, ["window_start", "category"], "left")
    conversion_rate = col("num_orders") / col("view_count")
    return joined_df.fillna({"num_orders": 0}).withColumn(
        "conversion_rate", conversion_rate
    )


def revenue_spikes(
    spark: SparkSession, data_dir: str, trailing: int = 10, factor: int = 2
) -> DataFrame:
    """Find minutes in which a category's revenue spikes or drops relative to its trailing mean.

    By default, this means over twice or under half the mean of the previous ten minutes. Minutes
    without orders count as zero. Each minute's revenue is exploded into the later minutes whose
    baseline includes it, so idle periods need no gap filling.
    """
    orders = metrics.placed(Lake(spark, data_dir).read("shop_orders"))
    orders = orders.select(
        "category", "amount", time_bucket_index("event_time", MINUTE).alias("minute")
    )
    orders = orders.dropna(subset="minute")
    bounds_expr = struct(F.min("minute").alias("first"), F.max("minute").alias("last"))
    bounds = orders.agg(bounds_expr).scalar()

    minute_revenue = orders.groupBy("category", "minute").agg(
        F.sum(to_cents("amount")).alias("cents")
    )
    exploded_df = minute_revenue.withColumn(
        "ahead", explode(sequence(lit(0), lit(trailing)))
    )
    is_current = col("ahead") == 0
    window_totals = exploded_df.groupBy(
        "category", (col("minute") + col("ahead")).alias("minute")
    ).agg(
        coalesce(F.sum(when(is_current, col("cents"))), lit(0)).alias("own"),
        F.sum(when(~is_current, col("cents"))).alias("before"),
    )

    current_cents = col("own")
    trailing_cents = col("before")
    is_spike = current_cents * trailing > trailing_cents * factor
    is_drop = current_cents * trailing * factor < trailing_cents
    in_range = col("minute").between(bounds["first"] + trailing, bounds["last"])
    return window_totals.filter(
        in_range & (trailing_cents > 0) & (is_spike | is_drop)
    ).select(
        timestamp_micros(col("minute") * to_micros(MINUTE)).alias("window_start"),
        "category",
        from_cents(current_cents).alias("revenue"),
        (trailing_cents / (100.0 * trailing)).alias("baseline"),
        when(is_spike, "spike").otherwise("drop").alias("direction"),
    )


def cart_remove_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's ratio of removed to added quantity, labeled with its latest name."""
    cart_events = Lake(spark, data_dir).read("cart_events")
    valid_events = cart_events.filter(
        col("action").isin("add", "remove") & col("product_id").isNotNull()
    )
    # Pre-aggregate by product name so the pass over the raw events stays a plain hash aggregate.
    totals_by_name = valid_events.groupBy("product_id", "product_name").agg(
        F.sum(metrics.quantity_for_action("add")).alias("added"),
        F.sum(metrics.quantity_for_action("remove")).alias("removed"),
        F.max(unix_micros("event_time")).alias("last_used"),
    )
    recency_key = struct(col("last_used").isNull(), -col("last_used"), "product_name")
    latest_name = min_by(
        "product_name", when(col("product_name").isNotNull(), recency_key)
    )
    product_totals = totals_by_name.groupBy("product_id").agg(
        latest_name.alias("product_name"),
        coalesce(F.sum("added"), lit(0)).alias("added"),
        coalesce(F.sum("removed"), lit(0)).alias("removed"),
    )
    return product_totals.withColumn("remove_ratio", try_divide("removed", "added"))


def result_changelog(
    spark: SparkSession, data_dir: str, since: str = "2025-03-14 20:00"
) -> DataFrame:
    """Diff each category's top five products before and after orders received from ``since`` on."""
    orders = metrics.placed(Lake(spark, data_dir).read("shop_orders"))
    key_cols = ["category", "product_id"]
    counts = (
        orders.dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(
            count_if(col("received_at") < timestamp_literal(since)).alias("before"),
            count("*").alias("after"),
        )
    )

    def get_top_products(count_col: str) -> DataFrame:
        order_counts = counts.filter(col(count_col) > 0).select(
            *key_cols, col(count_col).alias("order_count")
        )
        order_by = [desc("order_count"), asc("product_id")]
        return top_k_per_group(
            order_counts, ["category"], order_by, metrics.TOP_K
        ).drop("rank")

    return build_changelog(
        get_top_products("before"), get_top_products("after"), key_cols
    )


def flag_converted_adds(cart_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag cart adds that are followed by a placed order within the conversion window.

    Adds with a null user ID, product ID or event time are dropped.
    """
    cart_adds = (
        metrics.filter_cart_adds(cart_events)
        .select(*USER_PRODUCT_KEY, "event_time")
        .dropna()
    )
    return _flag_within_conversion_window(
        cart_adds, metrics.placed(orders), converted=lit(True)
    )


def _flag_within_conversion_window(
    events: DataFrame, next_events: DataFrame, **conditions: Column
) -> DataFrame:
    return flag_followed_by(
        events,
        next_events,
        USER_PRODUCT_KEY,
        "event_time",
        CONVERSION_WINDOW,
        **conditions,
    )
