"""Volume, latency and audience metrics for the page view, cart and order streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    unix_micros,
    when,
)

from eventlake.functions.times import HOUR, floor_div, floor_timestamp, to_micros
from eventlake.operators.timelines import Timelines, running_max
from eventlake.plans.shop import metrics
from eventlake.plans.shop.history import union_streams
from eventlake.sources.lake import Lake
from eventlake.sources.layout import daily_layout
from eventlake.streaming.runner import ALLOWED_LATENESS

STREAM_NAMES = ("pageviews", "cart", "orders")
LATENCY_TARGET = timedelta(seconds=10)
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stream's event count and share of total traffic."""
    count_exprs = [
        count_if(col("stream_name") == name).alias(name) for name in STREAM_NAMES
    ]
    totals = _read_events(Lake(spark, data_dir)).agg(
        count("*").alias("n_all"), *count_exprs
    )
    stream_counts = totals.unpivot(
        "n_all", list(STREAM_NAMES), "stream_name", "n_events"
    )
    return stream_counts.select(
        "stream_name", "n_events", try_divide("n_events", "n_all").alias("share")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far events lag the maximum event time seen so far, per stream and arrival hour."""
    # Break arrival-time ties by descending event time, so older events count as out of order.
    order_cols = ["received_at", "newest_first"]
    events = _read_timestamped_events(Lake(spark, data_dir))
    events = events.withColumn("newest_first", -unix_micros("event_time"))
    timelines = Timelines(events, ["stream_name"], order_cols)
    # Rows with the same sort key cannot be split across slices, so pre-aggregate them into counts.
    event_counts = events.groupBy("stream_name", *order_cols).count()

    event_micros = -col("newest_first")
    lag_micros = col("newest") - event_micros

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return _group_by_received_hour(
        timelines.running(event_counts, newest=running_max(event_micros))
    ).agg(
        F.sum("count").alias("n_events"),
        count_where(lag_micros > 0).alias("n_out_of_order"),
        count_where(lag_micros > to_micros(ALLOWED_LATENESS)).alias("n_late"),
        floor_div(F.max(lag_micros), 1000).alias("max_lag_ms"),
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-arrival latency percentiles and count misses of the ten-second target."""
    latency_micros = unix_micros("received_at") - unix_micros("event_time")
    hourly_stats = _group_by_received_hour(
        _read_timestamped_events(Lake(spark, data_dir))
    ).agg(
        count("*").alias("n_events"),
        count_if(latency_micros >= to_micros(LATENCY_TARGET)).alias("n_over_target"),
        percentile_approx(
            floor_div(latency_micros, 1000), list(QUANTILES.values())
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return hourly_stats.withColumns(quantile_cols).drop("quantiles")


def approx_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store HLL sketches of viewers per category and hour, and roll up to category and shop level."""
    lake = Lake(spark, data_dir, out_dir)
    views = lake.read("pageviews").filter(col("event_time").isNotNull())
    sketches = views.groupBy(
        "category", floor_timestamp("event_time", HOUR).alias("window_start")
    ).agg(count("*").alias("view_count"), metrics.user_sketch().alias("viewers"))
    table = lake.table("shop/audience_sketches", daily_layout("window_start"))
    return roll_up_audience_sketches(table.overwrite(sketches).read())


def roll_up_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Compute views and approximate distinct viewers at each rollup level from the stored sketches."""
    audience_level = (
        when(grouping("category") == 1, "total")
        .when(grouping("window_start") == 1, "category")
        .otherwise("category_hour")
    )
    rollup_df = sketches.rollup("category", "window_start").agg(
        audience_level.alias("audience_level"),
        F.sum("view_count").alias("view_count"),
        hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
    )
    return rollup_df.select(
        "audience_level", "category", "window_start", "view_count", "approx_viewers"
    )


def _read_events(lake: Lake) -> DataFrame:
    return union_streams(
        lake.read("pageviews"), lake.read("cart_events"), lake.read("shop_orders")
    )


def _read_timestamped_events(lake: Lake) -> DataFrame:
    return _read_events(lake).filter(col("event_time").isNotNull())


def _group_by_received_hour(events: DataFrame) -> GroupedData:
    return events.groupBy(
        "stream_name", floor_timestamp("received_at", HOUR).alias("received_hour")
    )
