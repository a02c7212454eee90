"""Append-only shop metrics that are emitted once, when their window closes, and never updated.

A window closes when the stream has seen an event five seconds past its end. Spark then emits it
and evicts its state, so events that arrive after that may be dropped. Use these jobs when a
consumer cannot handle updates. Windows that are still open at the end of the input stay in the
checkpoint until more events arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when, window, window_time

from eventlake.functions.times import MINUTE, to_interval_string, to_micros
from eventlake.operators.intervals import interval_join
from eventlake.plans.shop import metrics
from eventlake.plans.shop.metrics import (
    CONVERSION_WINDOW,
    SESSION_GAP,
    USER_PRODUCT_KEY,
    STREAM_SALT_BUCKETS,
)
from eventlake.session import create_empty_df
from eventlake.sources.files import FileSystem
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import TIMESTAMP
from eventlake.streaming.runner import (
    ALLOWED_LATENESS,
    CATCH_UP,
    TriggerConfig,
    await_all,
    use_state_partitions,
    start_parquet_sink,
    write_each_result,
)

# Spark's initial watermark is the epoch, so every earlier event would count as late. The jobs shift
# event times forward by whole days, enough to cover year 1, and shift their results back.
_EVENT_TIME_OFFSET = timedelta(days=720_000)

# The columns that the metrics filter on.
_FILTER_COLUMNS = ("status", "action", "page_type", "user_id", "product_id")


def closed_revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the order count and revenue per category when each one-minute window closes."""
    lake = Lake(spark, data_dir, out_dir)
    orders = _read_watermarked_stream(lake, "shop_orders", pace)
    return _append_closed_windows(
        lake, "revenue_by_category", metrics.revenue_by_category(orders), pace
    )


def closed_pageviews_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    views: DataFrame | None = None,
    finish: bool = False,
) -> DataFrame:
    """Append the page view count per category when each one-minute window closes.

    ``views`` is an optional stream to read instead of the stored page views. ``finish`` marks the
    end of the input: windows that are still open are flushed too, and the job cannot be
    resumed.
    """
    lake = Lake(spark, data_dir, out_dir)
    name = "pageviews_by_category"
    flushed_table = lake.table(f"closed/last_{name}")
    if flushed_table.exists and not finish:
        raise ValueError(
            "This stream was finished; start it again in another output folder"
        )
    views = (
        _read_watermarked_stream(lake, "pageviews", pace)
        if views is None
        else with_watermark(_ahead(views))
    )
    counts = metrics.pageviews_by_category(views)
    if not flushed_table.exists:
        _append_closed_windows(lake, name, counts, pace)
        if finish:
            flushed_table.overwrite(_read_open_window_state(lake, name, counts))
    closed_windows = _read_closed_windows(lake, name, counts)
    return closed_windows.union(flushed_table.read()) if finish else closed_windows


def closed_cart_add_remove(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the added and removed quantities per product when a five-minute window closes."""
    lake = Lake(spark, data_dir, out_dir)
    cart_events = _read_watermarked_stream(lake, "cart_events", pace)
    return _append_closed_windows(
        lake, "cart_add_remove", metrics.cart_add_remove(cart_events), pace
    )


def closed_unique_buyers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the exact distinct buyer count and the revenue when each hourly window closes."""
    lake = Lake(spark, data_dir, out_dir)
    buyer_spend = metrics.spend_per_buyer(
        _read_watermarked_stream(lake, "shop_orders", pace)
    )
    return _append_closed_windows(
        lake, "unique_buyers", metrics.unique_buyers(buyer_spend), pace
    )


def closed_cumulative_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append each category's revenue since the top of the hour whenever a minute closes."""
    lake = Lake(spark, data_dir, out_dir)
    step_revenue = metrics.revenue_per_step(
        _read_watermarked_stream(lake, "shop_orders", pace)
    )
    return _append_closed_windows(
        lake, "cumulative_revenue", metrics.cumulative_revenue(step_revenue), pace
    )


def closed_trending_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append the five most ordered products of each sliding five-minute window when it closes."""
    lake = Lake(spark, data_dir, out_dir)
    step_counts = metrics.orders_per_step(
        _read_watermarked_stream(lake, "shop_orders", pace)
    )
    table = lake.table("closed/trending_products")

    # Streams do not support ranking, but all rows of a window are emitted in the same micro-batch.
    def append_top_products(batch_df: DataFrame, **bookmarks) -> None:
        table.append(
            _remove_time_offset(metrics.trending_products(batch_df)), **bookmarks
        )

    counts = metrics.sliding_order_counts(step_counts)
    checkpoint = lake.checkpoint("closed/trending")
    write_each_result(counts, "append", table, append_top_products, checkpoint, pace)
    return table.read()


def closed_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append each browsing session after five minutes of inactivity."""
    lake = Lake(spark, data_dir, out_dir)
    views = _read_watermarked_stream(lake, "pageviews", pace).filter(
        col("user_id").isNotNull()
    )
    session_window = F.session_window("event_time", to_interval_string(SESSION_GAP))
    counts = views.groupBy("user_id", session_window).count()
    sessions = counts.select(
        "user_id",
        col("session_window.start").alias("session_start"),
        col("session_window.end").alias("session_end"),
        col("count").alias("n_events"),
    )
    return _append_closed_windows(lake, "user_sessions", sessions, pace)


def closed_cart_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Join cart adds to orders within ten minutes, and append each match once both have arrived."""
    lake = Lake(spark, data_dir, out_dir)
    cart_adds = metrics.filter_cart_adds(
        _read_watermarked_stream(lake, "cart_events", pace)
    )
    conversions = metrics.join_adds_to_orders(
        cart_adds,
        _read_watermarked_stream(lake, "shop_orders", pace),
        spread=STREAM_SALT_BUCKETS,
    )
    return _append_closed_windows(
        lake, "cart_conversion", conversions.select(*USER_PRODUCT_KEY, "amount"), pace
    )


def closed_views_without_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Append an alert for each product view with no order in its conversion window.

    The alert is emitted at most a minute after that window ends. Stream-stream anti joins are not
    supported, but an outer join emits unmatched views when their state expires. Orders are
    pre-aggregated to the first and last of each minute, so a view matches at most eleven rows
    however active the user is. Duplicate views produce one alert.
    """
    lake = Lake(spark, data_dir, out_dir)
    views = metrics.filter_product_views(
        _read_watermarked_stream(lake, "pageviews", pace)
    )
    views = views.select(*USER_PRODUCT_KEY, "category", "event_time").dropDuplicates()
    event_micros = unix_micros("event_time")
    orders_by_minute = (
        _read_watermarked_stream(lake, "shop_orders", pace)
        .groupBy(window("event_time", to_interval_string(MINUTE)), *USER_PRODUCT_KEY)
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .select(
            *USER_PRODUCT_KEY,
            window_time("window").alias("event_time"),
            "first",
            "last",
        )
    )
    joined = interval_join(
        views,
        orders_by_minute,
        USER_PRODUCT_KEY,
        "event_time",
        within=CONVERSION_WINDOW + MINUTE,
        how="left_outer",
        condition=(col("last") >= event_micros)
        & (col("first") <= event_micros + to_micros(CONVERSION_WINDOW)),
        spread=STREAM_SALT_BUCKETS,
    )
    alerts = joined.filter(col("followed_at").isNull()).select(views.columns)
    return _append_closed_windows(lake, "views_without_order", alerts, pace)


def create_stream_views(lake: Lake, pace: TriggerConfig = CATCH_UP) -> None:
    """Register the three watermarked streams as temp views named after their tables."""
    for table_name in ("shop_orders", "cart_events", "pageviews"):
        with_watermark(lake.stream(table_name, **pace.options)).createOrReplaceTempView(
            table_name
        )


def with_watermark(
    events: DataFrame, filter_columns: Sequence[str] = _FILTER_COLUMNS
) -> DataFrame:
    """Add a watermark that every event advances, including those filtered out downstream.

    Catalyst pushes filters below the watermark, so a run of cancelled orders would keep all
    windows open. Making ``filter_columns`` depend on the event time blocks that pushdown.
    """
    has_event_time = col("event_time").isNotNull()
    guarded_columns = {
        name: when(has_event_time, col(name))
        for name in filter_columns
        if name in events.columns
    }
    return events.withWatermark(
        "event_time", to_interval_string(ALLOWED_LATENESS)
    ).withColumns(guarded_columns)


def _read_watermarked_stream(
    lake: Lake, table_name: str, pace: TriggerConfig
) -> DataFrame:
    return with_watermark(_ahead(lake.stream(table_name, **pace.options)))


def _ahead(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", col("event_time") + lit(_EVENT_TIME_OFFSET))


def _remove_time_offset(result: DataFrame) -> DataFrame:
    timestamp_columns = [
        field.name for field in result.schema if field.dataType == TIMESTAMP
    ]
    return result.withColumns(
        {name: col(name) - lit(_EVENT_TIME_OFFSET) for name in timestamp_columns}
    )


def _append_closed_windows(
    lake: Lake, name: str, result: DataFrame, pace: TriggerConfig
) -> DataFrame:
    output_path = lake.path(f"closed/{name}")
    checkpoint = lake.checkpoint(f"closed/{name}")
    with use_state_partitions(lake.spark):
        query = start_parquet_sink(
            _remove_time_offset(result), output_path, checkpoint, pace
        )
    await_all([query])
    return _read_closed_windows(lake, name, result)


def _read_closed_windows(lake: Lake, name: str, result: DataFrame) -> DataFrame:
    return lake.spark.read.schema(result.schema).parquet(lake.path(f"closed/{name}"))


def _read_open_window_state(lake: Lake, name: str, counts: DataFrame) -> DataFrame:
    """Read the counts per window and category from the state store of a stopped query."""
    checkpoint = lake.checkpoint(f"closed/{name}")
    if not FileSystem(lake.spark, checkpoint).names(f"{checkpoint}/commits"):
        return create_empty_df(lake.spark, counts.schema)
    state = lake.spark.read.format("statestore").load(checkpoint)
    return _remove_time_offset(
        state.select("key.window.start", "key.category", "value.count").toDF(
            *counts.columns
        )
    )
