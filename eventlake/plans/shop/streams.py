"""Streaming windowed shop metrics that stay correct regardless of how late events arrive.

A late event updates the result for its window. For append-only windows that are never updated, see
``watermarked``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg

from eventlake.plans.shop import metrics
from eventlake.sources.lake import Lake
from eventlake.sources.layout import hourly_layout
from eventlake.streaming.current import ChangelogTable, maintain_streaming_aggregate
from eventlake.streaming.restating import (
    Transform,
    merge_batch_summaries,
    make_summary_merger,
    read_summaries_for_periods,
    recompute_stale_periods,
    find_stale_periods,
)
from eventlake.streaming.runner import CATCH_UP, TriggerConfig, for_each_batch

# A sliding window that starts in one hourly partition can extend into the next.
SLIDING_REACH = 1

_merge_order_counts = make_summary_merger(
    ["at", "product_name", "category"], order_count=F.sum
)


def stream_revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the count and revenue of placed orders per minute and category."""
    lake = Lake(spark, data_dir, out_dir)
    orders = _placed_orders(lake, pace, "category", "amount")
    merge_totals = make_summary_merger(
        ["window_start", "category"], num_orders=F.sum, cents=F.sum
    )
    return _maintain_additive_aggregate(
        lake,
        "revenue_by_category",
        orders,
        metric=lambda batch_df: metrics.with_revenue(
            metrics.cents_by_category(batch_df)
        ),
        merge=lambda df: metrics.with_revenue(merge_totals(df)),
        pace=pace,
    ).drop("cents")


def stream_pageviews_by_category(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain page view counts per minute and category."""
    lake = Lake(spark, data_dir, out_dir)
    views = lake.stream("pageviews", **pace.options).select("event_time", "category")
    merge = make_summary_merger(["window_start", "category"], view_count=F.sum)
    return _maintain_additive_aggregate(
        lake, "pageviews_by_category", views, metrics.pageviews_by_category, merge, pace
    )


def stream_cart_add_remove(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the added and removed quantities per product and five-minute window."""
    lake = Lake(spark, data_dir, out_dir)
    cart_events = lake.stream("cart_events", **pace.options)
    cart_events = cart_events.select("event_time", "product_name", "action", "quantity")
    merge = make_summary_merger(
        ["window_start", "product_name"], added=F.sum, removed=F.sum
    )
    return _maintain_additive_aggregate(
        lake, "cart_add_remove", cart_events, metrics.cart_add_remove, merge, pace
    )


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the top five products by order count for each five-minute sliding window."""
    lake = Lake(spark, data_dir, out_dir)
    return _maintain_derived_report(
        lake,
        "trending_products",
        _placed_orders(lake, pace, "product_name", "category"),
        summarize=metrics.orders_per_step,
        merge=_merge_order_counts,
        report=lambda summaries: metrics.trending_products(
            metrics.sliding_order_counts(summaries)
        ),
        reach=SLIDING_REACH,
        pace=pace,
    )


def stream_unique_buyers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the exact distinct buyer count and the revenue per hour."""
    lake = Lake(spark, data_dir, out_dir)
    hourly_buyers = metrics.running_unique_buyers(
        _placed_orders(lake, pace, "user_id", "amount")
    )
    return maintain_streaming_aggregate(
        ChangelogTable(lake, "shop/unique_buyers", ["window_start"]),
        hourly_buyers,
        pace,
    )


def stream_approx_buyers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Estimate distinct buyers over the trailing hour at each minute from per-minute HLL sketches."""
    lake = Lake(spark, data_dir, out_dir)
    return _maintain_derived_report(
        lake,
        "approx_buyers",
        _placed_orders(lake, pace, "user_id"),
        summarize=metrics.buyer_sketches,
        merge=make_summary_merger(["at"], num_orders=F.sum, buyers=hll_union_agg),
        report=metrics.approx_buyers,
        reach=SLIDING_REACH,
        pace=pace,
    )


def stream_cumulative_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each category's cumulative revenue per minute, resetting at the start of each hour."""
    lake = Lake(spark, data_dir, out_dir)
    return _maintain_derived_report(
        lake,
        "cumulative_revenue",
        _placed_orders(lake, pace, "category", "amount"),
        summarize=metrics.revenue_per_step,
        merge=make_summary_merger(["at", "category"], cents=F.sum),
        report=metrics.cumulative_revenue,
        pace=pace,
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the five highest product order counts across all five-minute sliding windows."""
    lake = Lake(spark, data_dir, out_dir)
    summary_table = lake.table("state/top_products", hourly_layout("at"))
    result_table = lake.table("shop/top_products")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summaries(
            summary_table,
            metrics.orders_per_step(batch_df),
            _merge_order_counts,
            batch_id,
        )
        stale_hours = find_stale_periods(result_table, summary_table, SLIDING_REACH)
        is_stale = hourly_layout("window_start").holds(stale_hours)
        candidates = metrics.sliding_order_counts(
            read_summaries_for_periods(stale_hours, summary_table, SLIDING_REACH)
        ).filter(is_stale)
        # Counts never decrease, so a window in an unchanged hour can only rank if it already does.
        if result_table.exists:
            candidates = candidates.unionByName(result_table.read().filter(~is_stale))
        result_table.overwrite(
            metrics.top_products(candidates), summaries=summary_table.version.number
        )

    orders = _placed_orders(lake, pace, "product_name", "category")
    for_each_batch(orders, process_batch, lake.checkpoint("top_products"), pace)
    return result_table.read().drop("window_start")


def _placed_orders(lake: Lake, pace: TriggerConfig, *columns: str) -> DataFrame:
    """Stream placed orders with their event time, status and the given columns.

    Filters and projections are only pushed down to the scan if applied before ``foreachBatch``.
    """
    orders = metrics.placed(lake.stream("shop_orders", **pace.options))
    return orders.select("event_time", "status", *columns)


def _maintain_additive_aggregate(
    lake: Lake,
    name: str,
    events: DataFrame,
    metric: Transform,
    merge: Transform,
    pace: TriggerConfig,
) -> DataFrame:
    """Maintain an additive aggregate by merging each micro-batch into the result table."""
    result_table = lake.table(f"shop/{name}", hourly_layout("window_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summaries(result_table, metric(batch_df), merge, batch_id)

    for_each_batch(events, process_batch, lake.checkpoint(name), pace)
    return result_table.read()


def _maintain_derived_report(
    lake: Lake,
    name: str,
    events: DataFrame,
    *,
    summarize: Transform,
    merge: Transform,
    report: Transform,
    pace: TriggerConfig,
    reach: int = 0,
) -> DataFrame:
    """Maintain a report derived from mergeable summaries, recomputing only its stale partitions."""
    summary_table = lake.table(f"state/{name}", hourly_layout("at"))
    result_table = lake.table(f"shop/{name}", hourly_layout("window_start"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summaries(summary_table, summarize(batch_df), merge, batch_id)
        recompute_stale_periods(result_table, summary_table, report, reach)

    for_each_batch(events, process_batch, lake.checkpoint(name), pace)
    return result_table.read()
