"""Shop metric definitions shared by the batch and streaming jobs.

Windows are epoch-aligned, start-inclusive and end-exclusive, and exclude events with a null event
time. Strings are compared exactly, nulls form their own group, and duplicate rows are counted.

Overlapping windows are computed in two stages: events are pre-aggregated per step (a tumbling
window), and only those partial aggregates are expanded into the windows. The first stage's ``at``
column is the last instant of the step.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    window,
    window_time,
    xxhash64,
)

from eventlake.functions.money import from_cents, sum_money, to_cents
from eventlake.functions.times import HOUR, MINUTE, to_interval_string, floor_timestamp
from eventlake.operators.intervals import flag_followed_by, interval_join
from eventlake.operators.ranking import top_k_per_group

FIVE_MINUTES = timedelta(minutes=5)
# Maximum delay (inclusive) between a view or cart add and an order that counts as its conversion.
CONVERSION_WINDOW = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=5)
TOP_K = 5

USER_PRODUCT_KEY = ("user_id", "product_id")

# Adaptive query execution cannot split skewed streaming state, so streaming join keys are salted.
STREAM_SALT_BUCKETS = 4

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14


def placed(orders: DataFrame) -> DataFrame:
    return orders.filter(col("status") == "placed")


def filter_cart_adds(cart: DataFrame) -> DataFrame:
    return cart.filter(col("action") == "add")


def filter_product_views(views: DataFrame) -> DataFrame:
    return views.filter(col("page_type") == "product")


def order_feed(orders: DataFrame) -> DataFrame:
    """Select the columns shown in the live order feed, for orders of any status."""
    return orders.select(
        "order_id", "user_id", "product_name", "amount", "status", "event_time"
    )


def revenue_by_category(orders: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Return the count and revenue of placed orders per window and category."""
    return with_revenue(cents_by_category(orders, size)).drop("cents")


def cents_by_category(orders: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """``revenue_by_category`` before rounding, so that the results of batches can be added."""
    grouped = placed(orders).groupBy(_window("event_time", size), "category")
    cents = F.sum(to_cents("amount")).alias("cents")
    return _with_window_start(grouped.agg(count("*").alias("num_orders"), cents))


def with_revenue(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_revenue", from_cents(col("cents")))


def pageviews_by_category(views: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Count views of any page type per window and category."""
    grouped = views.groupBy(_window("event_time", size), "category")
    return _with_window_start(grouped.agg(count("*").alias("view_count")))


def cart_add_remove(cart: DataFrame, size: timedelta = FIVE_MINUTES) -> DataFrame:
    """Sum the quantities added to and removed from carts per window and product name."""
    totals = cart.groupBy(_window("event_time", size), "product_name").agg(
        F.sum(quantity_for_action("add")).alias("added"),
        F.sum(quantity_for_action("remove")).alias("removed"),
    )
    return _with_window_start(totals)


def quantity_for_action(action: str) -> Column:
    return when(col("action") == action, col("quantity")).otherwise(0)


def orders_per_step(orders: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Pre-aggregate placed order counts per step and product for ``sliding_order_counts``."""
    grouped = placed(orders).groupBy(
        _window("event_time", step), "product_name", "category"
    )
    return _with_window_time(grouped.agg(count("*").alias("order_count")))


def sliding_order_counts(
    steps: DataFrame, size: timedelta = FIVE_MINUTES, slide: timedelta = MINUTE
) -> DataFrame:
    """Count placed orders per product in sliding windows of ``size``, starting every ``slide``."""
    grouped = steps.groupBy(_window("at", size, slide), "product_name", "category")
    return _with_window_start(grouped.agg(F.sum("order_count").alias("order_count")))


def trending_products(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most ordered products in each sliding window."""
    ranked = top_k_per_group(
        counts, ["window_start"], _top_products_ordering(), k, "product_rank"
    )
    return ranked.select(
        "window_start", "product_rank", "product_name", "category", "order_count"
    )


def top_products(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` counts across all sliding windows. A product can appear repeatedly."""
    return counts.orderBy(_top_products_ordering()).limit(k)


def spend_per_buyer(orders: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Pre-aggregate spend per buyer for ``unique_buyers``, spreading each window across tasks."""
    grouped = placed(orders).groupBy(_window("event_time", size), "user_id")
    return _with_window_time(grouped.agg(F.sum(to_cents("amount")).alias("cents")))


def unique_buyers(buyer_spend: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Return the exact distinct buyer count and the revenue per window."""
    totals = buyer_spend.groupBy(_window("at", size)).agg(
        count("user_id").alias("unique_buyers"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )
    return _with_window_start(totals)


def running_unique_buyers(orders: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Compute ``unique_buyers`` on a stream without a watermark by deduplicating per window."""
    timestamped = placed(orders).dropna(subset="event_time")
    timestamped = timestamped.withColumn(
        "window_start", floor_timestamp("event_time", size)
    )
    buyers = timestamped.select("window_start", "user_id").dropna().distinct()
    unioned = buyers.unionByName(
        timestamped.select("window_start", "amount"), allowMissingColumns=True
    )
    return unioned.groupBy("window_start").agg(
        count("user_id").alias("unique_buyers"),
        sum_money("amount").alias("total_revenue"),
    )


def buyer_sketches(orders: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Pre-aggregate buyers into one HyperLogLog sketch per step for ``approx_buyers``."""
    grouped = placed(orders).groupBy(_window("event_time", step))
    return _with_window_time(
        grouped.agg(count("*").alias("num_orders"), user_sketch().alias("buyers"))
    )


def approx_buyers(
    sketches: DataFrame, size: timedelta = HOUR, slide: timedelta = MINUTE
) -> DataFrame:
    """Return the placed order count and approximate distinct buyer count per sliding window."""
    totals = sketches.groupBy(_window("at", size, slide)).agg(
        F.sum("num_orders").alias("num_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return _with_window_start(totals)


def user_sketch() -> Column:
    """Aggregate non-null user IDs into an HLL sketch, hashing first so empty strings count too."""
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return hll_sketch_agg(user_hash, SKETCH_BITS)


def revenue_per_step(orders: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Pre-aggregate revenue per step and category for ``cumulative_revenue``."""
    grouped = placed(orders).groupBy(_window("event_time", step), "category")
    return _with_window_time(grouped.agg(F.sum(to_cents("amount")).alias("cents")))


def cumulative_revenue(
    steps: DataFrame, step: timedelta = MINUTE, period: timedelta = HOUR
) -> DataFrame:
    """Return each category's revenue since the start of the period, at the end of every step.

    Spark has no cumulative window, so this uses a period-length sliding window ending at every
    step. Also grouping by period limits each total to the rows since that period began.
    """
    if period % step:
        raise ValueError("The period must be a whole number of steps")
    with_period = steps.withColumn("window_start", floor_timestamp("at", period))
    totals = with_period.groupBy(
        _window("at", period, step), "window_start", "category"
    ).agg(from_cents(F.sum("cents")).alias("cumulative_revenue"))
    return totals.select(
        "window_start",
        col("window.end").alias("window_end"),
        "category",
        "cumulative_revenue",
    ).filter(col("window_end") <= col("window_start") + lit(period))


def lifetime_spend(orders: DataFrame) -> DataFrame:
    """Return each user's placed order count and spend, including orders with a null event time."""
    spend = sum_money("amount").alias("lifetime_spend")
    return (
        placed(orders)
        .groupBy("user_id")
        .agg(count("*").alias("lifetime_orders"), spend)
    )


def join_adds_to_orders(
    adds: DataFrame,
    orders: DataFrame,
    within: timedelta = CONVERSION_WINDOW,
    spread: int = 1,
) -> DataFrame:
    """Interval-join cart adds to subsequent orders of any status on user and product."""
    joined = interval_join(
        adds.select(*USER_PRODUCT_KEY, "event_time"),
        orders.select(*USER_PRODUCT_KEY, "event_time", "amount"),
        USER_PRODUCT_KEY,
        "event_time",
        within,
        spread=spread,
    )
    return joined.withColumnsRenamed(
        {"event_time": "added_at", "followed_at": "ordered_at"}
    )


def find_unmatched_events(
    events: DataFrame, follow_ups: DataFrame, within: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return timestamped events with no follow-up for the same user and product in the window."""
    timestamped = events.filter(col("event_time").isNotNull())
    flagged = flag_followed_by(
        timestamped,
        follow_ups,
        USER_PRODUCT_KEY,
        "event_time",
        within,
        settled=lit(True),
    )
    return flagged.filter(~col("settled")).drop("settled")


def _window(time_col: str, size: timedelta, slide: timedelta | None = None) -> Column:
    return window(time_col, to_interval_string(size), to_interval_string(slide or size))


def _with_window_start(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.select(
        col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )


def _with_window_time(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.select(
        window_time("window").alias("at"), *windowed_df.columns[1:]
    )


def _top_products_ordering() -> list[Column]:
    return [
        desc("order_count"),
        asc_nulls_last("product_name"),
        asc_nulls_last("category"),
    ]
