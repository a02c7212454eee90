"""Entry point for the end-to-end shop pipeline, from raw topics to streaming result tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from eventlake.functions.times import HOUR, floor_timestamp
from eventlake.operators.joins import null_safe_join
from eventlake.plans.shop import conversions, customers, metrics, streams
from eventlake.plans.shop.metrics import USER_PRODUCT_KEY
from eventlake.plans.shop.topics import TOPICS, start_decoding
from eventlake.session import union_all
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    await_all,
    run_streaming_jobs,
)

_RESULT_STREAMS = {
    "revenue": streams.stream_revenue_by_category,
    "views": streams.stream_pageviews_by_category,
    "quantities": streams.stream_cart_add_remove,
    "top_products": streams.stream_top_products,
    "buyers": streams.stream_unique_buyers,
    "cumulative_revenue": streams.stream_cumulative_revenue,
    "lifetime_spend": customers.stream_lifetime_spend,
}

_SUMMARY_METRICS = (
    "view_count",
    "added",
    "removed",
    "num_orders",
    "unique_buyers",
    "total_revenue",
    "conversions",
    "unconverted_views",
)


def run_shop_analytics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Decode the topics, maintain all result tables and return an hourly summary.

    With a trigger interval, the decoding and result queries run concurrently. ``messages``
    overrides the stored topics, for example with a Kafka stream. The summary has a row for every
    hour with a decoded message.
    """
    raw_lake = Lake(spark, data_dir, out_dir)
    decoded_lake = Lake(spark, raw_lake.path("shop"), raw_lake.out_dir)
    jobs = {
        **{
            name: partial(job, spark, decoded_lake.data_dir, raw_lake.out_dir, trigger)
            for name, job in _RESULT_STREAMS.items()
        },
        "pairs": partial(conversions.keep_conversions, decoded_lake, trigger),
        "alerts": partial(conversions.keep_unconverted_views, decoded_lake, trigger),
    }
    decode_queries = start_decoding(raw_lake, trigger, messages)
    if trigger.interval is None:
        await_all(decode_queries)
    results = run_streaming_jobs(spark, list(jobs.values()), fed_by=decode_queries)
    return _build_hourly_summary(decoded_lake, dict(zip(jobs, results)))


def _build_hourly_summary(
    decoded_lake: Lake, results: dict[str, DataFrame]
) -> DataFrame:
    def bucket_by_hour(
        df: DataFrame, time_col: str, *metric_cols: Column | str
    ) -> DataFrame:
        return df.select(
            floor_timestamp(time_col, HOUR).alias("window_start"), *metric_cols
        )

    # Alerts are deduplicated, so semi-join the views against them to count duplicate views too.
    views = metrics.filter_product_views(decoded_lake.read("pageviews"))
    join_keys = [*USER_PRODUCT_KEY, "event_time"]
    alerts = (
        results["alerts"].withColumnRenamed("viewed_at", "event_time").select(join_keys)
    )
    unconverted = null_safe_join(views, alerts, join_keys, "left_semi")
    one = lit(1).cast("bigint")
    hourly_dfs = [
        *[
            bucket_by_hour(decoded_lake.read(topic.table), "event_time")
            for topic in TOPICS
        ],
        bucket_by_hour(results["views"], "window_start", "view_count"),
        bucket_by_hour(results["quantities"], "window_start", "added", "removed"),
        bucket_by_hour(results["revenue"], "window_start", "num_orders"),
        bucket_by_hour(
            results["buyers"], "window_start", "unique_buyers", "total_revenue"
        ),
        bucket_by_hour(results["pairs"], "added_at", one.alias("conversions")),
        bucket_by_hour(unconverted, "event_time", one.alias("unconverted_views")),
    ]
    grouped = union_all(hourly_dfs).groupBy("window_start")
    return grouped.agg(*[F.sum(name).alias(name) for name in _SUMMARY_METRICS]).fillna(
        0, list(_SUMMARY_METRICS)
    )
