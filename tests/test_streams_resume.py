"""Tests that streaming jobs match batch results across out-of-order input, restarts and crashes."""

from pathlib import Path

import pytest

from eventlake.jobs import get_all_jobs
from eventlake.streaming.runner import TriggerConfig
from tests.support import assert_matches_sql, expect_crash

JOBS = get_all_jobs()
ORDERS = "shop_orders"
CART = "cart_events"
VIEWS = "pageviews"

TABLE_STREAMS = [
    ("stream_revenue_by_category", "revenue_by_category", [ORDERS]),
    ("stream_pageviews_by_category", "pageviews_by_category", [VIEWS]),
    ("stream_cart_add_remove", "cart_add_remove", [CART]),
    ("stream_top_products", "top_products", [ORDERS]),
    ("stream_trending_products", "trending_products", [ORDERS]),
    ("stream_unique_buyers", "unique_buyers", [ORDERS]),
    ("stream_cumulative_revenue", "cumulative_revenue", [ORDERS]),
    ("stream_views_without_order", "views_without_order", [VIEWS, ORDERS]),
    ("stream_abandoned_carts", "abandoned_carts", [CART, ORDERS]),
    ("stream_lifetime_spend", "lifetime_spend", [ORDERS]),
    ("stream_topic_spend", "topic_spend", ["shop_messages"]),
    ("stream_user_sessions", "browsing_sessions", [VIEWS]),
    ("stream_spend_thresholds", "spend_thresholds", [ORDERS]),
    ("publish_results", "minute_results", [ORDERS, VIEWS]),
    ("stream_dedup_deliveries", "deduplicated_events", ["webhook_deliveries"]),
    (
        "stream_scoring_features",
        "scoring_features",
        ["activities_raw", "email_events_raw"],
    ),
]

FILE_STREAMS = [
    ("ingest_shop_topics", "decoded_messages", ["shop_messages"]),
    ("stream_live_orders", "order_feed", ["shop_messages"]),
    ("route_webhooks", "routed_callbacks", ["webhook_deliveries"]),
    ("land_raw_payloads", "landed_payloads", ["webhook_deliveries", "export_files"]),
]


@pytest.mark.parametrize(
    ("job", "name", "inputs"), TABLE_STREAMS, ids=[s[0] for s in TABLE_STREAMS]
)
def test_late_rows_are_counted_exactly_once_after_crash(
    spark, sample, tables, out, crash, job, name, inputs
):
    tables.add_share(sample, inputs, 0, of=2)
    JOBS[job](spark, tables.path, out, TriggerConfig(more_to_come=True))

    # Crash after the batch commits its first table, so the batch is replayed on restart.
    tables.add_share(sample, inputs, 1, of=2)
    crash(after=True)
    with expect_crash():
        JOBS[job](spark, tables.path, out)

    assert_matches_sql(JOBS[job](spark, tables.path, out), name, sample)


def test_late_rows_are_joined_exactly_once_when_batch_is_replayed(
    spark, sample, tables, out
):
    for split in range(2):
        tables.add_share(sample, [CART, ORDERS], split, of=2)
        JOBS["stream_cart_conversion"](spark, tables.path, out)

    # Delete the last batch's commit log entry to simulate a crash after it wrote the joined rows.
    commits_dir = Path(out, "checkpoints", "shop", "cart_conversion", "commits")
    for filename in ("1", ".1.crc"):
        (commits_dir / filename).unlink()
    result = JOBS["stream_cart_conversion"](spark, tables.path, out)
    assert (commits_dir / "1").exists()
    assert_matches_sql(result, "cart_conversion", sample)


@pytest.mark.parametrize(
    ("job", "name", "inputs"), FILE_STREAMS, ids=[s[0] for s in FILE_STREAMS]
)
def test_restart_appends_only_new_rows(spark, sample, tables, out, job, name, inputs):
    for split in range(2):
        tables.add_share(sample, inputs, split, of=2)
        result = JOBS[job](spark, tables.path, out)
    assert_matches_sql(result, name, sample)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("stream_trending_products", "trending_products"),
        ("stream_abandoned_carts", "abandoned_carts"),
        ("stream_lifetime_spend", "lifetime_spend"),
        ("stream_live_orders", "order_feed"),
        ("ingest_webhooks", "appended_callbacks"),
    ],
)
def test_stream_without_input_returns_empty_result(spark, tables, job, name):
    assert_matches_sql(JOBS[job](spark, tables.path), name, tables.path)
