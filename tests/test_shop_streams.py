"""Tests for when shop streaming jobs emit, retract and drop results."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventlake.jobs import get_all_jobs
from eventlake.plans.shop import (
    conversions,
    customers,
    publishing,
    streams,
    thresholds,
    topics,
    watermarked,
)
from eventlake.plans.shop.history import lifetime_spend, revenue_by_category
from eventlake.sources.kafka import records_to_messages
from eventlake.sources.lake import Lake
from eventlake.streaming.destinations import StreamSink
from eventlake.streaming.runner import TriggerConfig, await_all, start_parquet_sink
from tests.support import at, cart, expect_crash, order, collect_sorted, view

ONGOING_TRIGGER = TriggerConfig(more_to_come=True)


def message(payload, topic="shop.orders") -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(
            {"event_time": "2025-03-14T19:05:00", "status": "placed"} | payload
        )
    return {"topic": topic, "payload": payload}


def test_messages_are_classified_by_first_matching_outcome(spark, tables):
    # The invalid payloads are intentional.
    cases = [
        (message("{", "shop.other"), "unknown_topic"),
        (message(None), "malformed"),
        (message(""), "malformed"),
        (message("[1]"), "malformed"),
        (message("{'a': 1}"), "malformed"),
        (message('{"event_time": "2025-03-14T19:05:00"} trailing'), "malformed"),
        (message('{"event_time": "2025-03-14T19:05:00"}, {}'), "malformed"),
        (message('{"event_time": "2025-03-14T19:05:00"}]'), "malformed"),
        (message({"quantity": "2", "event_time": None}), "bad_type"),
        (message({"quantity": 2.0}), "bad_type"),
        (message({"quantity": 2**31}), "bad_type"),
        (message({"amount": True}), "bad_type"),
        (message("{}"), "bad_time"),
        (message({"event_time": "2025-02-30T19:05:00"}), "bad_time"),
        (message({"event_time": "2025-03-14T24:00:00"}), "bad_time"),
        (message({"event_time": "2025-03-14T19:05:00.25"}), "bad_time"),
        (message({"event_time": "2025-03-14T19:05:00\n"}), "bad_time"),
        (message({"quantity": "ignored"}, "shop.pageviews"), "ok"),
        (message({"quantity": None, "amount": 3, "Amount": "x", "user_id": 7}), "ok"),
    ]
    tables.add("shop_messages", *[row for row, _ in cases])
    result = collect_sorted(
        topics.ingest_shop_topics(spark, tables.path),
        "message_id",
        "outcome",
        "user_id",
        "amount",
    )
    assert [row[1] for row in result] == [outcome for _, outcome in cases]
    assert result[-1][2:] == ("7", 3.0)


def test_typed_tables_feed_downstream_jobs_and_quarantine_keeps_payloads(
    spark, tables, out
):
    tables.add(
        "shop_messages",
        message({"amount": 2.5, "category": "Toys"}),
        message("cut sho"),
    )
    topics.ingest_shop_topics(spark, tables.path, out)
    assert collect_sorted(revenue_by_category(spark, f"{out}/shop")) == [
        (at("19:05"), "Toys", 1, 2.5)
    ]
    quarantine_df = spark.read.parquet(f"{out}/shop/quarantine.parquet")
    assert collect_sorted(quarantine_df, "payload", "reason") == [
        ("cut sho", "malformed")
    ]


def test_kafka_records_decode_like_stored_messages(spark):
    payload = message({"order_id": "o1"})["payload"].encode()
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records_df = spark.createDataFrame(
        [("shop.orders", partition, 5, at("19:06"), payload) for partition in (0, 1)],
        schema,
    )
    orders_df = topics.decode_topic(records_to_messages(records_df), topics.ORDERS)
    assert collect_sorted(orders_df, "order_id", "message_id") == [
        ("o1", 5),
        ("o1", 2**48 + 5),
    ]


def test_abandoned_cart_alert_waits_for_both_streams_and_is_retracted_by_late_order(
    spark, tables, out
):
    def run_and_collect_alerts():
        return collect_sorted(
            conversions.stream_abandoned_carts(
                spark, tables.path, out, ONGOING_TRIGGER
            ),
            "user_id",
        )

    tables.add(
        "cart_events",
        cart("10:55", "a"),
        cart("10:55", "b"),
        cart("12:00", "c", action="other"),
    )
    tables.add("shop_orders", order("11:05:05", "x"))
    assert run_and_collect_alerts() == []
    tables.add("shop_orders", order("12:00", "x", status="cancelled"))
    assert run_and_collect_alerts() == [("a",), ("b",)]
    tables.add("shop_orders", order("11:05", "a"))
    assert run_and_collect_alerts() == [("b",)]


def test_session_is_emitted_after_inactivity_and_late_view_merges_sessions(
    spark, tables, out
):
    def run_and_collect_sessions():
        result = customers.stream_user_sessions(
            spark, tables.path, out, ONGOING_TRIGGER
        )
        return collect_sorted(result, "session_start", "session_end", "n_events")

    tables.add("pageviews", view("10:54"), view("11:04"))
    assert run_and_collect_sessions() == [(at("10:54"), at("10:59"), 1)]
    tables.add("pageviews", view("10:59"), view("12:00", "someone else"))
    assert run_and_collect_sessions() == [(at("10:54"), at("11:09"), 3)]


def test_late_orders_update_and_retract_threshold_crossings(spark, tables, out):
    def run_and_collect_crossings():
        return collect_sorted(
            thresholds.stream_spend_thresholds(spark, tables.path, out)
        )

    tables.add(
        "shop_orders", order("09:00", amount=500.0), order("11:00", amount=600.0)
    )
    assert run_and_collect_crossings() == [
        ("u", 500, at("09:00"), 500.0),
        ("u", 1000, at("11:00"), 1100.0),
    ]
    tables.add("shop_orders", order("10:00", amount=-200.0))
    assert run_and_collect_crossings() == [("u", 500, at("09:00"), 500.0)]
    tables.add("shop_orders", order("12:00", amount=100.0))
    assert run_and_collect_crossings() == [
        ("u", 500, at("09:00"), 500.0),
        ("u", 1000, at("12:00"), 1000.0),
    ]
    tables.add("shop_orders", order("08:00", amount=700.0))
    assert run_and_collect_crossings() == [
        ("u", 500, at("08:00"), 700.0),
        ("u", 1000, at("09:00"), 1200.0),
    ]


def test_replaying_changelog_reproduces_current_totals(
    spark, sample, tables, out, crash
):
    for split in range(3):
        tables.add_share(sample, ["shop_orders"], split, of=3)
    crash(after=True)
    with expect_crash():
        customers.stream_spend_changelog(
            spark, tables.path, out, TriggerConfig(files_per_batch=1)
        )
    changelog_df = customers.stream_spend_changelog(
        spark, tables.path, out, TriggerConfig(files_per_batch=1)
    )

    state, ops = {}, set()
    for row in sorted(
        changelog_df.collect(), key=lambda row: (row.batch, row.op != "-U")
    ):
        totals = (row.lifetime_orders, row.lifetime_spend)
        ops.add(row.op)
        if row.op == "-U":
            assert state.pop(row.user_id) == totals
        else:
            assert state.setdefault(row.user_id, totals) is totals
    assert ops == {"+I", "-U", "+U"}
    assert state == {
        user: tuple(rest) for user, *rest in lifetime_spend(spark, sample).collect()
    }


def test_live_job_processes_new_files_until_stopped(spark, tables, out):
    def wait_for_revenue(expected: float) -> bool:
        for _ in range(120):
            table = Lake(spark, tables.path, out).table("shop/revenue_by_category")
            if table.exists and collect_sorted(table.read(), "total_revenue") == [
                (expected,)
            ]:
                return True
            time.sleep(0.5)
        return False

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            streams.stream_revenue_by_category, spark, tables.path, out, trigger
        )
        try:
            for total in (1.0, 2.0):
                tables.add("shop_orders", order("10:00", amount=1.0))
                assert wait_for_revenue(total)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(future.result(), "num_orders") == [(2,)]


def test_tables_and_streams_can_be_queried_in_sql(spark, tables, out):
    tables.add("pageviews", view("10:00"), view("10:00:30"), view("10:05"))
    lake = Lake(spark, tables.path, out)
    sql = "SELECT window.start, count(*) n FROM pageviews GROUP BY window(event_time, '1 minute')"
    lake.create_views()
    assert collect_sorted(spark.sql(sql)) == [(at("10:00"), 2), (at("10:05"), 1)]

    watermarked.create_stream_views(lake)
    await_all(
        [
            start_parquet_sink(
                spark.sql(sql),
                lake.path("own"),
                lake.checkpoint("own"),
                TriggerConfig(),
            )
        ]
    )
    assert collect_sorted(spark.read.parquet(lake.path("own"))) == [(at("10:00"), 2)]


def test_publishes_only_changed_results_and_matches_keyed_table(
    spark, tables, out, tmp_path
):
    special_category = ' "Café" '
    tables.add(
        "pageviews",
        view("10:00", category=special_category),
        view("10:00", category=None),
    )
    tables.add("pageviews", view("10:00", category=special_category))
    json_sink = StreamSink("json", {"path": str(tmp_path / "sent")})
    result = publishing.publish_results(
        spark, tables.path, out, TriggerConfig(files_per_batch=1), [json_sink]
    )

    assert collect_sorted(result, "category", "n_events") == [
        (None, 1),
        (special_category, 2),
    ]
    stored_df = Lake(spark, tables.path, out).table("shop/minute_results").read()
    assert collect_sorted(stored_df.drop("revision", "cents")) == collect_sorted(result)
    assert spark.read.json(str(tmp_path / "sent")).count() == 3


def test_lost_checkpoint_raises_instead_of_skipping_data(
    spark, tables, out, monkeypatch
):
    tables.add("shop_orders", order("10:00"))
    tables.add("shop_orders", order("10:01"))
    job = get_all_jobs()["stream_revenue_by_category"]
    job(spark, tables.path, out, TriggerConfig(files_per_batch=1))
    monkeypatch.setattr(
        Lake, "checkpoint", lambda lake, name: lake.path(f"elsewhere/{name}")
    )
    with pytest.raises(Exception, match="checkpoint was lost"):
        job(spark, tables.path, out)


def test_watermarked_join_matches_rows_from_previous_run(spark, tables, out):
    tables.add("cart_events", cart("10:05"), cart("10:09:59"), cart("10:04:59"))
    tables.add("shop_orders", order("10:06", "x"))
    assert (
        collect_sorted(watermarked.closed_cart_conversion(spark, tables.path, out))
        == []
    )
    tables.add("shop_orders", order("10:15", amount=9.0))
    assert (
        collect_sorted(watermarked.closed_cart_conversion(spark, tables.path, out))
        == [("u", "p", 9.0)] * 2
    )


def test_watermarked_alert_waits_for_orders_from_later_runs(spark, tables, out):
    def run_and_collect_alerts():
        return collect_sorted(
            watermarked.closed_views_without_order(spark, tables.path, out), "user_id"
        )

    tables.add(
        "pageviews", *[view("10:00:30", user) for user in "abb"], view("10:05", "c")
    )
    tables.add("shop_orders", order("10:05", "x"))
    assert run_and_collect_alerts() == []
    tables.add("pageviews", view("10:30", page_type="home"))
    later_orders = [order("10:10:30", "a"), order("10:10:31", "b"), order("10:30", "x")]
    tables.add("shop_orders", *later_orders)
    assert run_and_collect_alerts() == [("b",), ("c",)]


def test_window_closes_after_five_second_watermark_delay_and_drops_late_rows(
    spark, tables, out
):
    def run_and_collect_closed_windows():
        result = watermarked.closed_revenue_by_category(spark, tables.path, out)
        return collect_sorted(result, "window_start", "total_revenue")

    tables.add(
        "shop_orders", order("00:00:10", amount=1.0), order("00:01:04.999", amount=2.0)
    )
    assert run_and_collect_closed_windows() == []
    # Cancelled orders also advance the watermark.
    tables.add(
        "shop_orders",
        order("00:00:59.999", amount=4.0),
        order("00:01:05", status="cancelled"),
    )
    assert run_and_collect_closed_windows() == [(at("00:00"), 5.0)]
    tables.add("shop_orders", order("00:00:12", amount=8.0), order("00:05:00"))
    assert run_and_collect_closed_windows() == [(at("00:00"), 5.0), (at("00:01"), 2.0)]
