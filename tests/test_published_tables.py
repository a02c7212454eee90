"""Tests for tables published by streaming jobs, as seen by a plain Parquet reader."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from time import monotonic, sleep

from eventlake.plans.ingest.webhooks import stream_dedup_deliveries
from eventlake.plans.shop.customers import stream_lifetime_spend
from eventlake.plans.shop.segments import CUSTOMERS, stream_customer_segments
from eventlake.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    at,
    callback,
    expect_crash,
    order,
    read_published_rows,
    count_rows_per_file,
    count_rows_written,
)


def read_lifetime_totals(out: str) -> list[tuple]:
    return read_published_rows(
        f"{out}/shop/lifetime_spend", "user_id", "lifetime_orders"
    )


def test_batches_upsert_one_row_per_user_and_uncommitted_version_is_not_visible(
    spark, tables, out, crash
):
    for _ in range(3):
        tables.add("shop_orders", order("10:00", "a"), order("10:00", None))
    stream_lifetime_spend(spark, tables.path, out, TriggerConfig(files_per_batch=1))
    assert read_lifetime_totals(out) == [("a", 3), (None, 3)]

    tables.add("shop_orders", order("10:00", None))
    crash("output/shop/lifetime_spend")
    with expect_crash():
        stream_lifetime_spend(spark, tables.path, out)
    assert read_lifetime_totals(out) == [("a", 3), (None, 3)]
    stream_lifetime_spend(spark, tables.path, out)
    assert read_lifetime_totals(out) == [("a", 3), (None, 4)]


def test_running_stream_publishes_on_interval_without_new_batches(spark, tables, out):
    trigger = TriggerConfig(interval="1 second", publish_every=timedelta(seconds=2))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_lifetime_spend, spark, tables.path, out, trigger)
        try:
            for count in (1, 2):
                tables.add("shop_orders", order("10:00", "a"))
                deadline = monotonic() + 120
                while (
                    read_lifetime_totals(out) != [("a", count)]
                    and monotonic() < deadline
                ):
                    sleep(0.3)
                assert read_lifetime_totals(out) == [("a", count)] and not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_new_version_rewrites_only_changed_date_partitions(spark, tables, out):
    old_callbacks = [callback(n, occurredAt="2025-04-01T09:30:00Z") for n in range(50)]
    tables.add("webhook_deliveries", *old_callbacks, callback(1))
    stream_dedup_deliveries(spark, tables.path, out)
    table_path = f"{out}/validated/deduplicated_events"
    row_counts_before = count_rows_per_file(table_path)
    tables.add("webhook_deliveries", callback(1))
    stream_dedup_deliveries(spark, tables.path, out)
    assert count_rows_written(table_path, row_counts_before) == 1
    assert read_published_rows(table_path, "n_deliveries") == [(1,)] * 50 + [(2,)]


def test_customer_versions_are_published_as_stream_time_advances(
    spark, tables, out, crash
):
    def read_segments(version: int = -1) -> list[tuple]:
        return read_published_rows(
            f"{out}/{CUSTOMERS}", "version_no", "user_id", "segment", version=version
        )

    non_final_trigger = TriggerConfig(more_to_come=True)
    tables.add(
        "shop_orders", order("20:59:59.999", "a", amount=500.0), order("20:00", None)
    )
    assert (
        stream_customer_segments(spark, tables.path, out, non_final_trigger).count()
        == 0
    )
    assert read_segments() == []

    refund = order("18:00", "a", amount=-0.01, received_at=at("21:00"))
    null_time_order = order(None, "b", amount=None, received_at=at("23:00"))
    tables.add(
        "shop_orders",
        refund,
        null_time_order,
        order("2025-03-15 00:00", "c", status="cancelled"),
    )
    crash(f"output/{CUSTOMERS}", after=True)
    with expect_crash():
        stream_customer_segments(spark, tables.path, out, non_final_trigger)
    stream_customer_segments(spark, tables.path, out, non_final_trigger)
    assert read_segments(0) == [(1, "a", 500), (1, None, 0)]
    assert read_segments() == [(2, "a", 0), (2, "b", 0), (2, None, 0)]

    tables.add("shop_orders", *[order("2025-03-20 12:00", "b", amount=2500.0)] * 2)
    assert_matches_sql(
        stream_customer_segments(spark, tables.path, out), "segment_moves", tables.path
    )
    assert read_segments() == [(4, "a", 0), (4, "b", 5000), (4, None, 0)]


def test_empty_orders_produce_empty_versions(spark, tables):
    assert_matches_sql(
        stream_customer_segments(spark, tables.path), "segment_moves", tables.path
    )
