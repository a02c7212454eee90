"""Tests for shop batch metrics: boundary conditions and accuracy of approximate aggregates."""

import math
from datetime import timedelta

import pytest

from eventlake.plans.shop import history, metrics, reports, streams, traffic
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import TriggerConfig
from tests.support import at, cart, query_expected_rows, order, collect_sorted, view


def test_revenue_windows_exclude_end_bound_and_cancelled_orders(spark, tables):
    tables.add(
        "shop_orders",
        order("00:00:59.999", amount=0.1),
        order("00:00:00", amount=0.2),
        order("00:01:00", amount=None),
        order("00:01:30", status="cancelled"),
        order("00:01:30", status="Placed"),
        order(None),
    )
    assert collect_sorted(history.revenue_by_category(spark, tables.path)) == [
        (at("00:00"), None, 2, 0.3),
        (at("00:01"), None, 1, None),
    ]


def test_revenue_is_exact_to_the_cent(spark, tables):
    amounts = [3899.97] * 3 + [79.99] * 3 + [259.98, 259.98, 129.99]
    tables.add(
        "shop_orders",
        *[order("22:12:30", amount=a, category="Electronics") for a in amounts],
    )
    assert collect_sorted(history.revenue_by_category(spark, tables.path)) == [
        (at("22:12"), "Electronics", 9, 12589.83)
    ]


def test_product_can_repeat_in_overall_top_n_but_not_within_a_window(spark, tables):
    tables.add("shop_orders", *[order("00:04:30", product_name=name) for name in "XXY"])
    assert (
        collect_sorted(history.top_products(spark, tables.path)) == [("X", None, 2)] * 5
    )
    assert collect_sorted(
        history.trending_products(spark, tables.path), "window_start", "product_name"
    ) == [(at(f"00:0{minute}"), name) for minute in range(5) for name in "XY"]


def test_cart_removal_without_add_reports_zero_added(spark, tables):
    tables.add(
        "cart_events",
        cart("00:00", action="remove", quantity=2, product_name="a"),
        cart("00:00", quantity=None, product_name="b"),
    )
    result = history.cart_add_remove(spark, tables.path)
    assert collect_sorted(result, "product_name", "added", "removed") == [
        ("a", 0, 2),
        ("b", None, 0),
    ]


def test_cumulative_revenue_fills_empty_steps_and_resets_each_period(spark, tables):
    amounts = {"00:00:10": 1.0, "00:00:20": 2.0, "00:03:10": 8.0}
    tables.add(
        "shop_orders", *[order(time, amount=amount) for time, amount in amounts.items()]
    )
    steps_df = metrics.revenue_per_step(Lake(spark, tables.path).read("shop_orders"))
    totals_df = metrics.cumulative_revenue(steps_df, period=timedelta(minutes=3))
    assert [
        total
        for _, total in collect_sorted(totals_df, "window_end", "cumulative_revenue")
    ] == [
        3,
        3,
        3,
        8,
        8,
        8,
    ]
    with pytest.raises(ValueError, match="whole number of steps"):
        metrics.cumulative_revenue(steps_df, period=timedelta(seconds=90))


def test_session_gap_boundary_is_inclusive(spark, tables):
    tables.add(
        "pageviews", view("00:00:00"), view("00:10:01"), view("00:00:00", user=None)
    )
    tables.add("shop_orders", order("00:05:00", status="cancelled"))
    result = history.user_sessions(spark, tables.path)
    assert collect_sorted(
        result, "session_start", "session_end", "n_views", "n_orders"
    ) == [
        (at("00:00:00"), at("00:10:00"), 1, 0),
        (at("00:10:01"), at("00:15:01"), 1, 0),
    ]


def test_cancelled_order_joins_to_cart_adds_but_is_not_a_conversion(spark, tables):
    tables.add("cart_events", cart("00:00"), cart("00:05"), cart("00:05", user=None))
    tables.add(
        "shop_orders", order("00:10", status="cancelled"), order("00:10", user=None)
    )
    assert (
        collect_sorted(history.cart_conversion(spark, tables.path))
        == [("u", "p", 1.0)] * 2
    )
    assert (
        collect_sorted(
            reports.cart_conversion_rate(spark, tables.path), "n_adds", "n_converted"
        )
        == [(2, 0)] * 2
    )


def test_conversion_window_bounds_are_inclusive(spark, tables):
    tables.add(
        "pageviews", *[view("00:03:00", user) for user in ("a", "b", "c", "d", None)]
    )
    order_times = {
        "a": "00:13:00",
        "b": "00:13:00.001",
        "c": "00:03:00",
        "d": "00:02:59.999",
        None: "00:04:00",
    }
    tables.add(
        "shop_orders", *[order(time, user) for user, time in order_times.items()]
    )
    assert collect_sorted(
        history.views_without_order(spark, tables.path), "user_id"
    ) == [
        (None,),
        ("b",),
        ("d",),
    ]


def test_revenue_spike_and_drop_thresholds_are_exclusive(spark, tables):
    last_amounts = {"twice": 2.0, "over": 2.01, "half": 0.5, "under": 0.49}
    baseline_orders = [
        order(f"00:0{minute}", category=name)
        for minute in range(10)
        for name in last_amounts
    ]
    tables.add(
        "shop_orders",
        *baseline_orders,
        *[order("00:10", category=c, amount=a) for c, a in last_amounts.items()],
    )
    assert collect_sorted(
        reports.revenue_spikes(spark, tables.path), "category", "baseline", "direction"
    ) == [
        ("over", 1.0, "spike"),
        ("under", 1.0, "drop"),
    ]


def test_late_event_lag_includes_events_with_same_arrival_time(spark, tables):
    arrival = {"received_at": at("01:00")}
    event_times = ("00:00:10", "00:00:05", "00:00:04.999", "00:00:04.999")
    tables.add("pageviews", *[view(time, **arrival) for time in event_times])
    assert collect_sorted(traffic.late_event_audit(spark, tables.path)) == [
        ("pageviews", at("01:00"), 4, 3, 2, 5001)
    ]


def test_event_mix_share_is_null_for_empty_streams(spark, tables):
    assert (
        collect_sorted(traffic.event_mix(spark, tables.path), "n_events", "share")
        == [(0, None)] * 3
    )


def test_backfill_overwrites_only_the_requested_hour_partition(spark, tables, out):
    tables.add("pageviews", view("10:30"), view("11:30"))
    original_files = set(
        history.backfill_shop_metrics(spark, tables.path, out).inputFiles()
    )
    tables.add("pageviews", view("10:31"), view("11:31"))

    hour = "2025-03-14 11:00"
    result = history.backfill_shop_metrics(
        spark, tables.path, out, first_hour=hour, last_hour=hour
    )
    assert collect_sorted(result, "window_start", "view_count") == [
        (at("10:00"), 1),
        (at("11:00"), 2),
    ]
    (unchanged_file,) = original_files & set(result.inputFiles())
    assert "/date=2025-03-14/hour=10/" in unchanged_file


def assert_estimates(result, exact_rows, estimate_col: str, exact_col: str):
    def index_by_other_columns(rows, value_col):
        return {
            tuple(str(v) for k, v in row.items() if k != value_col): row[value_col]
            for row in rows
        }

    estimates = index_by_other_columns(result.toArrow().to_pylist(), estimate_col)
    expected = index_by_other_columns(exact_rows, exact_col)
    assert estimates.keys() == expected.keys()
    assert all(
        abs(estimates[key] - n) <= max(0.05 * n, 2) for key, n in expected.items()
    )
    assert all(estimates[key] == 0 for key, n in expected.items() if n == 0)


def test_audience_estimates_are_within_five_percent(spark, tables):
    pageviews = [
        view(f"1{n % 3}:00", f"user {n % 40_000}", category="ab"[n % 2])
        for n in range(90_000)
    ]
    tables.add(
        "pageviews", *pageviews, view("10:00", None), view("10:00", "", category="")
    )
    result = traffic.approx_audience(spark, tables.path)
    assert_estimates(
        result,
        query_expected_rows("exact_audiences", tables.path),
        "approx_viewers",
        "viewers",
    )


def test_buyer_estimates_merge_across_batches(spark, larger_sample, tables):
    for split in range(2):
        tables.add_share(larger_sample, ["shop_orders"], split, of=2)
    result = streams.stream_approx_buyers(
        spark, tables.path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_estimates(
        result,
        query_expected_rows("sliding_buyers", tables.path),
        "approx_buyers",
        "buyers",
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, larger_sample):
    result = traffic.approx_delivery_latency(spark, larger_sample).toArrow().to_pylist()
    exact_delays = {
        (r["stream_name"], r["received_hour"]): r["delays_ms"]
        for r in query_expected_rows("delivery_delays", larger_sample)
    }
    assert len(result) == len(exact_delays)
    for row in result:
        delays = exact_delays[row["stream_name"], row["received_hour"]]
        assert (row["n_events"], row["n_over_target"]) == (
            len(delays),
            sum(d >= 10_000 for d in delays),
        )
        for name, quantile in traffic.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(delays)), len(delays))
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]
