"""Tests that incremental writes scale with batch size and streams handle edge-case values."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from time import monotonic, sleep

import pytest

from eventlake.jobs import get_all_jobs
from eventlake.operators.intervals import interval_join
from eventlake.plans.shop import history, metrics, watermarked
from eventlake.sources.lake import Lake
from eventlake.sources.tables import Table
from eventlake.streaming.runner import TriggerConfig
from tests.support import (
    InputTables,
    assert_matches_sql,
    at,
    callback,
    cart,
    event,
    order,
    count_rows_per_file,
    collect_sorted,
    view,
)

JOBS = get_all_jobs()
START = at("18:00:00")


def shop_row_factory(make_row):
    return lambda n, time: make_row(time.isoformat(" "), user=f"u{n % 300}")


def delivered(n: int, time: datetime) -> dict:
    return callback(n, occurredAt=f"{time.isoformat()}Z")


def opened(n: int, time: datetime) -> dict:
    return event(n, time, "email_open", lead_id=n % 300)


@pytest.mark.parametrize(
    ("job", "table", "make"),
    [
        ("stream_user_sessions", "pageviews", shop_row_factory(view)),
        ("stream_views_without_order", "pageviews", shop_row_factory(view)),
        ("stream_abandoned_carts", "cart_events", shop_row_factory(cart)),
        ("stream_cart_conversion", "cart_events", shop_row_factory(cart)),
        ("stream_unique_buyers", "shop_orders", shop_row_factory(order)),
        ("stream_lifetime_spend", "shop_orders", shop_row_factory(order)),
        ("stream_spend_changelog", "shop_orders", shop_row_factory(order)),
        ("stream_dedup_deliveries", "webhook_deliveries", delivered),
        ("stream_scoring_features", "email_events_raw", opened),
    ],
)
def test_single_on_time_or_late_row_writes_one_or_two_rows(
    spark, tables, out, job, table, make
):
    tables.add(
        table, *[make(n, START + timedelta(seconds=10 * n)) for n in range(2000)]
    )
    JOBS[job](spark, tables.path, out)
    for row_id, offset_seconds in [(2000, 20_000), (2100, -1)]:
        existing_files = count_rows_per_file(out)
        tables.add(table, make(row_id, START + timedelta(seconds=offset_seconds)))
        JOBS[job](spark, tables.path, out)
        # Exclude versions published for external readers: publishing is not part of a batch and is tested separately.
        published_dirs = {
            versions_path.parent for versions_path in Path(out).rglob("_versions")
        }
        new_row_counts = {
            file: n
            for file, n in count_rows_per_file(out).items()
            if file not in existing_files
        }
        assert (
            1
            <= sum(
                n
                for file, n in new_row_counts.items()
                if published_dirs.isdisjoint(file.parents)
            )
            <= 2
        )


def test_late_order_replays_only_threshold_crossing_partitions(
    spark, tables, out, monkeypatch
):
    times = [(START + timedelta(minutes=30 * n)).isoformat(" ") for n in range(60)]
    tables.add("shop_orders", *[order(time, amount=100.0) for time in times])
    JOBS["stream_spend_thresholds"](spark, tables.path, out)
    original_read, partition_counts = Table.read, []

    def spy_read(table: Table, partitions=None):
        if "state/" in table.path:
            partition_counts.append(len(partitions))
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    tables.add("shop_orders", order("01:00:00", amount=-150.0))
    result = JOBS["stream_spend_thresholds"](spark, tables.path, out)
    assert partition_counts == [3]
    assert_matches_sql(result, "spend_thresholds", tables.path)


def test_threshold_crossings_match_batch_result_with_large_out_of_order_refunds(
    spark, tables
):
    rng = random.Random(1)

    def make_random_order() -> dict:
        time = START + timedelta(minutes=20 * rng.randrange(18))
        return order(
            time.isoformat(" "),
            f"u{rng.randrange(60)}",
            amount=250.0 * rng.randint(-5, 8),
        )

    for _ in range(4):
        tables.add("shop_orders", *[make_random_order() for _ in range(200)])
    result = JOBS["stream_spend_thresholds"](
        spark, tables.path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result, "spend_thresholds", tables.path)


def test_resumed_shop_analytics_job_matches_batch_scoreboard(
    spark, sample, tables, out
):
    for split in range(2):
        tables.add_share(sample, ["shop_messages"], split, of=2)
        scoreboard_df = JOBS["run_shop_analytics"](spark, tables.path, out)
    assert_matches_sql(scoreboard_df, "hourly_scoreboard", sample)


@pytest.mark.parametrize(
    ("job", "table", "result"),
    [
        ("ingest_webhooks", "webhook_deliveries", "bronze/activities_raw"),
        ("run_shop_analytics", "shop_messages", "shop/lifetime_spend"),
    ],
)
def test_live_jobs_propagate_new_input_to_downstream_tables(
    spark, sample, tables, out, job, table, result
):
    def has_rows() -> bool:
        output_table = Lake(spark, tables.path, out).table(result)
        return output_table.exists and not output_table.read().isEmpty()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS[job], spark, tables.path, out, TriggerConfig(interval="1 second")
        )
        try:
            while len(spark.streams.active) < 2 and not future.done():
                sleep(0.2)
            tables.add_share(sample, [table], 0, of=10)
            deadline = monotonic() + 120
            while not has_rows() and not future.done() and monotonic() < deadline:
                sleep(0.5)
            assert not future.done() and has_rows()
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                sleep(0.2)


def test_batch_and_streaming_sums_agree_on_sub_cent_and_huge_amounts(
    spark, tables, out
):
    small_order = order("18:00:00", user="small", amount=0.004, category="small")
    huge_orders = [
        order("18:00:00", user="huge", amount=amount, category="huge")
        for amount in (1e21, 5.0)
    ]
    tables.add("shop_orders", *[small_order] * 5, *huge_orders)
    for job in ("stream_revenue_by_category", "stream_lifetime_spend"):
        JOBS[job](spark, tables.path, out)
    tables.add("shop_orders", *[small_order] * 5)
    for job in ("revenue_by_category", "lifetime_spend"):
        for result in (
            JOBS[job](spark, tables.path),
            JOBS[f"stream_{job}"](spark, tables.path, out),
        ):
            assert [row[-3:] for row in collect_sorted(result)] == [
                ("huge", 2, pytest.approx(1e21)),
                ("small", 10, 0.04),
            ]


def test_backfill_clears_hour_partition_without_events(spark, tables, out, tmp_path):
    tables.add("shop_orders", order("18:30:00"), order("19:30:00"), order("20:30:00"))
    history.backfill_shop_metrics(spark, tables.path, out)
    empty_input_path = InputTables(tmp_path / "nothing").path
    hour = "2025-03-14 19:10"
    backfilled_df = history.backfill_shop_metrics(
        spark, empty_input_path, out, hour, hour
    )
    assert collect_sorted(backfilled_df, "window_start") == [
        (at("18:00:00"),),
        (at("20:00:00"),),
    ]


def test_pre_epoch_views_are_counted_and_finish_closes_last_window(spark, tables, out):
    times = ["1969-12-31 23:58:00", "1969-12-31 23:59:30", "1969-12-31 23:59:31"]
    tables.add("pageviews", *map(view, times))

    def run_and_collect_counts(**options):
        result = watermarked.closed_pageviews_by_category(
            spark, tables.path, out, **options
        )
        return collect_sorted(result, "window_start", "view_count")

    assert run_and_collect_counts() == [(at(times[0]), 1)]
    assert (
        run_and_collect_counts(finish=True)
        == run_and_collect_counts(finish=True)
        == [(at(times[0]), 1), (at("1969-12-31 23:59"), 2)]
    )
    with pytest.raises(ValueError, match="finished"):
        run_and_collect_counts()


def test_salting_spreads_skewed_key_across_tasks_without_changing_row_count(spark):
    events_df = spark.range(400).selectExpr(
        "'busy' AS key", "timestamp_seconds(id) AS time"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.createDataFrame(events_df.toArrow())

    def count_rows_per_task(salt_buckets: int) -> list[int]:
        joined_df = interval_join(
            skewed_df,
            skewed_df,
            ["key"],
            "time",
            metrics.CONVERSION_WINDOW,
            spread=salt_buckets,
        )
        task_counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        return [row_count for _, row_count in task_counts_df.collect()]

    (total,) = count_rows_per_task(1)
    salted_counts = count_rows_per_task(metrics.STREAM_SALT_BUCKETS)
    assert sum(salted_counts) == total == 400 * 401 // 2
    assert max(salted_counts) < 0.6 * total
