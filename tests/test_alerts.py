"""Tests for alert emission, alert retraction and streaming state size."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlake.plans.shop import conversions, customers
from eventlake.plans.shop.conversions import ALERT_TOPIC, send_abandonment_alerts
from eventlake.sources.tables import Table
from eventlake.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    at,
    cart,
    expect_crash,
    order,
    read_published_rows,
    count_rows_per_file,
    view,
)

ONGOING_TRIGGER = TriggerConfig(more_to_come=True)
START = at("00:00:00")

# State store reader options for stream-stream join state and open session state.
JOINED = {"joinSide": "left"}
PIECES = {"stateVarName": "pieces"}


def read_alert_messages(output_dir: str) -> list[tuple]:
    """Read the alert topic with a plain Parquet reader."""
    rows = pq.read_table(Path(output_dir, ALERT_TOPIC)).to_pylist()
    return sorted(
        (f"{row['sent_at']:%H:%M:%S}", row["user_id"], row["op"]) for row in rows
    )


def make_shopper_events(make_event, count: int, seed: int) -> list[dict]:
    """Generate events with few users and coarse timestamps to force ties. Some arrive hours late."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        time = START + timedelta(minutes=5 * rng.randrange(100))
        delay = timedelta(
            seconds=rng.choice([-60, 0, 0, 0, 5, 6, 305, 605, 900, 9000, 20_000])
        )
        row = make_event(
            time.isoformat(" "), rng.choice([None, *"abcdef"]), rng.choice("pq")
        )
        rows.append(
            row | {"received_at": time + delay, "category": rng.choice([None, "c"])}
        )
    return sorted(rows, key=lambda row: row["received_at"])


def add_in_batches(tables, table_name: str, rows: list[dict], num_batches: int) -> None:
    batch_size = -(-len(rows) // num_batches)
    for start in range(0, len(rows), batch_size):
        tables.add(table_name, *rows[start : start + batch_size])


def test_alert_is_sent_when_due_and_retracted_by_arbitrarily_late_order(
    spark, tables, out, crash
):
    def advance_to(time: str, *orders: dict) -> list[tuple]:
        tables.add("pageviews", view(time, page_type="home"))
        tables.add("shop_orders", *orders, order(time, "someone else"))
        send_abandonment_alerts(spark, tables.path, out, ONGOING_TRIGGER)
        return read_alert_messages(out)

    tables.add("pageviews", *[view("10:00", user) for user in "abbc"])
    assert advance_to("10:10:05") == []
    order_at_deadline = order("10:10", "c", received_at=at("10:10:05"))
    initial_alerts = [("10:10:05", "a", "+I"), ("10:10:05", "b", "+I")]
    assert advance_to("10:11", order_at_deadline) == initial_alerts
    initial_files = count_rows_per_file(f"{out}/{ALERT_TOPIC}")
    late_order = order("10:05", "a", received_at=at("10:30"))
    assert advance_to("15:00", late_order) == [*initial_alerts, ("10:30:00", "a", "-D")]

    tables.add(
        "pageviews", *[view("10:00", user, received_at=at("16:00")) for user in "acd"]
    )
    crash(after=True)
    with expect_crash():
        advance_to("18:00", order("10:00", "b", received_at=at("17:00")))
    assert advance_to("18:01")[3:] == [("16:00:00", "d", "+I"), ("17:00:00", "b", "-D")]
    assert initial_files.items() < count_rows_per_file(f"{out}/{ALERT_TOPIC}").items()


def test_changelog_matches_sql_when_one_input_runs_ahead(spark, tables):
    add_in_batches(tables, "pageviews", make_shopper_events(view, 1500, 1), 6)
    add_in_batches(tables, "shop_orders", make_shopper_events(order, 500, 2), 4)
    changelog = send_abandonment_alerts(
        spark, tables.path, pace=TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(changelog, "abandonment_messages", tables.path)


def test_external_readers_see_alert_row_only_between_deadline_and_late_order(
    spark, tables, out, monkeypatch
):
    def run_and_read_alerts():
        conversions.stream_views_without_order(spark, tables.path, out, ONGOING_TRIGGER)
        return read_published_rows(f"{out}/shop/views_without_order", "user_id")

    tables.add(
        "pageviews",
        view("01:00", "early"),
        view("08:00", "a"),
        view("11:55", "waiting"),
    )
    tables.add("shop_orders", order("12:00", "someone else"))
    assert run_and_read_alerts() == [("a",), ("early",)]

    original_read, hours_read = Table.read, set()

    def spy_read(table: Table, partitions=None):
        hours_read.update(hour % 24 for hour in partitions or ())
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    tables.add("shop_orders", order("08:10", "a"))
    assert run_and_read_alerts() == [("early",)]
    assert hours_read == {8, 9}


@pytest.mark.parametrize(
    ("job", "name", "table", "make", "state"),
    [
        (
            conversions.stream_abandoned_carts,
            "abandoned_carts",
            "cart_events",
            cart,
            {},
        ),
        (
            conversions.stream_cart_conversion,
            "cart_conversion",
            "cart_events",
            cart,
            JOINED,
        ),
        (
            customers.stream_user_sessions,
            "browsing_sessions",
            "pageviews",
            view,
            PIECES,
        ),
    ],
    ids=["alerts", "pairs", "sessions"],
)
def test_state_stays_bounded_and_late_rows_are_still_processed(
    spark, tables, out, job, name, table, make, state
):
    for batch_index in range(3):
        times = [
            START + timedelta(hours=8 * batch_index, minutes=2 * n) for n in range(240)
        ]
        tables.add(
            table, *[make(str(time), f"u{n % 4}") for n, time in enumerate(times)]
        )
        tables.add("shop_orders", *[order(str(time), "u0") for time in times[::10]])
    job(spark, tables.path, out, TriggerConfig(files_per_batch=1, more_to_come=True))

    (checkpoint,) = [
        commit_log.parent for commit_log in Path(out, "checkpoints").rglob("commits")
    ]
    reader = spark.read.format("statestore").options(**state)
    state_sizes = [
        reader.option("batchId", batch_id).load(str(checkpoint)).count()
        for batch_id in (1, 2)
    ]
    assert 0 < state_sizes[1] <= state_sizes[0]

    tables.add(
        table,
        make("03:04", "u0"),
        make("05:00", "u9"),
        *make_shopper_events(make, 300, 3),
    )
    tables.add("shop_orders", order("02:03", "u1"), *make_shopper_events(order, 100, 4))
    tables.add(table, make("03:04", "u0"), *make_shopper_events(make, 300, 5))
    tables.add("shop_orders", order("05:10", "u9"), *make_shopper_events(order, 100, 6))
    assert_matches_sql(
        job(spark, tables.path, out, TriggerConfig(files_per_batch=1)),
        name,
        tables.path,
    )
